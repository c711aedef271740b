"""Structured Streaming jobs that update tables as files arrive.

No job uses a watermark or a file age limit, so late data is always processed, as it would be in a full rebuild.
Offsets and state are checkpointed in the target warehouse and all writes are idempotent, so a restarted stream
produces the same final tables.
"""
