"""Batch jobs that write tables. Each is safe to rerun if interrupted, and raises as soon as a step fails."""
