"""Data sources and sinks: table definitions, Parquet and CSV directories, the catalog and the model store."""
