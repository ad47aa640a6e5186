"""Output sinks: Parquet tables, the raw archive, the search index and the console."""
