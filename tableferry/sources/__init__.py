"""Table specs, Parquet tables with atomic writes, delimited files and scratch storage."""
