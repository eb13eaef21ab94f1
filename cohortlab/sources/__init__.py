"""Table sources: Parquet tables, CSV export lines and result sinks."""
