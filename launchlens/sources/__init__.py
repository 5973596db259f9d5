"""Storage layer: input readers, keyed Parquet tables and file exports."""
