"""Data sources and sinks: feeds, CSV files and Parquet tables."""
