"""Data sources and sinks: landing files, topics and Parquet tables."""
