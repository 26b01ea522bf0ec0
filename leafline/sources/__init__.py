"""Data sources and sinks: topics, zones and Parquet tables."""
