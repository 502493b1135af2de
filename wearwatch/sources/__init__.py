"""Data sources and sinks: raw text, Parquet inputs, CSV marts and store tables."""
