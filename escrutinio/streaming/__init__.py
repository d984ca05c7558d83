"""Structured Streaming jobs over a message log landed as a Parquet table."""
