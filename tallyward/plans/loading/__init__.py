"""Data ingestion: validation, table loads, change data capture (CDC) and post-load checks."""
