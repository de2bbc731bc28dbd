"""Table readers and writers for Parquet directories, delimited text and relational databases."""
