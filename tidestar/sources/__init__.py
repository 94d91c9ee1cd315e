"""External data sources: Parquet and CSV files, relational databases and their column catalogs."""
