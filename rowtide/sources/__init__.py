"""Data sources: brokers, landing tables, databases and Parquet extracts."""
