"""Replication metadata: table names, columns, keys and source types."""
