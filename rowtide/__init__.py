"""Change-data-capture replication on Spark: capture, land, load, merge and audit tables."""
