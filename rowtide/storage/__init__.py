"""Storage layer: Parquet tables with atomic commits, and the targets built on them."""
