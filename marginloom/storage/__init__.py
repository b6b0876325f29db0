"""Storage layer: Parquet tables with atomic commits, and exports for other tools."""
