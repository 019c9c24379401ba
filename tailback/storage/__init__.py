"""Storage layer: restart-safe Parquet tables, file ledgers and scratch space."""
