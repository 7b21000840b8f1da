"""Data quality reports: profiling, key and referential integrity checks, and reconciliation."""
