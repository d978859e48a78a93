"""The warehouse: Parquet tables for detail feeds, marts and audit logs, and the jobs that fill them."""
