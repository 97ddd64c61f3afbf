"""Multi-step jobs that write tables: CSV ingest, current orders, report sets and snapshots."""
