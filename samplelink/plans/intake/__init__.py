"""Data ingestion: raw lab files, capture snapshots and source profiling."""
