"""Batch jobs by subject area. A ``<job>.sql`` file next to a job holds its DuckDB equivalent."""
