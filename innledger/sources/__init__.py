"""I/O for Parquet folders, CSV files, the catalog, journals and scratch space."""
