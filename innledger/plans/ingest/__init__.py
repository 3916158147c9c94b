"""Ingestion jobs that turn raw feeds into stored, audit log and quarantined rows."""
