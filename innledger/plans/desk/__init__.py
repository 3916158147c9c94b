"""Operational listings and aggregates for the front desk and the back office."""
