"""Tests for innledger."""
