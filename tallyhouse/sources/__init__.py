"""Readers for landed source data and writers for persisted data."""
