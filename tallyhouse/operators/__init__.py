"""Reusable DataFrame transformations with no business logic."""
