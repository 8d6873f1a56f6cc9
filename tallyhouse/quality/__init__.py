"""Data quality: reusable checks, and the audits that apply them to the warehouse."""
