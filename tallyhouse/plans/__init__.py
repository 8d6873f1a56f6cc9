"""Build plans: published table definitions, their validation, and the scheduled builds."""
