"""Data quality checks: input validation, data the report omits or double-counts, and cross-source reconciliation."""
