"""Data-quality checks, audits and reconciliations that report problems without modifying data."""
