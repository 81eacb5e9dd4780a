"""Declarative data quality checks and diagnostic audits of submitted rows."""
