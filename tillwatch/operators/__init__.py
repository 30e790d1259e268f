"""Reusable DataFrame operators: cleaning, masking, data quality checks, and skew-tolerant joins and windows."""
