"""Fraud models on MLlib: features, training, validation, scoring and explanations."""
