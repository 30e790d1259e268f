"""Ingest, mask, validate, analyse and score payment transactions on Apache Spark."""

__version__ = "0.1.0"
