"""Structured Streaming jobs. Each resumes from its checkpoint directory and accepts arbitrarily late data."""
