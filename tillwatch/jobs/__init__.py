"""Batch jobs that write tables and files. Rerunning a job never duplicates its output."""
