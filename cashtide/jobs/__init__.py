"""Batch jobs that publish tables. Each is safe to restart after an interruption."""
