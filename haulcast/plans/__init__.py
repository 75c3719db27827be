"""Batch jobs that compose operators and order their writes for crash recovery."""
