"""Idempotent batch jobs that write their output to a result store."""
