"""Idempotent batch jobs that keep tables up to date. Each is safe to interrupt and rerun."""
