"""Batch jobs that load exports and update stored tables without a full rebuild."""
