"""Batch jobs that populate a store. Each is idempotent and safe to rerun after a completed or interrupted run."""
