"""Batch jobs that publish to topics or update the store."""
