"""Batch jobs that track orders through store processing and delivery."""
