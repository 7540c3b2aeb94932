"""Batch jobs that read landed data and update a workspace's tables, models and reports."""
