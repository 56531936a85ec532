"""Batch jobs that load the feed's archives into the trend table and maintain that table."""
