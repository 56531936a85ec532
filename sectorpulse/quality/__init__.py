"""Data quality checks for the feed, and reports on data loss and bias in the trend computation."""
