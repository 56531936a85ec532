"""Business-sector trends from a news-event feed, computed with PySpark."""

__version__ = "0.1.0"
