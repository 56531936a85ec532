"""Readers for each stage of the feed: manifest, zip archives, landed text files and typed tables."""
