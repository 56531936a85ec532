"""Structured Streaming jobs that process the feed incrementally instead of in monthly batches.

Mentions can arrive months after their event and must still be counted, so no job sets a watermark. All jobs resume
from their checkpoints without losing or duplicating rows.
"""
