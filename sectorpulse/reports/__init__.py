"""Dashboard queries and supporting analytical reports."""
