"""Data sources: CSV exports, the message hub and data directories."""
