"""Streaming jobs and the materialized views they maintain from the message stream."""
