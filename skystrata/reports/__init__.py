"""Business reports built on Silver flights or the Gold fact table."""
