"""Models trained on flight data and ingestion history."""
