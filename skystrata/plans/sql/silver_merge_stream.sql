SELECT * EXCLUDE (flight, recency, changed) FROM merged_newest_in_bronze
