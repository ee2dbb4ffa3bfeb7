SELECT * EXCLUDE (flight, recency, event), count(*) OVER (PARTITION BY flight) AS event_count
FROM usable_bronze_events
QUALIFY row_number() OVER (PARTITION BY flight ORDER BY recency DESC, event.ingest_ts DESC) = 1
