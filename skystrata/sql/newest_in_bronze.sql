-- Each flight's newest usable Bronze row.
SELECT * FROM usable_bronze_events
QUALIFY row_number() OVER (PARTITION BY flight ORDER BY recency DESC, event.ingest_ts DESC) = 1
