SELECT timezone('UTC', event.ingest_ts)::DATE AS ingest_date, count(*) AS usable_rows
FROM usable_bronze_events
GROUP BY ALL
