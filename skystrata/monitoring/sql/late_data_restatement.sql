WITH earlier AS (
    SELECT * FROM (
        SELECT *, NULL AS captured_at FROM stored_flights WHERE eh_enqueued_time < TIMESTAMPTZ '2025-10-01 00:00:00+00'
        UNION ALL
        SELECT * EXCLUDE (event), event.ingest_ts FROM usable_bronze_events
        WHERE event.ingest_ts < TIMESTAMPTZ '2025-10-01 00:00:00+00'
    )
    QUALIFY row_number() OVER (PARTITION BY flight ORDER BY recency DESC, captured_at DESC NULLS FIRST) = 1
)
SELECT
    latest.carrier_code,
    latest.month_num,
    count(earlier.month_num) AS flights_then,
    count(*) AS flights_now,
    count(earlier.month_num) FILTER (
        earlier.dep_delay_minutes IS DISTINCT FROM latest.dep_delay_minutes
        OR earlier.cancelled IS DISTINCT FROM latest.cancelled
    ) AS corrected_flights,
    avg(earlier.dep_delay_minutes) FILTER (earlier.cancelled = 0) AS avg_delay_then,
    avg(latest.dep_delay_minutes) FILTER (latest.cancelled = 0) AS avg_delay_now
FROM merged_newest_in_bronze AS latest LEFT JOIN earlier ON earlier.flight IS NOT DISTINCT FROM latest.flight
GROUP BY ALL
