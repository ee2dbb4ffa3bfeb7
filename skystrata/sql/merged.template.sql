-- Silver after a merge; changed marks the flights that were inserted or replaced.
SELECT * FROM (
    SELECT *, false AS changed FROM stored_flights
    UNION ALL
    SELECT * EXCLUDE (event), true FROM $events
)
QUALIFY row_number() OVER (PARTITION BY flight ORDER BY recency DESC, changed) = 1
