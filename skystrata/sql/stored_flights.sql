-- Silver, with its business key and its lineage as one value each.
SELECT
    *,
    (month_num, day_of_month, carrier_code, flight_num, origin_code, dest_code, crs_dep_time) AS flight,
    (eh_enqueued_time, eh_partition_id, eh_offset) AS recency
FROM silver_flights
