WITH filled AS (
    SELECT
        timezone('UTC', ingest_ts)::DATE AS ingest_date, column_name, content,
        regexp_extract(content, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS digits,
        if(data_type = 'int', try_cast(digits AS INT), try_cast(digits AS BIGINT)) IS NULL AS mismatch
    FROM bronze_events UNPIVOT (content FOR column_name IN (
        COLUMNS(* EXCLUDE (eh_offset, eh_partition_id, eh_enqueued_time, ingest_ts))
    ))
    JOIN source_fields USING (column_name)
    WHERE data_type <> 'string' AND regexp_matches(content, '[^ ]')
)
SELECT
    ingest_date, column_name,
    count(*) AS filled_values,
    count(*) FILTER (mismatch) AS mismatches,
    count(DISTINCT content) FILTER (mismatch) AS distinct_mismatches,
    min(content) FILTER (mismatch) AS example_value
FROM filled
GROUP BY ALL
HAVING mismatches > 0
