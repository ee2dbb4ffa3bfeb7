-- One row per readable message and top-level name; typed is set for filled integer fields only.
WITH members AS (
    SELECT DISTINCT eh_offset, eh_partition_id, eh_enqueued_time, document, unnest(json_keys(document)) AS field_name
    FROM hub_events
), texts AS (
    SELECT * EXCLUDE (document), document ->> field_name AS content FROM members
)
SELECT
    eh_offset, eh_partition_id, eh_enqueued_time, field_name,
    timezone('UTC', eh_enqueued_time)::DATE AS enqueue_date,
    data_type IS NULL AND field_name <> '_row_num' AS is_new,
    regexp_extract(content, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS digits,
    CASE
        WHEN NOT regexp_matches(coalesce(content, ''), '[^ ]') THEN NULL
        WHEN data_type = 'int' THEN try_cast(digits AS INT) IS NOT NULL
        WHEN data_type = 'bigint' THEN try_cast(digits AS BIGINT) IS NOT NULL
    END AS typed
FROM texts LEFT JOIN source_fields USING (field_name)
