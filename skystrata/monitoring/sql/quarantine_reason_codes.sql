SELECT eh_partition_id, eh_offset, 'parse_failure' AS reason_code, NULL::VARCHAR AS field_name
FROM hub_events WHERE NOT readable
UNION
SELECT eh_partition_id, eh_offset, 'missing_required_field', field_name
FROM (
    SELECT *, unnest(['MONTH', 'ORIGIN', 'DEST']) AS field_name, unnest([month_num, origin, dest]) AS content
    FROM hub_events
)
WHERE readable AND content IS NULL
UNION
SELECT eh_partition_id, eh_offset, 'type_mismatch', field_name FROM hub_members WHERE NOT typed
UNION
SELECT eh_partition_id, eh_offset, 'contract_drift', field_name FROM hub_members WHERE is_new
