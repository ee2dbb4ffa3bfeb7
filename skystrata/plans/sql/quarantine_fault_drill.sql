SELECT
    'traffic' AS source_tag,
    count(*) AS raw_rows,
    count(*) FILTER (NOT (month_num IS NULL OR origin IS NULL OR dest IS NULL)) AS valid_rows,
    count(*) FILTER (month_num IS NULL OR origin IS NULL OR dest IS NULL) AS quarantined_rows,
    count(*) - count(month_num) AS null_month,
    count(*) - count(origin) AS null_origin,
    count(*) - count(dest) AS null_dest
FROM hub_events
UNION ALL
VALUES
    ('BAD_001', 1, 0, 1, 1, 0, 0),
    ('BAD_002', 1, 0, 1, 0, 1, 0),
    ('BAD_003', 1, 0, 1, 0, 0, 1),
    ('BAD_004', 1, 0, 1, 1, 1, 1)
