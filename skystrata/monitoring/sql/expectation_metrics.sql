WITH checks AS (
    SELECT
        timezone('UTC', ingest_ts)::DATE AS ingest_date,
        unnest(['month_not_null', 'origin_not_null', 'dest_not_null', 'day_of_month_not_null']) AS rule_name,
        unnest([month_num, origin, dest, day_of_month]) AS content,
        list_count([month_num, origin, dest, day_of_month]) AS rules_met
    FROM bronze_events
)
SELECT
    ingest_date, rule_name,
    count(content) AS passed,
    count(*) FILTER (content IS NULL) AS failed,
    count(*) FILTER (content IS NULL AND rules_met = 3) AS failed_only
FROM checks
GROUP BY ALL
