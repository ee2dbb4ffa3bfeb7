WITH headers AS (
    SELECT file_id, min(line_no) AS header_no, arg_min(line_text, line_no) AS header FROM csv_lines GROUP BY ALL
), records AS (
    SELECT file_id, line_text, min(file_id) OVER (PARTITION BY line_text) < file_id AS seen_before
    FROM csv_lines JOIN headers USING (file_id)
    WHERE line_no > header_no AND line_text <> ''
), files AS (
    SELECT
        file_id, header,
        list(line_text ORDER BY line_text) AS body,
        count(line_text) AS record_count,
        count(*) FILTER (seen_before) AS records_seen_before
    FROM headers LEFT JOIN records USING (file_id)
    GROUP BY ALL
)
SELECT
    file_id, record_count, records_seen_before,
    nullif(min(file_id) OVER (PARTITION BY header, body), file_id) AS copy_of
FROM files
