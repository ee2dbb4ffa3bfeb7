-- Each CSV record with its header's names and its cells. Size is judged by the line alone.
WITH split AS (
    SELECT *, [
        CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS cells
    FROM csv_lines
), headers AS (
    SELECT file_id, min(line_no) AS header_no, arg_min(cells, line_no) AS header FROM split GROUP BY ALL
)
SELECT
    file_id, header, cells,
    row_number() OVER (PARTITION BY file_id ORDER BY line_no) + 1 AS row_num,
    strlen(line_text) <= 1048576 AS published
FROM split JOIN headers USING (file_id)
WHERE line_no > header_no AND line_text <> ''
