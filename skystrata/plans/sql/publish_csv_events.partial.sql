SELECT
    file_id, row_num, published,
    (len(header) + 1 + (len(cells) > len(header))::INT)::INT AS member_count,
    greatest(len(header) - len(cells), 0)::INT AS null_members,
    cells[list_position(header, 'ORIGIN_CITY_NAME')] AS origin_city_name,
    cells[list_position(header, 'DEP_DELAY_NEW')] AS dep_delay_new
FROM csv_records
WHERE published
UNION ALL BY NAME
SELECT file_id, row_num, published FROM csv_records WHERE NOT published
