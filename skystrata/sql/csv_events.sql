-- The published CSV records as events, with a lineage that follows the order of sending.
SELECT
    row_num AS eh_offset,
    file_id AS eh_partition_id,
    0 AS eh_enqueued_time,
    cells[list_position(header, 'MONTH')] AS month_num,
    cells[list_position(header, 'DAY_OF_MONTH')] AS day_of_month,
    cells[list_position(header, 'DAY_OF_WEEK')] AS day_of_week,
    cells[list_position(header, 'OP_UNIQUE_CARRIER')] AS op_unique_carrier,
    cells[list_position(header, 'TAIL_NUM')] AS tail_num,
    cells[list_position(header, 'OP_CARRIER_FL_NUM')] AS op_carrier_fl_num,
    cells[list_position(header, 'ORIGIN_AIRPORT_ID')] AS origin_airport_id,
    cells[list_position(header, 'ORIGIN')] AS origin,
    cells[list_position(header, 'ORIGIN_CITY_NAME')] AS origin_city_name,
    cells[list_position(header, 'DEST_AIRPORT_ID')] AS dest_airport_id,
    cells[list_position(header, 'DEST')] AS dest,
    cells[list_position(header, 'DEST_CITY_NAME')] AS dest_city_name,
    cells[list_position(header, 'CRS_DEP_TIME')] AS crs_dep_time,
    cells[list_position(header, 'DEP_TIME')] AS dep_time,
    cells[list_position(header, 'DEP_DELAY_NEW')] AS dep_delay_new,
    cells[list_position(header, 'DEP_DEL15')] AS dep_del15,
    cells[list_position(header, 'DEP_TIME_BLK')] AS dep_time_blk,
    cells[list_position(header, 'CRS_ARR_TIME')] AS crs_arr_time,
    cells[list_position(header, 'ARR_TIME')] AS arr_time,
    cells[list_position(header, 'ARR_DELAY_NEW')] AS arr_delay_new,
    cells[list_position(header, 'ARR_TIME_BLK')] AS arr_time_blk,
    cells[list_position(header, 'CANCELLED')] AS cancelled,
    cells[list_position(header, 'CANCELLATION_CODE')] AS cancellation_code,
    cells[list_position(header, 'CRS_ELAPSED_TIME')] AS crs_elapsed_time,
    cells[list_position(header, 'ACTUAL_ELAPSED_TIME')] AS actual_elapsed_time,
    cells[list_position(header, 'DISTANCE')] AS distance,
    cells[list_position(header, 'DISTANCE_GROUP')] AS distance_group,
    cells[list_position(header, 'CARRIER_DELAY')] AS carrier_delay,
    cells[list_position(header, 'WEATHER_DELAY')] AS weather_delay,
    cells[list_position(header, 'NAS_DELAY')] AS nas_delay,
    cells[list_position(header, 'SECURITY_DELAY')] AS security_delay,
    cells[list_position(header, 'LATE_AIRCRAFT_DELAY')] AS late_aircraft_delay
FROM csv_records
WHERE published
