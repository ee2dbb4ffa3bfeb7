-- Every delivery with its fields as text; document is null if the payload is unreadable.
WITH checked AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS document
    FROM hub_messages
)
SELECT
    *,
    document IS NOT NULL AS readable,
    document ->> 'MONTH' AS month_num,
    document ->> 'DAY_OF_MONTH' AS day_of_month,
    document ->> 'DAY_OF_WEEK' AS day_of_week,
    document ->> 'OP_UNIQUE_CARRIER' AS op_unique_carrier,
    document ->> 'TAIL_NUM' AS tail_num,
    document ->> 'OP_CARRIER_FL_NUM' AS op_carrier_fl_num,
    document ->> 'ORIGIN_AIRPORT_ID' AS origin_airport_id,
    document ->> 'ORIGIN' AS origin,
    document ->> 'ORIGIN_CITY_NAME' AS origin_city_name,
    document ->> 'DEST_AIRPORT_ID' AS dest_airport_id,
    document ->> 'DEST' AS dest,
    document ->> 'DEST_CITY_NAME' AS dest_city_name,
    document ->> 'CRS_DEP_TIME' AS crs_dep_time,
    document ->> 'DEP_TIME' AS dep_time,
    document ->> 'DEP_DELAY_NEW' AS dep_delay_new,
    document ->> 'DEP_DEL15' AS dep_del15,
    document ->> 'DEP_TIME_BLK' AS dep_time_blk,
    document ->> 'CRS_ARR_TIME' AS crs_arr_time,
    document ->> 'ARR_TIME' AS arr_time,
    document ->> 'ARR_DELAY_NEW' AS arr_delay_new,
    document ->> 'ARR_TIME_BLK' AS arr_time_blk,
    document ->> 'CANCELLED' AS cancelled,
    document ->> 'CANCELLATION_CODE' AS cancellation_code,
    document ->> 'CRS_ELAPSED_TIME' AS crs_elapsed_time,
    document ->> 'ACTUAL_ELAPSED_TIME' AS actual_elapsed_time,
    document ->> 'DISTANCE' AS distance,
    document ->> 'DISTANCE_GROUP' AS distance_group,
    document ->> 'CARRIER_DELAY' AS carrier_delay,
    document ->> 'WEATHER_DELAY' AS weather_delay,
    document ->> 'NAS_DELAY' AS nas_delay,
    document ->> 'SECURITY_DELAY' AS security_delay,
    document ->> 'LATE_AIRCRAFT_DELAY' AS late_aircraft_delay,
    document ->> '_row_num' AS row_num
FROM checked
