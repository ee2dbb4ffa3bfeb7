-- The 32 source fields: JSON name, Bronze column and Silver type.
SELECT * FROM (VALUES
    ('MONTH', 'month_num', 'int'),
    ('DAY_OF_MONTH', 'day_of_month', 'int'),
    ('DAY_OF_WEEK', 'day_of_week', 'int'),
    ('OP_UNIQUE_CARRIER', 'op_unique_carrier', 'string'),
    ('TAIL_NUM', 'tail_num', 'string'),
    ('OP_CARRIER_FL_NUM', 'op_carrier_fl_num', 'bigint'),
    ('ORIGIN_AIRPORT_ID', 'origin_airport_id', 'bigint'),
    ('ORIGIN', 'origin', 'string'),
    ('ORIGIN_CITY_NAME', 'origin_city_name', 'string'),
    ('DEST_AIRPORT_ID', 'dest_airport_id', 'bigint'),
    ('DEST', 'dest', 'string'),
    ('DEST_CITY_NAME', 'dest_city_name', 'string'),
    ('CRS_DEP_TIME', 'crs_dep_time', 'int'),
    ('DEP_TIME', 'dep_time', 'int'),
    ('DEP_DELAY_NEW', 'dep_delay_new', 'int'),
    ('DEP_DEL15', 'dep_del15', 'int'),
    ('DEP_TIME_BLK', 'dep_time_blk', 'string'),
    ('CRS_ARR_TIME', 'crs_arr_time', 'int'),
    ('ARR_TIME', 'arr_time', 'int'),
    ('ARR_DELAY_NEW', 'arr_delay_new', 'int'),
    ('ARR_TIME_BLK', 'arr_time_blk', 'string'),
    ('CANCELLED', 'cancelled', 'int'),
    ('CANCELLATION_CODE', 'cancellation_code', 'string'),
    ('CRS_ELAPSED_TIME', 'crs_elapsed_time', 'int'),
    ('ACTUAL_ELAPSED_TIME', 'actual_elapsed_time', 'int'),
    ('DISTANCE', 'distance', 'int'),
    ('DISTANCE_GROUP', 'distance_group', 'int'),
    ('CARRIER_DELAY', 'carrier_delay', 'int'),
    ('WEATHER_DELAY', 'weather_delay', 'int'),
    ('NAS_DELAY', 'nas_delay', 'int'),
    ('SECURITY_DELAY', 'security_delay', 'int'),
    ('LATE_AIRCRAFT_DELAY', 'late_aircraft_delay', 'int')
) AS fields(field_name, column_name, data_type)
