SELECT
    month_num, day_of_month, carrier_code, flight_num, origin_code, dest_code, crs_dep_time,
    tail_num, dep_delay_minutes, arr_delay_minutes, cancelled, eh_offset, eh_partition_id, eh_enqueued_time
FROM newest_on_hub
