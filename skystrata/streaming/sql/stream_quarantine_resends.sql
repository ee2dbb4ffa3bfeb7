WITH marked AS (
    SELECT *, month_num IS NULL OR origin IS NULL OR dest IS NULL AS invalid FROM hub_events
)
SELECT
    bad.eh_partition_id, bad.eh_offset,
    good.eh_partition_id AS resend_partition_id,
    good.eh_offset AS resend_offset,
    good.eh_enqueued_time AS resent_at
FROM marked AS bad
LEFT JOIN marked AS good
    ON NOT good.invalid
    AND good.row_num = bad.row_num
    AND good.op_unique_carrier = bad.op_unique_carrier
    AND good.op_carrier_fl_num = bad.op_carrier_fl_num
    AND good.eh_enqueued_time > bad.eh_enqueued_time
    AND good.eh_enqueued_time <= bad.eh_enqueued_time + INTERVAL 24 HOUR
WHERE bad.invalid
QUALIFY row_number() OVER (
    PARTITION BY bad.eh_partition_id, bad.eh_offset ORDER BY resent_at, resend_partition_id, resend_offset
) = 1
