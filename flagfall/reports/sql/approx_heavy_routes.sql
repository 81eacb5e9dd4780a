SELECT
    pu_location_id, do_location_id, time_slot,
    count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM $keyed_rows JOIN $dim_time ON hour_timestamp = date_trunc('hour', pickup_datetime)
WHERE is_paid AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY pu_location_id, do_location_id, time_slot
QUALIFY 1000 * approx_rows >= total_rows
