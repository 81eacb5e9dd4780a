SELECT
    taxi_type, strftime(pickup_datetime, '%Y-%m') AS pickup_month, payment_type, payment_type_desc,
    (payment_type IN (1, 2)) IS NOT TRUE AS is_excluded,
    count(*) AS row_count,
    count(*) FILTER (is_invalid_trip) AS invalid_rows,
    count(*) FILTER (total_amount < 0) AS negative_rows,
    round(sum(ifnull(total_amount, 0)), 2) AS net_amount,
    round(sum(least(total_amount, 0)), 2) AS negative_amount
FROM $int_trips_unioned
GROUP BY ALL
