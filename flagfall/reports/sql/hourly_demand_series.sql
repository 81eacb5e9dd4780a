SELECT hours.*, count(trip_id) AS total_trips, ifnull(sum(total_amount), 0) AS gross_revenue
FROM $dim_time AS hours
LEFT JOIN $fct_trips ON date_trunc('hour', pickup_datetime) = hour_timestamp
WHERE hour_timestamp IS NOT NULL
GROUP BY ALL
