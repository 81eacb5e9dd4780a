WITH wider AS (
    SELECT DISTINCT ON (trip_id) trip_id, taxi_type, pickup_datetime, total_amount
    FROM $keyed_rows
    WHERE NOT is_invalid_trip AND payment_type IN (0, 1, 2)
    ORDER BY trip_id, _source_file DESC, passenger_count, trip_distance, rate_code_id, payment_type,
        fare_amount, tip_amount, total_amount
)
SELECT
    wider.taxi_type, strftime(wider.pickup_datetime, '%Y-%m') AS pickup_month,
    count(narrow.trip_id) AS total_trips, ifnull(sum(narrow.total_amount), 0) AS gross_revenue,
    count(*) AS trips_with_flex, ifnull(sum(wider.total_amount), 0) AS revenue_with_flex
FROM wider LEFT JOIN $fct_trips AS narrow ON narrow.trip_id = wider.trip_id
GROUP BY ALL
