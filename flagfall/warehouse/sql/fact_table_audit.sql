WITH stored AS $fct_trips_incremental,
expected AS (
    WITH raw_yellow_tripdata AS (
        FROM raw_yellow_tripdata ANTI JOIN $landed_yellow_rows USING (_source_file)
        UNION ALL BY NAME
        FROM $landed_yellow_rows
    ),
    raw_green_tripdata AS (
        FROM raw_green_tripdata ANTI JOIN $landed_green_rows USING (_source_file)
        UNION ALL BY NAME
        FROM $landed_green_rows
    )
    FROM $fct_trips
)
SELECT
    strftime(coalesce(s.pickup_datetime, e.pickup_datetime), '%Y-%m') AS pickup_month,
    count(s.trip_id) AS stored_trips,
    count(e.trip_id) AS expected_trips,
    count(*) FILTER (s.trip_id IS NULL) AS missing_trips,
    count(*) FILTER (e.trip_id IS NULL) AS surplus_trips,
    count(*) FILTER (s.trip_id = e.trip_id AND s IS DISTINCT FROM e) AS changed_trips,
    ifnull(sum(s.total_amount), 0) AS stored_revenue,
    ifnull(sum(e.total_amount), 0) AS expected_revenue,
    missing_trips + surplus_trips + changed_trips > 0 AS needs_rebuild
FROM stored s FULL JOIN expected e ON s.trip_id = e.trip_id
GROUP BY pickup_month
