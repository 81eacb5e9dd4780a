WITH earlier AS $fct_trips,
later AS (
    WITH raw_yellow_tripdata AS (
        FROM raw_yellow_tripdata ANTI JOIN $landed_yellow_rows USING (_source_file)
        UNION ALL BY NAME
        FROM $landed_yellow_rows SEMI JOIN raw_yellow_tripdata USING (_source_file)
    ),
    raw_green_tripdata AS (
        FROM raw_green_tripdata ANTI JOIN $landed_green_rows USING (_source_file)
        UNION ALL BY NAME
        FROM $landed_green_rows SEMI JOIN raw_green_tripdata USING (_source_file)
    )
    FROM $fct_trips
),
changes AS (
    SELECT *, if(trip_id IN (SELECT trip_id FROM earlier), 'update', 'insert') AS change_type
    FROM (FROM later EXCEPT FROM earlier)
    UNION ALL
    SELECT *, 'delete' FROM earlier ANTI JOIN later USING (trip_id)
)
SELECT
    trip_id, change_type, taxi_type, _source_file, pickup_datetime, payment_type, rate_code_id,
    passenger_count, trip_distance, tip_amount, total_amount
FROM changes
