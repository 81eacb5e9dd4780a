SELECT
    *,
    CASE
        WHEN pickup_datetime IS NULL THEN 'no_pickup'
        WHEN mark IS NULL THEN 'no_mark'
        WHEN pickup_datetime = mark THEN 'at_mark'
        ELSE 'before_mark'
    END AS reason
FROM (
    SELECT
        trip_id, taxi_type, _source_file, pickup_datetime, total_amount,
        (SELECT max(pickup_datetime) FROM $fct_trips) AS mark
    FROM $fct_trips_merge_by_file
    ANTI JOIN $fct_trips_incremental USING (trip_id)
)
