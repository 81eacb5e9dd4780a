WITH touched AS (
    SELECT DISTINCT year(pickup_datetime) AS year, month(pickup_datetime) AS month
    FROM (WITH raw_yellow_tripdata AS $grown_yellow_rows, raw_green_tripdata AS $grown_green_rows FROM $keyed_rows)
    ANTI JOIN $int_trips_unioned USING (taxi_type, _source_file)
    WHERE is_paid
),
mart AS (WITH raw_yellow_tripdata AS $grown_yellow_rows, raw_green_tripdata AS $grown_green_rows FROM $mart_revenue)
SELECT
    *,
    EXISTS (
        FROM touched WHERE touched.year IS NOT DISTINCT FROM mart.year AND touched.month IS NOT DISTINCT FROM mart.month
    ) AS is_refreshed
FROM mart
