WITH expected AS (
    SELECT
        taxi_type, year(day) AS year, month(day) AS month,
        taxi_type || strftime(day, '_tripdata_%Y-%m.parquet') AS file_name,
        'raw/' || taxi_type || strftime(day, '/%Y/%m/') || file_name AS object_path
    FROM (
        SELECT unnest(['yellow', 'green']) AS taxi_type, day
        FROM generate_series(DATE '2024-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) AS months(day)
    )
),
loaded AS (SELECT taxi_type, _source_file AS file_name, count(*) AS n FROM $int_trips_unioned GROUP BY ALL)
SELECT
    expected.*, landed_at, ifnull(n, 0) AS loaded_rows,
    if(n > 0, 'loaded', if(landed_at IS NULL, 'not_published', 'waiting')) AS status
FROM expected
LEFT JOIN landing_objects USING (object_path)
LEFT JOIN loaded USING (taxi_type, file_name)
