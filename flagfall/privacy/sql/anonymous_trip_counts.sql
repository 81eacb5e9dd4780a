-- A trip's level goes up by one for as long as fewer than five trips are left in its cell.
WITH by_zone_hour AS (
    SELECT *, date_trunc('hour', pickup_datetime) AS hour,
        if(count(*) OVER (PARTITION BY hour, pu_location_id, do_location_id) < 5, 2, 1) AS level
    FROM $fct_trips
),
by_borough_hour AS (
    SELECT * REPLACE (
        if(level = 2 AND count(*) OVER (PARTITION BY level, pu_borough, do_borough, hour) < 5, 3, level) AS level)
    FROM by_zone_hour
),
by_borough_day AS (
    SELECT * REPLACE (
        if(level = 3 AND count(*) OVER (PARTITION BY level, pu_borough, do_borough, hour::DATE) < 5, 4, level) AS level)
    FROM by_borough_hour
),
by_borough_month AS (
    SELECT * REPLACE (
        if(level = 4 AND count(*) OVER (PARTITION BY level, pu_borough, do_borough, year(hour), month(hour)) < 5,
           5, level) AS level)
    FROM by_borough_day
)
SELECT
    ['zone_hour', 'borough_hour', 'borough_day', 'borough_month', 'withheld'][level] AS detail,
    [hour, hour, date_trunc('day', hour), date_trunc('month', hour), NULL][level] AS period_start,
    if(level < 5, pu_borough, NULL) AS pu_borough, if(level < 5, do_borough, NULL) AS do_borough,
    if(level = 1, pu_location_id, NULL) AS pu_location_id, if(level = 1, do_location_id, NULL) AS do_location_id,
    count(*) AS total_trips
FROM by_borough_month
GROUP BY ALL
