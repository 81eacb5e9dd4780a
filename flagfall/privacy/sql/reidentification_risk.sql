WITH levels AS (
    SELECT place_level, unnest(['minute', 'hour', 'day']) AS time_level
    FROM (SELECT unnest(['zone', 'borough']) AS place_level)
),
places AS (
    SELECT
        unnest(['zone', 'borough']) AS place_level,
        unnest([[pu_location_id::VARCHAR, do_location_id::VARCHAR], [pu_borough, do_borough]]) AS ends,
        pickup_datetime
    FROM $fct_trips
    WHERE pickup_datetime IS NOT NULL
),
crowds AS (
    SELECT place_level, time_level, ends, date_trunc(time_level, pickup_datetime), count(*) AS size
    FROM places JOIN levels USING (place_level)
    GROUP BY ALL
)
SELECT
    place_level, time_level, count(size) AS group_count, ifnull(max(size), 0) AS largest_group,
    count(*) FILTER (size = 1) AS unique_trips,
    sum(if(size < 5, size, 0))::BIGINT AS trips_below_5,
    count(*) FILTER (size = 1) / sum(size) AS unique_share
FROM levels LEFT JOIN crowds USING (place_level, time_level)
GROUP BY ALL
