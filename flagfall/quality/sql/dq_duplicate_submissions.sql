WITH sent AS $keyed_rows,
versions AS (
    SELECT trip_id, count(*) AS variants FROM (SELECT DISTINCT * EXCLUDE (_source_file) FROM sent) GROUP BY ALL
)
SELECT
    trip_id, taxi_type, vendor_id, pickup_datetime, count(*) AS copies, variants,
    count(DISTINCT _source_file) AS file_count, min(_source_file) AS first_file, max(_source_file) AS last_file
FROM sent JOIN versions USING (trip_id)
GROUP BY ALL
HAVING copies > 1
