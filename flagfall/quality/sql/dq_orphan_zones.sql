SELECT
    taxi_type, column_name, location_id,
    count(*) AS row_count, min(_source_file) AS first_file, max(_source_file) AS last_file
FROM $int_trips_unioned UNPIVOT (location_id FOR column_name IN (pu_location_id, do_location_id))
WHERE location_id NOT IN (SELECT locationid FROM taxi_zone_lookup)
GROUP BY ALL
