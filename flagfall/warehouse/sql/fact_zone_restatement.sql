SELECT
    trip_id, was.pu_location_id, was.do_location_id,
    was.pu_borough AS old_pu_borough, was.pu_zone AS old_pu_zone,
    was.do_borough AS old_do_borough, was.do_zone AS old_do_zone,
    revised.pu_borough, revised.pu_zone, revised.do_borough, revised.do_zone
FROM $fct_trips AS was
JOIN (WITH taxi_zone_lookup AS (FROM taxi_zone_revision) FROM $fct_trips) AS revised USING (trip_id)
WHERE was IS DISTINCT FROM revised
