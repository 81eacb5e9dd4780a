SELECT * EXCLUDE (trip_id, pu_location_id, do_location_id, pu_zone, do_zone) FROM $fct_trips
