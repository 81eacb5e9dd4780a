WITH stored AS $fct_trips
FROM stored
UNION ALL
FROM $fct_trips_merge_by_file WHERE pickup_datetime > (SELECT max(pickup_datetime) FROM stored)
