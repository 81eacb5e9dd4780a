WITH raw_yellow_tripdata AS $grown_yellow_rows, raw_green_tripdata AS $grown_green_rows
FROM $fct_trips
