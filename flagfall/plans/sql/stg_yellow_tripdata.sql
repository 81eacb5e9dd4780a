SELECT * FROM $int_trips_unioned WHERE taxi_type = 'yellow'
