SELECT
    taxi_type, _source_file, vendor_id,
    sha256(pickup_datetime::VARCHAR) AS pickup_hash,
    sha256(pu_location_id::VARCHAR) AS pu_location_hash,
    sha256(do_location_id::VARCHAR) AS do_location_hash,
    payment_type, trip_distance, trip_duration_min, total_amount
FROM $int_trips_unioned
