SELECT
    check_name, column_name, severity, taxi_type, _source_file, vendor_id, pickup_datetime, dropoff_datetime,
    pu_location_id, do_location_id, payment_type, trip_type, total_amount, calculated_total
FROM $staging_check_results
WHERE fails
