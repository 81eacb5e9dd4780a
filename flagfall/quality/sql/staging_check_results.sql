-- Every staged row once per check of its feed, with whether it fails and the value that was checked.
-- A blank row per feed, which fails nothing, keeps the checks listed when the feed has no rows.
SELECT * EXCLUDE (result), result.* EXCLUDE (fails), result.fails AND is_blank IS NULL AS fails FROM (
    SELECT *, unnest(
        [
            ('not_null', 'vendor_id', 'error', vendor_id IS NULL, NULL),
            ('not_null', 'pickup_datetime', 'error', pickup_datetime IS NULL, NULL),
            ('not_null', 'dropoff_datetime', 'error', dropoff_datetime IS NULL, NULL),
            ('not_null', 'total_amount', 'error', total_amount IS NULL, NULL),
            ('not_null', 'pu_location_id', 'error', pu_location_id IS NULL, NULL),
            ('not_null', 'do_location_id', 'error', do_location_id IS NULL, NULL),
            ('not_null', 'is_invalid_trip', 'error', is_invalid_trip IS NULL, NULL),
            ('relationships', 'pu_location_id', 'error', pu_is_orphan, NULL),
            ('relationships', 'do_location_id', 'error', do_is_orphan, NULL),
            ('accepted_values', 'payment_type', 'error', payment_type NOT BETWEEN 0 AND 6, payment_type::VARCHAR),
            ('accepted_values', 'taxi_type', 'error', false, taxi_type),
            if(taxi_type = 'green',
               ('accepted_values', 'trip_type', 'warn', trip_type NOT BETWEEN 1 AND 2, trip_type::VARCHAR),
               ('accepted_values', 'reconciliation_status', 'error', false, reconciliation_status)),
            if(taxi_type = 'green',
               ('green_has_no_airport_trips', 'is_airport_trip', 'error', is_airport_trip, NULL),
               ('total_amount_reconciles', 'total_amount', 'error',
                NOT (vendor_id IN (1, 2, 6, 7) OR reconciliation_status = 'reconciled'), NULL))
        ]::STRUCT(check_name VARCHAR, column_name VARCHAR, severity VARCHAR, fails BOOLEAN, checked VARCHAR)[]
    ) AS result
    FROM (
        SELECT
            *,
            pu_location_id IS NOT NULL AND pu_location_id NOT IN (SELECT locationid FROM taxi_zone_lookup)
                AS pu_is_orphan,
            do_location_id IS NOT NULL AND do_location_id NOT IN (SELECT locationid FROM taxi_zone_lookup)
                AS do_is_orphan
        FROM $int_trips_unioned
        UNION ALL BY NAME
        SELECT unnest(['yellow', 'green']) AS taxi_type, true AS is_blank
    )
)
