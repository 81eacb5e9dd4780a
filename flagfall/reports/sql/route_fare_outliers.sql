SELECT *, fare_amount / median_fare AS fare_ratio
FROM (
    SELECT
        trip_id, vendor_id, pu_location_id, do_location_id, rate_code_desc, trip_distance, fare_amount,
        count(*) OVER peers AS peer_trips, quantile_disc(fare_amount, 0.5) OVER peers AS median_fare
    FROM $fct_trips
    WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL AND fare_amount IS NOT NULL
    WINDOW peers AS (PARTITION BY pu_location_id, do_location_id, rate_code_desc)
)
WHERE peer_trips >= 5 AND fare_amount > 2 * median_fare
