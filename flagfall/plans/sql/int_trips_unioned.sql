WITH feeds AS (
    SELECT *, 'yellow' AS taxi_type, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime
    FROM raw_yellow_tripdata
    UNION ALL BY NAME
    SELECT *, 'green' AS taxi_type, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime
    FROM raw_green_tripdata
)
SELECT
    vendorid AS vendor_id, _source_file, pickup_datetime, dropoff_datetime, trip_type,
    if(taxi_type = 'green', ifnull(MAP {1::BIGINT: 'Street-hail', 2: 'Dispatch'}[trip_type], 'Unknown'), NULL)
        AS trip_type_desc,
    passenger_count, trip_distance, ratecodeid AS rate_code_id, store_and_fwd_flag,
    pulocationid AS pu_location_id, dolocationid AS do_location_id, payment_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee,
    ifnull(cbd_congestion_fee, 0) AS cbd_congestion_fee, total_amount,
    (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) // 60000000 AS trip_duration_min,
    list_reduce(
        [0, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
         airport_fee, cbd_congestion_fee],
        lambda so_far, charge: so_far + ifnull(charge, 0)
    ) AS calculated_total,
    total_amount - calculated_total AS reporting_gap,
    if(reporting_gap BETWEEN -0.01 AND 0.01, 'reconciled',
       if(reporting_gap > 0, 'underreported_components', 'overcounted_components')) AS reconciliation_status,
    (fare_amount <= 0 OR trip_distance <= 0 OR total_amount <= 0 OR trip_duration_min <= 0 OR passenger_count <= 0)
        IS TRUE AS is_invalid_trip,
    ifnull(MAP {0::BIGINT: 'Flex Fare', 1: 'Credit Card', 2: 'Cash', 3: 'No Charge', 4: 'Dispute', 5: 'Unknown',
                6: 'Voided'}[payment_type], 'Other') AS payment_type_desc,
    ifnull(MAP {1::BIGINT: 'Standard', 2: 'JFK', 3: 'Newark', 4: 'Nassau/Westchester', 5: 'Negotiated',
                6: 'Group Ride'}[ratecodeid], 'Unknown') AS rate_code_desc,
    taxi_type = 'yellow' AND airport_fee > 0 AS is_airport_trip,
    taxi_type
FROM feeds
