SELECT
    taxi_type, _source_file, vendor_id, pickup_datetime, total_amount, calculated_total, reporting_gap,
    list_reduce(
        [total_amount, -fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         congestion_surcharge, cbd_congestion_fee],
        lambda so_far, charge: so_far + ifnull(charge, 0)
    ) AS compat_gap,
    reconciliation_status
FROM $int_trips_unioned
