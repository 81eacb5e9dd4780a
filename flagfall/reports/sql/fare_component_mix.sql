SELECT
    taxi_type, strftime(pickup_datetime, '%Y-%m') AS pickup_month, component,
    round(sum(ifnull(part, 0)), 2) AS amount,
    round(sum(ifnull(part, 0)), 2) / sum(total_amount) AS amount_share
FROM $keyed_rows UNPIVOT INCLUDE NULLS (
    part FOR component IN (
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
        airport_fee, cbd_congestion_fee, reporting_gap AS unitemized
    )
)
WHERE is_paid AND total_amount IS NOT NULL
GROUP BY ALL
