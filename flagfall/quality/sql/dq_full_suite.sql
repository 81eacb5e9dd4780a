WITH counted AS (
    SELECT unnest(
        [
            ('not_null', 'trip_id', count(*) - count(trip_id)),
            ('not_null', 'pickup_datetime', count(*) - count(pickup_datetime)),
            ('not_null', 'total_amount', count(*) - count(total_amount)),
            ('not_null', 'revenue_per_mile', count(*) - count(revenue_per_mile)),
            ('not_null', 'pu_borough', count(*) - count(pu_borough)),
            ('unique', 'trip_id', count(DISTINCT trip_id) FILTER (copies > 1)),
            ('accepted_values', 'taxi_type', count(DISTINCT taxi_type) FILTER (taxi_type NOT IN ('yellow', 'green'))),
            ('accepted_values', 'payment_type', count(DISTINCT payment_type) FILTER (payment_type NOT IN (1, 2))),
            ('no_negative_revenue_in_facts', 'total_amount',
             count(*) FILTER (least(total_amount, trip_distance, trip_duration_min) <= 0))
        ]::STRUCT(check_name VARCHAR, column_name VARCHAR, failures BIGINT)[],
        recursive := true
    )
    FROM (SELECT *, count(*) OVER (PARTITION BY trip_id) AS copies FROM $fct_trips)
)
FROM $dq_staging_gate
UNION ALL
SELECT 'fct_trips', check_name, column_name, 'error', failures, if(failures = 0, 'pass', 'fail') FROM counted
