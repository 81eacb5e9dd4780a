SELECT
    taxi_type, vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, abs(exact_total) AS amount,
    count(*) FILTER (total_amount < 0) AS reversals,
    count(*) FILTER (total_amount > 0) AS charges,
    if(charges = 0, 'orphan', if(charges = reversals, 'matched', 'unbalanced')) AS status,
    min(_source_file) FILTER (total_amount < 0) AS reversal_file,
    bool_or(is_paid) AS is_in_revenue
FROM $keyed_rows
WHERE total_amount <> 0
GROUP BY taxi_type, vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, amount
HAVING reversals > 0
