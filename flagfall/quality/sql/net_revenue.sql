WITH refunded AS (
    SELECT DISTINCT charge.trip_id, true AS is_refunded
    FROM $keyed_rows AS charge
    JOIN $keyed_rows AS reversal
        ON reversal.total_amount < 0
        AND reversal.taxi_type = charge.taxi_type
        AND reversal.vendor_id IS NOT DISTINCT FROM charge.vendor_id
        AND reversal.pickup_datetime IS NOT DISTINCT FROM charge.pickup_datetime
        AND reversal.dropoff_datetime IS NOT DISTINCT FROM charge.dropoff_datetime
        AND reversal.pu_location_id IS NOT DISTINCT FROM charge.pu_location_id
        AND reversal.do_location_id IS NOT DISTINCT FROM charge.do_location_id
        AND -reversal.exact_total IS NOT DISTINCT FROM charge.exact_total
)
SELECT
    taxi_type, strftime(pickup_datetime, '%Y-%m') AS pickup_month,
    count(*) AS total_trips, ifnull(sum(total_amount), 0) AS gross_revenue,
    count(is_refunded) AS refunded_trips, ifnull(sum(total_amount) FILTER (is_refunded), 0) AS refunded_revenue,
    gross_revenue - refunded_revenue AS net_revenue
FROM $fct_trips LEFT JOIN refunded USING (trip_id)
GROUP BY taxi_type, pickup_month
