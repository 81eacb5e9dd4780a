WITH trips AS $fct_trips
SELECT
    payment_type, payment_type_desc, vendor_id, taxi_type,
    count(*) AS total_trips,
    avg(tip_amount / fare_amount) FILTER (payment_type_desc = 'Credit Card') AS avg_tip_rate,
    avg(tip_amount) FILTER (payment_type_desc = 'Credit Card') AS avg_tip_amount,
    avg(total_amount / passenger_count) AS avg_revenue_per_passenger,
    count(*) / (SELECT count(*) FROM trips) AS payment_type_share,
    sum(total_amount) AS gross_revenue
FROM trips
GROUP BY ALL
