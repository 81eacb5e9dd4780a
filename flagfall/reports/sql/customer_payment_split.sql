SELECT
    taxi_type, payment_type_desc, count(*) AS total_trips,
    count(*) / sum(count(*)) OVER (PARTITION BY taxi_type) AS trip_share,
    sum(total_amount) AS gross_revenue,
    avg(tip_rate) FILTER (payment_type_desc = 'Credit Card') AS avg_tip_rate,
    avg(revenue_per_passenger) AS avg_revenue_per_passenger
FROM $fct_trips
GROUP BY taxi_type, payment_type_desc
