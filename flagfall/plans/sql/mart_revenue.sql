SELECT
    pu_borough, rate_code_desc, year(pickup_datetime) AS year, month(pickup_datetime) AS month, taxi_type,
    count(*) AS total_trips,
    sum(total_amount) AS gross_revenue,
    gross_revenue / count(total_amount) AS avg_fare,
    sum(if(is_airport_trip, total_amount, 0)) AS airport_revenue,
    avg(total_amount) FILTER (is_airport_trip IS TRUE) AS avg_airport_fare,
    avg(total_amount) FILTER (is_airport_trip IS FALSE) AS avg_standard_fare,
    avg(total_amount / trip_distance) AS avg_revenue_per_mile,
    avg(if(is_airport_trip, 1, 0)) AS airport_trip_share
FROM $fct_trips
GROUP BY ALL
