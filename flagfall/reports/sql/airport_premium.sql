SELECT *, avg_airport_fare / avg_standard_fare AS premium_ratio
FROM (
    SELECT
        year(pickup_datetime) AS year, month(pickup_datetime) AS month,
        count(*) FILTER (is_airport_trip) AS airport_trips,
        count(*) FILTER (NOT is_airport_trip) AS standard_trips,
        count(*) FILTER (is_airport_trip IS NULL) AS unknown_trips,
        ifnull(sum(total_amount) FILTER (is_airport_trip), 0) AS airport_revenue,
        avg(total_amount) FILTER (is_airport_trip) AS avg_airport_fare,
        avg(total_amount) FILTER (NOT is_airport_trip) AS avg_standard_fare
    FROM $fct_trips
    GROUP BY ALL
)
