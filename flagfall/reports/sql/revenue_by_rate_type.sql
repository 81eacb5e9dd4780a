WITH trips AS $fct_trips
SELECT
    ifnull(taxi_type, 'all') AS taxi_type, ifnull(rate_code_desc, 'all') AS rate_code_desc,
    count(*) AS total_trips, sum(total_amount) AS gross_revenue, avg(total_amount) AS avg_fare,
    sum(total_amount) / (SELECT sum(total_amount) FROM trips) AS revenue_share
FROM trips
GROUP BY CUBE (trips.taxi_type, trips.rate_code_desc)
HAVING total_trips > 0
