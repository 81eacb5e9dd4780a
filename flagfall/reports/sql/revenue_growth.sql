WITH months AS (
    SELECT
        pu_borough, date_trunc('month', pickup_datetime) AS start,
        count(*) AS total_trips, ifnull(sum(total_amount), 0) AS revenue
    FROM $fct_trips
    WHERE pickup_datetime IS NOT NULL AND pu_borough IS NOT NULL
    GROUP BY ALL
)
SELECT
    pu_borough, year(start) AS year, month(start) AS month, total_trips, revenue AS gross_revenue,
    revenue / (SELECT nullif(sum(o.revenue), 0) FROM months AS o
               WHERE o.pu_borough = m.pu_borough AND o.start = m.start - INTERVAL 1 MONTH) AS month_ratio,
    revenue / (SELECT nullif(sum(o.revenue), 0) FROM months AS o
               WHERE o.pu_borough = m.pu_borough AND o.start = m.start - INTERVAL 1 YEAR) AS year_ratio,
    (SELECT sum(o.revenue) FROM months AS o
     WHERE o.pu_borough = m.pu_borough AND o.start BETWEEN date_trunc('year', m.start) AND m.start) AS year_to_date
FROM months AS m
