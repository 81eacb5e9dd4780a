WITH submitted AS (
    SELECT
        taxi_type, _source_file, count(*) AS raw_rows,
        count(*) FILTER (is_invalid_trip) AS invalid_rows,
        count(*) FILTER (NOT is_invalid_trip AND NOT is_paid) AS unpaid_rows
    FROM $keyed_rows
    GROUP BY ALL
),
kept AS (SELECT taxi_type, _source_file, count(*) AS n, sum(total_amount) AS fact_revenue FROM $fct_trips GROUP BY ALL)
SELECT
    submitted.*, raw_rows - invalid_rows - unpaid_rows - ifnull(n, 0) AS duplicate_rows,
    ifnull(n, 0) AS fact_rows, fact_revenue
FROM submitted LEFT JOIN kept USING (taxi_type, _source_file)
