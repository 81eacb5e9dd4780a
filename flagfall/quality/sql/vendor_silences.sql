WITH days AS (
    SELECT taxi_type, vendor_id, pickup_datetime::DATE AS day, count(*) AS row_count
    FROM $dated_rows
    WHERE month_offset = 0
    GROUP BY ALL
),
paces AS (
    SELECT taxi_type, vendor_id, sum(row_count) AS row_count, max(day) - min(day) + 1 AS days FROM days GROUP BY ALL
),
gaps AS (
    SELECT taxi_type, vendor_id, day + 1 AS first_day,
        ifnull(lead(day) OVER (PARTITION BY taxi_type, vendor_id ORDER BY day) - 1, max(day) OVER ()) AS last_day
    FROM days
)
SELECT gaps.*, last_day - first_day + 1 AS silent_days, silent_days * row_count / days AS expected_rows
FROM gaps JOIN paces ON paces.taxi_type = gaps.taxi_type AND paces.vendor_id IS NOT DISTINCT FROM gaps.vendor_id
WHERE expected_rows >= 10
