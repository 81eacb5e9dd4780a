SELECT *, if(failures = 0, 'pass', if(severity = 'warn', 'warn', 'fail')) AS status
FROM (
    SELECT
        'stg_' || taxi_type || '_tripdata' AS model, check_name, column_name, severity,
        if(check_name = 'accepted_values', count(DISTINCT checked) FILTER (fails), count(*) FILTER (fails)) AS failures
    FROM $staging_check_results
    GROUP BY taxi_type, check_name, column_name, severity
)
