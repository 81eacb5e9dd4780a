SELECT
    taxi_type, column_name, checked::BIGINT AS bad_value, severity,
    count(*) AS row_count, min(_source_file) AS first_file, max(_source_file) AS last_file
FROM $staging_check_results
WHERE fails AND check_name = 'accepted_values'
GROUP BY ALL
