SELECT
    taxi_type, _source_file, month_offset, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY taxi_type, _source_file) AS file_share,
    min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM $dated_rows
GROUP BY taxi_type, _source_file, month_offset
