-- The keyed rows with the number of months from their file's month to their pickup's.
SELECT
    *,
    date_diff(
        'month', try_strptime(regexp_extract(_source_file, '(\d{4}-\d{2})\.parquet\z', 1), '%Y-%m'), pickup_datetime
    ) AS month_offset
FROM $keyed_rows
