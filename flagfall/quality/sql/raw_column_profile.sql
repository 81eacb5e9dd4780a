WITH cells AS (
    SELECT 'yellow' AS taxi_type, *
    FROM (
        SELECT _source_file, COLUMNS(lambda name: NOT regexp_matches(name, '_datetime|_flag|_source_file'))::DOUBLE
        FROM raw_yellow_tripdata
    ) UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(* EXCLUDE (_source_file))))
    UNION ALL
    SELECT 'green', *
    FROM (
        SELECT _source_file, COLUMNS(lambda name: NOT regexp_matches(name, '_datetime|_flag|_source_file'))::DOUBLE
        FROM raw_green_tripdata
    ) UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(* EXCLUDE (_source_file))))
)
SELECT
    taxi_type, _source_file, column_name, count(*) AS row_count,
    count(*) FILTER (number IS NULL) AS null_count, count(*) FILTER (number < 0) AS negative_count,
    min(number) AS min_value, max(number) AS max_value, count(number) = 0 AS is_absent
FROM cells
GROUP BY ALL
