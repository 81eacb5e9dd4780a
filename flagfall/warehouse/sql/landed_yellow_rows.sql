-- The landed yellow rows in the raw table's types.
SELECT
    * EXCLUDE (file_name) REPLACE (
        if(passenger_count = trunc(passenger_count), TRY_CAST(passenger_count AS BIGINT), NULL) AS passenger_count,
        if(ratecodeid = trunc(ratecodeid), TRY_CAST(ratecodeid AS BIGINT), NULL) AS ratecodeid
    ),
    file_name AS _source_file
FROM landed_yellow_tripdata
