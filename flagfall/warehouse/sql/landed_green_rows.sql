-- The landed green rows in the raw table's types.
SELECT
    * EXCLUDE (file_name) REPLACE (
        payment_type::BIGINT AS payment_type,
        if(trip_type = trunc(trip_type), TRY_CAST(trip_type AS BIGINT), NULL) AS trip_type
    ),
    file_name AS _source_file
FROM landed_green_tripdata
