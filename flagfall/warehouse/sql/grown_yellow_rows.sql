-- The raw yellow table after loading the landed files that it lacked.
FROM raw_yellow_tripdata
UNION ALL BY NAME
FROM $landed_yellow_rows WHERE _source_file NOT IN (SELECT _source_file FROM raw_yellow_tripdata)
