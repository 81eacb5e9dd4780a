-- The raw green table after loading the landed files that it lacked.
FROM raw_green_tripdata
UNION ALL BY NAME
FROM $landed_green_rows WHERE _source_file NOT IN (SELECT _source_file FROM raw_green_tripdata)
