WITH RECURSIVE trips AS (
    SELECT
        trip_id, pickup_datetime, dropoff_datetime, total_amount,
        (taxi_type, vendor_id, pu_location_id, do_location_id,
         TRY_CAST(fare_amount::VARCHAR AS DECIMAL(38, 9)), TRY_CAST(total_amount::VARCHAR AS DECIMAL(38, 9)))::VARCHAR
            AS likeness
    FROM $fct_trips
),
links AS (
    SELECT one.trip_id, other.trip_id AS peer
    FROM trips AS one JOIN trips AS other USING (likeness)
    WHERE one.trip_id <> other.trip_id
        AND abs(epoch_us(one.pickup_datetime) - epoch_us(other.pickup_datetime)) <= 10000000
        AND abs(epoch_us(one.dropoff_datetime) - epoch_us(other.dropoff_datetime)) <= 10000000
),
reach AS (
    FROM links
    UNION
    SELECT reach.trip_id, links.peer FROM reach JOIN links ON links.trip_id = reach.peer
),
clusters AS (
    SELECT
        reach.trip_id, first(peer ORDER BY pickup_datetime, dropoff_datetime) AS cluster_id, count(*) AS cluster_size
    FROM reach JOIN trips ON trips.trip_id = peer
    GROUP BY ALL
)
SELECT clusters.*, trip_id <> cluster_id AS is_surplus, total_amount FROM clusters JOIN trips USING (trip_id)
