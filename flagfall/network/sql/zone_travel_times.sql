WITH RECURSIVE links AS (
    SELECT origin, destination, quantile_disc(trip_duration_min, 0.5) AS direct_minutes
    FROM $listed_trips
    WHERE origin <> destination AND trip_duration_min IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 3
),
chains(from_location_id, to_location_id, minutes, legs) USING KEY (from_location_id, to_location_id) AS (
    SELECT origin, destination, direct_minutes, 1::BIGINT FROM links
    UNION ALL
    SELECT chains.from_location_id, destination, min(chains.minutes + direct_minutes), min(chains.legs) + 1
    FROM chains
    JOIN links ON origin = chains.to_location_id AND destination <> chains.from_location_id
    LEFT JOIN recurring.chains AS known
        ON known.from_location_id = chains.from_location_id AND known.to_location_id = destination
    WHERE (chains.minutes + direct_minutes >= known.minutes) IS NOT TRUE
    GROUP BY ALL
)
SELECT chains.*, direct_minutes
FROM chains LEFT JOIN links ON origin = from_location_id AND destination = to_location_id
