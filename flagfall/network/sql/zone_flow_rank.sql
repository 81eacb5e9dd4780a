-- A zone's score is proportional to the expected visits of walks that start everywhere and end at a jump.
WITH RECURSIVE links AS (
    SELECT origin, destination, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS chance
    FROM $listed_trips
    GROUP BY origin, destination
),
walks(step, location_id, visits) AS (
    SELECT 0, locationid, 1::DOUBLE FROM taxi_zone_lookup
    UNION ALL
    SELECT step + 1, destination, sum(0.85 * chance * visits)
    FROM walks JOIN links ON origin = location_id
    WHERE step < 200
    GROUP BY ALL
)
SELECT
    location_id,
    (SELECT ifnull(sum(n), 0)::BIGINT FROM links WHERE origin = location_id) AS out_trips,
    (SELECT ifnull(sum(n), 0)::BIGINT FROM links WHERE destination = location_id) AS in_trips,
    visits / sum(visits) OVER () AS flow_score
FROM (SELECT location_id, sum(visits) AS visits FROM walks GROUP BY ALL)
