SELECT
    hour_timestamp,
    hour(hour_timestamp) AS hour_of_day,
    dayofweek(hour_timestamp) + 1 AS day_of_week_num,
    dayname(hour_timestamp) AS day_of_week_name,
    month(hour_timestamp) AS month,
    year(hour_timestamp) AS year,
    (day_of_week_name IN ('Saturday', 'Sunday')) IS TRUE AS is_weekend,
    if(hour_of_day <= 5, 'overnight',
       if(hour_of_day IN (7, 8, 9), 'morning_rush',
          if(hour_of_day IN (17, 18, 19), 'evening_rush', 'off_peak'))) AS time_slot
FROM (SELECT DISTINCT date_trunc('hour', pickup_datetime) AS hour_timestamp FROM $int_trips_unioned)
