-- Control totals of the eleven models, given relations named staged and facts.
WITH marts(model, row_count) AS (
    SELECT unnest(['mart_revenue', 'mart_zone_demand', 'mart_driver_performance', 'mart_demand_patterns',
                   'mart_customer_behavior']),
        unnest([
            count(DISTINCT (pu_borough, rate_code_desc, date_trunc('month', pickup_datetime), taxi_type)),
            count(DISTINCT (pu_zone, pu_borough, time_slot, day_of_week_name, taxi_type)),
            count(DISTINCT (pu_zone, pu_borough, hour_of_day, is_weekend, taxi_type)),
            count(DISTINCT (day_of_week_name, hour_of_day, taxi_type)),
            count(DISTINCT (payment_type, vendor_id, taxi_type))
        ])
    FROM facts
)
SELECT
    'int_trips_unioned' AS model, 'view' AS materialization,
    count(*) AS row_count, count(*) AS trips, round(sum(total_amount), 2) AS revenue
FROM staged
UNION ALL
SELECT 'stg_yellow_tripdata', 'view', count(*), count(*), round(sum(total_amount), 2)
FROM staged WHERE taxi_type = 'yellow'
UNION ALL
SELECT 'stg_green_tripdata', 'view', count(*), count(*), round(sum(total_amount), 2)
FROM staged WHERE taxi_type = 'green'
UNION ALL
SELECT 'dim_zones', 'table', count(*), NULL, NULL FROM taxi_zone_lookup
UNION ALL
SELECT 'dim_time', 'table', count(*), NULL, NULL FROM (SELECT DISTINCT date_trunc('hour', pickup_datetime) FROM staged)
UNION ALL
SELECT 'fct_trips', 'incremental', count(*), count(*), round(sum(total_amount), 2) FROM facts
UNION ALL
SELECT model, 'table', row_count, (SELECT count(*) FROM facts), (SELECT round(sum(total_amount), 2) FROM facts)
FROM marts
