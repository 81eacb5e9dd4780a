SELECT
    taxi_type, vendor_id, reconciliation_status, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY taxi_type, vendor_id) AS vendor_share,
    round(sum(reporting_gap), 2) AS gap_sum,
    round(max(abs(reporting_gap)), 2) AS max_abs_gap,
    (vendor_id IN (1, 2, 6, 7)) IS TRUE AS is_known_vendor
FROM $int_trips_unioned
GROUP BY taxi_type, vendor_id, reconciliation_status
