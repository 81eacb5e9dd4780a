"""Every report that can be run by name. Each takes a session and the folder that holds the data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flagfall.learning import (
    anomalies,
    durations,
    fares,
    forecast,
    rate_codes,
    tips,
    zone_profiles,
)
from flagfall.network import communities, travel_times, walks
from flagfall.privacy import masking, release, risk
from flagfall.quality import duplicates, files, refunds, suite, vendors, zones
from flagfall.reports import (
    customers,
    demand,
    earnings,
    fleet,
    revenue,
    routes,
    sampling,
    shifts,
)
from flagfall.warehouse import dry_runs, increments, ingest

Report = Callable[[SparkSession, str], DataFrame]

REPORTS_BY_TOPIC: dict[str, list[Report]] = {
    "Earnings": [
        earnings.north_star,
        earnings.best_zones_by_slot,
        earnings.best_shift_routes,
        earnings.approx_revenue_per_mile_quantiles,
        walks.start_zone_value,
    ],
    "Revenue": [
        revenue.revenue_by_rate_type,
        revenue.airport_premium,
        revenue.revenue_growth,
        revenue.gross_revenue_with_flex,
        revenue.fare_component_mix,
        revenue.congestion_fee_impact,
        refunds.refund_matching,
        refunds.net_revenue,
    ],
    "Demand and customers": [
        demand.busiest_days_and_hours,
        demand.daily_demand_trend,
        demand.hourly_demand_series,
        customers.customer_payment_split,
        customers.green_hail_vs_dispatch,
        sampling.stratified_trip_sample,
    ],
    "Fleet and routes": [
        fleet.zone_hour_utilization,
        fleet.zone_net_flow,
        fleet.peak_concurrent_trips,
        fleet.next_fare_wait,
        shifts.inferred_cab_shifts,
        routes.borough_flow_matrix,
        routes.route_fare_outliers,
        routes.approx_heavy_routes,
        routes.approx_service_coverage,
        walks.zone_flow_rank,
        travel_times.zone_travel_times,
        communities.zone_communities,
    ],
    "Data quality": [
        suite.dq_failing_rows,
        suite.dq_unaccepted_values,
        suite.dq_orphan_zones,
        duplicates.trip_surrogate_keys,
        duplicates.dq_duplicate_submissions,
        duplicates.near_duplicate_clusters,
        files.raw_column_profile,
        files.source_file_funnel,
        files.out_of_period_rows,
        vendors.invalid_trip_reasons,
        vendors.reconciliation_monitor,
        vendors.reporting_gap_compat,
        vendors.excluded_payment_monitor,
        vendors.vendor_silences,
    ],
    "Privacy": [
        masking.mask_to_borough,
        masking.hash_sensitive_fields,
        release.anonymous_trip_counts,
        risk.reidentification_risk,
        risk.recurring_journeys,
    ],
    "Models": [
        fares.fare_model,
        durations.trip_duration_model,
        tips.tip_model,
        rate_codes.rate_code_imputation,
        forecast.demand_forecast,
        zone_profiles.zone_profile_clusters,
        anomalies.trip_anomaly_scores,
    ],
    "Previews of pending changes (these need an extract)": [
        ingest.ingest_plan,
        zones.zone_list_changes,
        increments.high_water_mark_losses,
        dry_runs.fct_trips_incremental,
        dry_runs.fct_trips_merge_by_file,
        dry_runs.mart_revenue_incremental,
        dry_runs.fact_month_rebuild,
        dry_runs.replace_resent_files,
        dry_runs.fact_zone_restatement,
        dry_runs.fact_table_audit,
        dry_runs.warehouse_release_diff,
        dry_runs.warehouse_catalog,
        dry_runs.analyst_layer,
    ],
}

REPORTS = {
    report.__name__: report
    for reports in REPORTS_BY_TOPIC.values()
    for report in reports
}
