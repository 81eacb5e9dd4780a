"""The staging logic in Spark SQL, because a catalog can only persist a view as SQL text."""

from collections.abc import Collection, Mapping

from flagfall.functions.codes import PAYMENT_TYPES, RATE_CODES, TRIP_TYPES
from flagfall.functions.fares import (
    CHARGE_COLUMNS,
    GAP_TOLERANCE,
    OVERCOUNTED,
    RECONCILED,
    UNDERREPORTED,
)
from flagfall.plans.staging import STAGED_COLUMNS, VALIDITY_RULES, get_column_renames
from flagfall.sources.feeds import Feed

ALL_TRIPS_VIEW = "int_trips_unioned"


def build_staging_query(
    feed: Feed, raw_table: str, raw_columns: Collection[str]
) -> str:
    """Build the SQL equivalent of :func:`~flagfall.plans.staging.stage` for a raw table with the given columns."""
    renames = get_column_renames(feed)
    types = {field.name: field.dataType.simpleString() for field in feed.schema}
    source_exprs = {
        renames.get(name, name): (
            name if name in raw_columns else _typed_null_sql(types[name])
        )
        for name in types
    }
    airport_exprs = {
        "is_airport_trip": "airport_fee > 0" if feed.serves_airports else "false"
    }
    trip_type_expr = (
        _decode_sql("trip_type", TRIP_TYPES, "Unknown")
        if feed.reports_trip_type
        else _typed_null_sql("string")
    )
    projections = [
        {
            "airport_fee": _typed_null_sql("double"),
            "trip_type": _typed_null_sql("bigint"),
            **source_exprs,
        },
        {
            **airport_exprs,
            "taxi_type": f"'{feed.name}'",
            "trip_type_desc": trip_type_expr,
            "cbd_congestion_fee": "coalesce(cbd_congestion_fee, 0)",
            "calculated_total": " + ".join(
                f"coalesce({charge}, 0)" for charge in CHARGE_COLUMNS
            ),
            "trip_duration_min": "(dropoff_datetime - pickup_datetime) div INTERVAL 1 MINUTE",
            "payment_type_desc": _decode_sql("payment_type", PAYMENT_TYPES, "Other"),
            "rate_code_desc": _decode_sql("rate_code_id", RATE_CODES, "Unknown"),
        },
        {"reporting_gap": "total_amount - calculated_total"},
        {
            "reconciliation_status": f"CASE WHEN reporting_gap > {GAP_TOLERANCE}D THEN '{UNDERREPORTED}' "
            f"WHEN reporting_gap >= -{GAP_TOLERANCE}D THEN '{RECONCILED}' ELSE '{OVERCOUNTED}' END",
            "is_invalid_trip": f"coalesce(least({', '.join(VALIDITY_RULES.values())}) <= 0, false)",
        },
    ]
    source, columns = raw_table, {}
    for projection in projections:
        columns = {**{name: name for name in columns}, **projection}
        source = f"(SELECT {', '.join(f'{expr} AS {name}' for name, expr in columns.items())} FROM {source})"
    return f"SELECT {', '.join(STAGED_COLUMNS)} FROM {source}"


def _decode_sql(code_column: str, labels: Mapping[int, str], fallback: str) -> str:
    cases = " ".join(f"WHEN {value} THEN '{label}'" for value, label in labels.items())
    return f"CASE {code_column} {cases} ELSE '{fallback}' END"


def _typed_null_sql(data_type: str) -> str:
    return f"CAST(NULL AS {data_type})"
