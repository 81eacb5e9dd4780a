"""Publish two catalog schemas: an engineering schema with every model and an analyst schema without zone columns.

Tables and views are registered in the Spark catalog and share its lifetime: they last across the sessions
of one application by default, and are permanent when Spark is configured with a metastore.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from flagfall.datasets import FACT_TABLE, Warehouse
from flagfall.functions.sql import register_sql_functions
from flagfall.operators.evolution import quote_identifier
from flagfall.plans.marts import MARTS
from flagfall.plans.measures import row_count
from flagfall.privacy.masking import MASKED_TRIPS, drop_zone_columns
from flagfall.session import run_concurrently
from flagfall.sources.names import CatalogSchema
from flagfall.warehouse.models import DIMENSIONS, VIEWS, refresh_subtotals, publish_view

# These marts include zone in their grain, so analysts get separate tables aggregated by the remaining keys.
ZONE_MARTS = ("mart_zone_demand", "mart_driver_performance")


def publish_schemas(
    warehouse: Warehouse, schema: str, analyst_schema: str | None = None
) -> None:
    """Register the warehouse's existing tables in the catalog and configure later jobs to keep them in sync."""
    analyst_schema = analyst_schema or warehouse.settings.latest().get("analyst_schema")
    if analyst_schema and analyst_schema.lower() == schema.lower():
        raise ValueError("the analysts need a schema apart from the one with zones")
    warehouse.name_in(schema)
    analyst_schema_changed = analyst_schema != warehouse.settings.latest().get(
        "analyst_schema"
    )
    if analyst_schema_changed:
        warehouse.settings.record(analyst_schema=analyst_schema)
    if all(warehouse.stored(name).exists() for name in (FACT_TABLE, *MARTS)):
        refresh_analyst_layer(warehouse, regroup=analyst_schema_changed)


def refresh_analyst_layer(warehouse: Warehouse, regroup: bool = True) -> None:
    """Publish the trips and the five marts at borough level to the analyst schema, if one is configured."""
    if not (schema_name := warehouse.settings.latest().get("analyst_schema")):
        return
    engineering_schema = warehouse.schema()
    analyst_schema = CatalogSchema(warehouse.spark, schema_name)
    tables = {mart: warehouse.stored(f"{mart}_by_borough") for mart in ZONE_MARTS}
    if stale_marts := [
        mart for mart, table in tables.items() if regroup or not table.exists()
    ]:
        subtotals_df = refresh_subtotals(warehouse).withColumn("pu_zone", lit(""))
        borough_dfs = {
            mart: drop_zone_columns(MARTS[mart].from_subtotals(subtotals_df))
            for mart in stale_marts
        }
        run_concurrently(
            warehouse.spark,
            [
                partial(tables[mart].overwrite, borough_dfs[mart])
                for mart in stale_marts
            ],
        )

    analyst_schema.create()
    for view, model in {
        MASKED_TRIPS: FACT_TABLE,
        **{mart: mart for mart in MARTS},
    }.items():
        if model in tables:
            analyst_schema.name_table(view, tables[model])
        else:
            columns = drop_zone_columns(engineering_schema.read(model)).columns
            analyst_schema.name_view(
                view,
                columns,
                f"SELECT {', '.join(columns)} FROM {engineering_schema / model}",
            )


def register_session_views_and_functions(warehouse: Warehouse) -> None:
    """Register session-scoped views for all models and the masked trips, plus the fare and time SQL functions."""
    register_sql_functions(warehouse.spark)
    for name in VIEWS:
        publish_view(warehouse, name)
    for name in (*DIMENSIONS, FACT_TABLE, *MARTS):
        warehouse.table(name).createOrReplaceTempView(name)
    drop_zone_columns(warehouse.spark.table(FACT_TABLE)).createOrReplaceTempView(
        MASKED_TRIPS
    )


def describe_published_columns(schema: CatalogSchema) -> DataFrame:
    """Return the type, description and non-null count of every column in the schema's tables and views."""

    def describe_table(name: str, table_type: str) -> DataFrame:
        df = schema.read(name)
        descriptions = {
            column.name: column.description
            for column in schema.spark.catalog.listColumns(schema / name)
        }

        def describe_column(field_name: str, data_type: str) -> Column:
            description = descriptions[field_name]
            return struct(
                lit(field_name).alias("column_name"),
                lit(table_type).alias("table_type"),
                lit(data_type).alias("data_type"),
                count(quote_identifier(field_name)).alias("filled_rows"),
                lit("Sensitive" in (description or "")).alias("is_sensitive"),
                lit(description).cast("string").alias("description"),
            )

        stats_df = df.agg(
            array(*(describe_column(*field) for field in df.dtypes)).alias("columns")
        )
        return stats_df.select(lit(name).alias("table_name"), inline("columns"))

    return reduce(
        DataFrame.union, [describe_table(*entry) for entry in schema.contents().items()]
    )


def get_analyst_totals(schema: CatalogSchema) -> DataFrame:
    """Return column names, trip counts and revenue for each analyst table or view, by feed and pickup borough."""

    def aggregate_totals(name: str) -> DataFrame:
        df = schema.read(name)

        def find_column(*columns: str, default: Column) -> Column:
            return next(
                (col(column) for column in columns if column in df.columns), default
            )

        borough = find_column("pu_borough", default=lit(None).cast("string"))
        null_double = lit(None).cast("double")
        return df.groupBy(
            lit(name).alias("table_name"), "taxi_type", borough.alias("pu_borough")
        ).agg(
            lit(",".join(sorted(df.columns))).alias("column_names"),
            row_count(),
            F.sum(find_column("total_trips", default=lit(1))).alias("trips"),
            F.sum(
                find_column("total_amount", "gross_revenue", default=null_double)
            ).alias("revenue"),
            F.max(
                find_column(
                    "revenue_per_mile", "avg_revenue_per_mile", default=null_double
                )
            ).alias("max_revenue_per_mile"),
        )

    return reduce(DataFrame.union, map(aggregate_totals, schema.contents()))
