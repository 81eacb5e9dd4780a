"""Source file audits: column profiles, row count reconciliation and out-of-period rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct
from pyspark.sql.types import NumericType

from flagfall.datasets import open_trips
from flagfall.functions.arithmetic import or_zero
from flagfall.functions.clock import to_month_index
from flagfall.operators.evolution import quote_identifier
from flagfall.operators.ranking import share_of_total
from flagfall.plans.facts import is_revenue_trip, build_revenue_trips
from flagfall.plans.measures import pickup_range_aggs, row_count
from flagfall.sources.feeds import FEEDS, SOURCE_FILE, Feed, file_month_number

FILE_KEY = ("taxi_type", SOURCE_FILE)


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute the null count, negative count and range of each numeric column per source file.

    All columns are aggregated in a single pass and only then unpivoted into rows.
    """

    def build_column_profile(name: str) -> Column:
        quoted_name = quote_identifier(name)
        return struct(
            lit(name.lower()),
            count(quoted_name),
            count_if(col(quoted_name) < 0),
            F.min(quoted_name),
            F.max(quoted_name),
        ).cast(
            "struct<column_name:string,filled:bigint,negative_count:bigint,min_value:double,max_value:double>"
        )

    profiles = [
        build_column_profile(field.name)
        for field in raw.schema
        if isinstance(field.dataType, NumericType)
    ]
    file_profiles = raw.groupBy(SOURCE_FILE).agg(
        row_count(), array(*profiles).alias("columns")
    )
    return file_profiles.select(SOURCE_FILE, "row_count", inline("columns")).select(
        SOURCE_FILE,
        "column_name",
        "row_count",
        (col("row_count") - col("filled")).alias("null_count"),
        "negative_count",
        "min_value",
        "max_value",
        (col("filled") == 0).alias("is_absent"),
    )


def compute_row_funnel(staged: DataFrame) -> DataFrame:
    """Count invalid, unpaid, duplicate and fact rows per file, and sum the fact revenue."""
    staged_counts = staged.groupBy(*FILE_KEY).agg(
        count("*").alias("raw_rows"),
        count_if("is_invalid_trip").alias("invalid_rows"),
        count_if(is_revenue_trip()).alias("paid_rows"),
    )
    facts_by_file = build_revenue_trips(staged, [*FILE_KEY, "total_amount"]).groupBy(
        *FILE_KEY
    )
    facts_by_file = facts_by_file.agg(
        count("*").alias("kept_rows"), F.sum("total_amount").alias("fact_revenue")
    )
    return staged_counts.join(facts_by_file, list(FILE_KEY), "left").select(
        *FILE_KEY,
        "raw_rows",
        "invalid_rows",
        (col("raw_rows") - col("invalid_rows") - col("paid_rows")).alias("unpaid_rows"),
        (col("paid_rows") - or_zero("kept_rows")).alias("duplicate_rows"),
        or_zero("kept_rows").alias("fact_rows"),
        "fact_revenue",
    )


def count_by_month_offset(staged: DataFrame) -> DataFrame:
    """Count each file's rows by the offset from file month to pickup month (negative for earlier pickups)."""
    monthly_groups = staged.groupBy(
        *FILE_KEY, to_month_index(col("pickup_datetime")).alias("month")
    )
    offset = (
        (col("month") - file_month_number(col(SOURCE_FILE)))
        .cast("bigint")
        .alias("month_offset")
    )
    offset_counts = (
        monthly_groups.agg(row_count(), *pickup_range_aggs())
        .groupBy(*FILE_KEY, offset)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
        )
    )
    share = share_of_total("row_count", within=FILE_KEY).alias("file_share")
    return offset_counts.select(
        *FILE_KEY, "month_offset", "row_count", share, "first_pickup", "last_pickup"
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of every loaded file to reveal new columns, missing columns and outliers."""
    data = open_trips(spark, data_dir)
    return _union_feed_results(
        {feed: profile_columns(data.raw(feed)) for feed in FEEDS}
    )


def source_file_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and fact row counts for each source file."""
    return compute_row_funnel(open_trips(spark, data_dir).staged())


def out_of_period_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts per file and month offset to reveal late-arriving and misdated rows."""
    return count_by_month_offset(open_trips(spark, data_dir).staged())


def _union_feed_results(results: dict[Feed, DataFrame]) -> DataFrame:
    labelled = [
        df.select(lit(feed.name).alias("taxi_type"), "*")
        for feed, df in results.items()
    ]
    return reduce(DataFrame.unionByName, labelled)
