"""Read-only audits that compare files in a landing folder with the raw tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from flagfall.datasets import TripData
from flagfall.functions.arithmetic import or_zero
from flagfall.functions.keys import row_fingerprint
from flagfall.operators.evolution import (
    fields_by_name,
    align_to_schema,
    lossless_cast,
    quote_identifier,
)
from flagfall.sources.feeds import FEEDS, SOURCE_FILE, list_source_files
from flagfall.sources.landing import (
    FIRST_MONTH,
    list_expected_files,
    list_published_files,
    read_files,
)
from flagfall.sources.storage import Folder

_DRIFT_SCHEMA = "column_name string, drift string, table_type string, file_type string, filled_values long, lost_values long"


def audit_landing(
    data: TripData, landing_dir: str, as_of: str, first: str = FIRST_MONTH
) -> DataFrame:
    """Classify each expected file as ``not_published``, ``waiting``, ``loaded``, ``changed`` or ``vanished``.

    File rows are aligned to the raw table's schema, as during a load, and matched to identical table rows.
    A file is ``loaded`` only if all rows match. ``unloaded_rows`` counts unmatched rows in the file and
    ``stale_rows`` counts those in the table. Only fingerprints are shuffled.
    """
    landing = Folder(data.spark, landing_dir)
    file_name = col("file_name")
    audits = []
    for feed in FEEDS:
        paths, raw = list_published_files(landing, feed, as_of, first), data.raw(feed)
        fingerprint = row_fingerprint(
            [quote_identifier(column) for column in raw.columns]
        )
        sources = [
            (raw, 0),
            *(
                (align_to_schema(df, raw.schema), 1)
                for df in read_files(data.spark, paths)
            ),
        ]
        tagged = [
            df.select(SOURCE_FILE, fingerprint, lit(in_file), lit(1 - in_file))
            for df, in_file in sources
        ]
        fingerprints = reduce(DataFrame.union, tagged).toDF(
            "file_name", "row", "file_rows", "loaded_rows"
        )

        count_aggs = [
            or_zero(F.sum(count_column)).alias(count_column)
            for count_column in ("file_rows", "loaded_rows")
        ]
        matched_count = least("file_rows", "loaded_rows")
        file_counts = (
            fingerprints.groupBy(file_name, "row")
            .agg(*count_aggs)
            .groupBy(file_name)
            .agg(*count_aggs, F.sum(matched_count).alias("paired"))
        )
        expected_names = [
            file.file_name for file in list_expected_files(feed, as_of, first)
        ]
        expected_files = data.spark.range(1).select(
            explode(lit(expected_names)).alias("file_name")
        )

        unloaded_count = col("file_rows") - col("paired")
        stale_count = col("loaded_rows") - col("paired")
        has_landed = file_name.isin(list(paths))
        was_loaded = col("loaded_rows") > 0
        status = (
            when(~has_landed, when(was_loaded, "vanished").otherwise("not_published"))
            .when(~was_loaded, "waiting")
            .when(unloaded_count + stale_count == 0, "loaded")
            .otherwise("changed")
        )
        audit = expected_files.join(file_counts, "file_name", "left").fillna(0)
        audit = audit.withColumns(
            {
                "unloaded_rows": unloaded_count,
                "stale_rows": stale_count,
                "status": status,
            }
        )
        audits.append(
            audit.select(lit(feed.name).alias("taxi_type"), "*").drop("paired")
        )
    return reduce(DataFrame.union, audits)


def waiting_schema_drift(
    data: TripData, landing_dir: str, as_of: str, first: str = FIRST_MONTH
) -> DataFrame:
    """Run :func:`detect_schema_drift` on each landed file not yet loaded, using the file's own schema."""
    landing = Folder(data.spark, landing_dir)
    drift_reports = []
    for feed in FEEDS:
        raw = data.raw(feed)
        paths, loaded_files = list_published_files(
            landing, feed, as_of, first
        ), list_source_files(raw)
        pending_dfs = read_files(
            data.spark,
            {name: path for name, path in paths.items() if name not in loaded_files},
        )
        for df in pending_dfs or [raw.limit(0)]:
            drift_reports.append(
                detect_schema_drift(raw.schema, df).select(
                    lit(feed.name).alias("taxi_type"), "*"
                )
            )
    return reduce(DataFrame.union, drift_reports)


def detect_schema_drift(table_schema: StructType, landed: DataFrame) -> DataFrame:
    """Classify each column as ``new``, ``missing``, ``retyped`` or ``unchanged``, per file.

    The files in ``landed`` must share one schema. ``filled_values`` counts a file's non-null values, and
    ``lost_values`` counts those that cannot be cast losslessly to the table's type.
    """
    table_fields = fields_by_name(table_schema)
    file_fields = fields_by_name(landed.schema)

    def build_drift_struct(
        name: str, table_field: StructField | None, file_field: StructField | None
    ) -> Column:
        non_null_count = preserved_count = (
            count(quote_identifier(file_field.name)) if file_field else lit(0)
        )
        if not (table_field and file_field):
            drift_type = "new" if file_field else "missing"
        elif table_field.dataType == file_field.dataType:
            drift_type = "unchanged"
        else:
            drift_type = "retyped"
            preserved_count = count(
                lossless_cast(
                    col(quote_identifier(file_field.name)),
                    file_field.dataType,
                    table_field.dataType,
                )
            )
        labels = (
            name,
            drift_type,
            table_field and table_field.dataType.simpleString(),
            file_field and file_field.dataType.simpleString(),
        )
        return struct(
            *map(lit, labels), non_null_count, non_null_count - preserved_count
        ).cast(StructType.fromDDL(_DRIFT_SCHEMA))

    column_names = [
        name for name in {**table_fields, **file_fields} if name != SOURCE_FILE
    ]
    drift_structs = array(
        *[
            build_drift_struct(name, table_fields.get(name), file_fields.get(name))
            for name in column_names
        ]
    )
    return (
        landed.groupBy(SOURCE_FILE)
        .agg(drift_structs.alias("columns"))
        .select(SOURCE_FILE, inline("columns"))
    )
