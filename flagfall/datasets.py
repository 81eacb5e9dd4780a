"""Trip data sources for jobs and reports: a Parquet extract and a warehouse."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth, lpad
from pyspark.sql.types import StructType

from flagfall.functions.clock import month_label, format_year_month
from flagfall.plans.dimensions import (
    ZONE_NAME_COLUMNS,
    hour_dimension,
    build_zone_dimension,
)
from flagfall.plans.facts import FACT_COLUMNS, build_revenue_trips, build_trip_facts
from flagfall.plans.marts import MARTS
from flagfall.plans.staging import STAGED_COLUMNS, stage
from flagfall.plans.staging_sql import ALL_TRIPS_VIEW, build_staging_query
from flagfall.sources.feeds import (
    FEEDS,
    LANDED_FILE,
    SOURCE_FILE,
    Feed,
    list_source_files,
)
from flagfall.sources.monthly_table import Month, MonthlyTable, in_months
from flagfall.sources.names import CatalogSchema
from flagfall.sources.raw_table import RawTable
from flagfall.sources.scratch import materialize, create_scratch_folder, work_tables
from flagfall.sources.storage import DELTA_ENCODING_OPTIONS, Folder, Journal
from flagfall.sources.stored_table import JOURNAL_DIR, StoredTable
from flagfall.sources.zone_list import ZONE_LIST_SCHEMA

ZONE_TABLE = "dim_zones"
HOUR_TABLE = "dim_time"
FACT_TABLE = "fct_trips"
REVENUE_MART = "mart_revenue"
SUBTOTAL_TABLE = "trip_subtotals"
NAMED_TABLES = (
    *(feed.raw_table for feed in FEEDS),
    ZONE_TABLE,
    HOUR_TABLE,
    FACT_TABLE,
    *MARTS,
)

DAY = "pickup_day"

# Tables are written concurrently, but catalog updates to a schema must be serialized.
_TEMP_VIEW_LOCK = threading.RLock()


class TripData(ABC):
    """Interface for reading trips from the raw, staging and fact layers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    @abstractmethod
    def raw(self, feed: Feed) -> DataFrame:
        """Return a feed's rows as loaded, with all source columns."""

    @abstractmethod
    def staged(
        self, *feeds: Feed, months: Collection[Month] | None = None
    ) -> DataFrame:
        """Return staged rows for the given feeds (default: both), optionally filtered by pickup month."""

    @abstractmethod
    def zones(self) -> DataFrame:
        """Return the zone dimension."""

    @abstractmethod
    def hours(self) -> DataFrame:
        """Return the hour dimension."""

    @abstractmethod
    def facts(
        self, *columns: str, months: Collection[Month] | None = None
    ) -> DataFrame:
        """Return the given fact columns (default: all). Selecting fewer columns and months is cheaper."""

    @abstractmethod
    def reusable(self, facts: DataFrame) -> DataFrame:
        """Return a selection of :meth:`facts` in a form that is cheap to scan repeatedly."""


class Extract(TripData):
    """A read-only directory of ``<table>.parquet`` inputs. Facts are recomputed for each query."""

    def table(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read an input table. An explicit schema avoids a Spark job for schema inference."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.folder / f"{name}.parquet")

    def landed(self, feed: Feed) -> DataFrame:
        """Return rows from files pending ingestion, with the file name in ``_source_file``."""
        return self.table(feed.landed_table).withColumnRenamed(LANDED_FILE, SOURCE_FILE)

    def newly_landed(self, feed: Feed) -> DataFrame:
        """Return the landed rows, excluding new versions of files that are already loaded."""
        loaded_files = list_source_files(self.table(feed.raw_table, feed.schema))
        return self.landed(feed).filter(~col(SOURCE_FILE).isin(loaded_files))

    def revised_zones(self) -> DataFrame:
        """Return the next version of the zone dimension."""
        return self._zones_in("taxi_zone_revision")

    def raw(self, feed: Feed) -> DataFrame:
        return self.table(feed.raw_table)

    def staged(
        self, *feeds: Feed, months: Collection[Month] | None = None
    ) -> DataFrame:
        df = stage(
            {feed: self.table(feed.raw_table, feed.schema) for feed in feeds or FEEDS}
        )
        return (
            df
            if months is None
            else df.filter(in_months(month_label(col("pickup_datetime")), months))
        )

    def zones(self) -> DataFrame:
        return self._zones_in("taxi_zone_lookup")

    def hours(self) -> DataFrame:
        return hour_dimension(self.staged())

    def facts(
        self, *columns: str, months: Collection[Month] | None = None
    ) -> DataFrame:
        if columns and set(columns).isdisjoint(ZONE_NAME_COLUMNS):
            return build_revenue_trips(self.staged(months=months), columns)
        return build_trip_facts(
            self.staged(months=months), self.zones(), columns or FACT_COLUMNS
        )

    def reusable(self, facts: DataFrame) -> DataFrame:
        return materialize(facts)

    def _zones_in(self, table_name: str) -> DataFrame:
        return build_zone_dimension(self.table(table_name, ZONE_LIST_SCHEMA.lower()))


class Warehouse(TripData):
    """A directory of tables maintained by this library. Facts are read from the stored fact table.

    Once the tables are registered with :meth:`name_in`, every write keeps their catalog entries in sync.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.settings = Journal(spark, self.folder / "_settings")

    @classmethod
    def create(cls, spark: SparkSession, path: str | None = None) -> "Warehouse":
        """Open a warehouse, creating its directory if needed. Without a path, it exists only until Spark stops."""
        warehouse = cls(spark, path or create_scratch_folder(spark, "warehouse").path)
        warehouse.folder.create()
        return warehouse

    @cached_property
    def raw_tables(self) -> dict[Feed, RawTable]:
        """The raw table for each feed."""
        return {
            feed: RawTable(
                self.spark,
                self.folder / feed.raw_table,
                feed,
                partial(self._update_name, feed.raw_table),
            )
            for feed in FEEDS
        }

    @cached_property
    def fact_table(self) -> MonthlyTable:
        """The fact table, partitioned by pickup month and day to limit the data rewritten by a correction."""
        pickup_ts = col("pickup_datetime")
        on_change = partial(self._update_name, FACT_TABLE)
        day_partition = {DAY: lpad(dayofmonth(pickup_ts).cast("string"), 2, "0")}
        path = self.folder / FACT_TABLE
        return MonthlyTable(
            self.spark,
            path,
            month_label(pickup_ts),
            day_partition,
            on_change=on_change,
            options=DELTA_ENCODING_OPTIONS,
        )

    @cached_property
    def subtotal_table(self) -> MonthlyTable:
        """Monthly fact subtotals that let the marts skip unchanged months. An internal table, not a model."""
        return MonthlyTable(
            self.spark,
            self.folder / SUBTOTAL_TABLE,
            format_year_month(col("year"), col("month")),
        )

    @cached_property
    def revenue_mart(self) -> MonthlyTable:
        """The revenue mart, the only mart partitioned by month for incremental refresh."""
        month = format_year_month(col("year"), col("month"))
        on_change = partial(self._update_name, REVENUE_MART)
        return MonthlyTable(
            self.spark, self.folder / REVENUE_MART, month, on_change=on_change
        )

    def stored(self, name: str) -> StoredTable:
        """Return the table handle for a raw table, model or report."""
        raw_by_name = {
            feed.raw_table: raw_table.table
            for feed, raw_table in self.raw_tables.items()
        }
        partitioned = {
            FACT_TABLE: self.fact_table,
            REVENUE_MART: self.revenue_mart,
            **raw_by_name,
        }.get(name)
        return partitioned or StoredTable(
            self.spark, self.folder / name, on_change=partial(self._update_name, name)
        )

    def table(self, name: str) -> DataFrame:
        """Read a stored model or report."""
        return self.stored(name).read()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.stored(name)
        table.overwrite(df)
        return table.read()

    def publish_zones(self, zones: DataFrame) -> DataFrame:
        """Overwrite the zone dimension and read it back. ``zones`` may be derived from the existing table."""
        if not self.stored(ZONE_TABLE).exists():
            return self.publish(ZONE_TABLE, zones)
        with work_tables(self.spark) as checkpoint:
            return self.publish(ZONE_TABLE, checkpoint(zones))

    def schema(self) -> CatalogSchema | None:
        """Return the catalog schema the tables are registered in, if any."""
        name = self.settings.latest().get("schema")
        return CatalogSchema(self.spark, name) if name else None

    def name_in(self, schema_name: str) -> None:
        """Register the raw tables and all models in a catalog schema. No data is copied or rebuilt."""
        self._name(CatalogSchema(self.spark, schema_name))
        if self.settings.latest().get("schema") != schema_name:
            self.settings.record(schema=schema_name)

    def _update_name(self, table_name: str) -> None:
        if table_name in NAMED_TABLES and (schema := self.schema()):
            with _TEMP_VIEW_LOCK:
                self._name(schema, [table_name] if schema.exists() else NAMED_TABLES)

    def _name(
        self, schema: CatalogSchema, table_names: Collection[str] = NAMED_TABLES
    ) -> None:
        with _TEMP_VIEW_LOCK:
            schema.create()
            for name in table_names:
                if (table := self.stored(name)).exists():
                    schema.name_table(name, table)
            if any(feed.raw_table in table_names for feed in FEEDS):
                for feed in FEEDS:
                    is_registered = schema.has(feed.raw_table)
                    source = schema / feed.raw_table if is_registered else "range(0)"
                    query = build_staging_query(
                        feed,
                        source,
                        self.spark.table(source).columns if is_registered else [],
                    )
                    schema.name_view(feed.staging_model, STAGED_COLUMNS, query)
                union_query = " UNION ALL ".join(
                    f"SELECT * FROM {schema / feed.staging_model}" for feed in FEEDS
                )
                schema.name_view(ALL_TRIPS_VIEW, STAGED_COLUMNS, union_query)

    def last_loads(self) -> dict[str, int]:
        """Return the latest load id of each raw table, keyed by feed name."""
        return {feed.name: table.last_load() for feed, table in self.raw_tables.items()}

    def merged_loads(self) -> dict[str, int]:
        """Return the value of :meth:`last_loads` up to which all rows have been merged into the fact table."""
        return self.fact_table.notes().get("merged_loads", {})

    def staged_after(self, load_ids: Mapping[str, int]) -> DataFrame:
        """Return the staged rows loaded after ``load_ids``, an earlier result of :meth:`last_loads`."""
        return stage(
            {
                feed: table.read(after_load=load_ids.get(feed.name, 0))
                for feed, table in self.raw_tables.items()
            }
        )

    def raw(self, feed: Feed) -> DataFrame:
        return self.raw_tables[feed].read()

    def staged(
        self, *feeds: Feed, months: Collection[Month] | None = None
    ) -> DataFrame:
        return stage(
            {feed: self.raw_tables[feed].read(months) for feed in feeds or FEEDS}
        )

    def zones(self) -> DataFrame:
        if not self.stored(ZONE_TABLE).exists():
            raise FileNotFoundError(
                f"{self.folder.path} has no zones yet: build it with a zone list first"
            )
        return self.table(ZONE_TABLE)

    def hours(self) -> DataFrame:
        return self.table(HOUR_TABLE)

    def facts(
        self, *columns: str, months: Collection[Month] | None = None
    ) -> DataFrame:
        return self.fact_table.read(months).selectExpr(*columns or FACT_COLUMNS)

    def reusable(self, facts: DataFrame) -> DataFrame:
        return facts


def open_trips(spark: SparkSession, path: str) -> TripData:
    """Open a directory as a warehouse if it contains warehouse tables, otherwise as an extract."""
    table_names = ",".join([FACT_TABLE, *(feed.raw_table for feed in FEEDS)])
    is_warehouse = Folder(spark, path).find(f"{{{table_names}}}/{JOURNAL_DIR}")
    return Warehouse(spark, path) if is_warehouse else Extract(spark, path)
