"""Register stored tables in the Spark catalog so that other sessions can query them by name."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators.evolution import quote_identifier
from flagfall.sources.stored_table import StoredTable

_PICKUP_TIME_COMMENT = "Sensitive: with a zone, the pickup time can identify a rider."
_ZONE_COMMENT = (
    "Sensitive: a zone can reveal where a rider lives or works. Share boroughs instead."
)

# Column comments applied in every published table and view.
COLUMN_COMMENTS = {
    **dict.fromkeys(
        ("pickup_datetime", "tpep_pickup_datetime", "lpep_pickup_datetime"),
        _PICKUP_TIME_COMMENT,
    ),
    **dict.fromkeys(
        ("pu_location_id", "do_location_id", "pulocationid", "dolocationid"),
        _ZONE_COMMENT,
    ),
}

_LOCATION_PROPERTY = "flagfall.location"


class CatalogSchema:
    """A schema in the Spark catalog. It persists for the catalog's lifetime and stores only metadata."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name

    def __truediv__(self, table: str) -> str:
        return f"{quote_identifier(self.name)}.{quote_identifier(table)}"

    def create(self) -> None:
        """Create the schema if it does not exist."""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(self.name)}")

    def exists(self) -> bool:
        """Return whether the schema exists in the catalog."""
        return self.spark.catalog.databaseExists(quote_identifier(self.name))

    def has(self, name: str) -> bool:
        """Return whether the schema contains a table or view with the given name."""
        return self.spark.catalog.tableExists(self / name)

    def contents(self) -> dict[str, str]:
        """Map the name of each non-temporary object in the schema to its type, ``table`` or ``view``."""
        persistent_entries = [
            entry
            for entry in self.spark.catalog.listTables(quote_identifier(self.name))
            if not entry.isTemporary
        ]
        return {
            entry.name: "view" if entry.tableType == "VIEW" else "table"
            for entry in persistent_entries
        }

    def read(self, name: str) -> DataFrame:
        """Read a table or view, dropping its partition columns."""
        columns = self.spark.catalog.listColumns(self / name)
        return self.spark.table(self / name).drop(
            *(column.name for column in columns if column.isPartition)
        )

    def name_table(self, name: str, table: StoredTable) -> None:
        """Register an external table, or add new columns and sync partitions if it is already registered.

        Raises ``FileExistsError`` if the name belongs to a different table.
        """
        sql, qualified_name = self.spark.sql, self / name
        column_defs = {
            field.name: _column_ddl(field.name, field.dataType.simpleString())
            for field in table.schema()
        }
        if not self.has(name):
            partition_ddl = ", ".join(
                f"{quote_identifier(column)} STRING" for column in table.levels
            )
            partition_clause = (
                f"PARTITIONED BY ({partition_ddl})" if partition_ddl else ""
            )
            location = _quote_literal(table.folder.location)
            sql(
                f"CREATE TABLE {qualified_name} ({', '.join(column_defs.values())}) USING parquet {partition_clause} "
                f"LOCATION {location} TBLPROPERTIES ('{_LOCATION_PROPERTY}' = {location})"
            )
        elif (
            dict(sql(f"SHOW TBLPROPERTIES {qualified_name}").collect()).get(
                _LOCATION_PROPERTY
            )
            != table.folder.location
        ):
            raise FileExistsError(f"{self.name}.{name} is the name of another table")
        elif new_columns := column_defs.keys() - set(
            self.spark.table(qualified_name).columns
        ):
            sql(
                f"ALTER TABLE {qualified_name} ADD COLUMNS ({', '.join(column_defs[column] for column in column_defs if column in new_columns)})"
            )
        if table.levels:
            sql(f"MSCK REPAIR TABLE {qualified_name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(qualified_name)

    def name_view(self, name: str, columns: Sequence[str], query: str) -> None:
        """Create or replace a view."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self / name} ({', '.join(map(_column_ddl, columns))}) AS {query}"
        )


def generate_temp_schema_name() -> str:
    """Generate a unique name for a temporary schema."""
    return f"flagfall_{uuid.uuid4().hex}"


def _column_ddl(name: str, data_type: str = "") -> str:
    comment_clause = (
        f" COMMENT {_quote_literal(COLUMN_COMMENTS[name])}"
        if name in COLUMN_COMMENTS
        else ""
    )
    return f"{quote_identifier(name)} {data_type}{comment_clause}"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
