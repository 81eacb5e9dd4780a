"""An append-only sink that commits each micro-batch exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructType

from flagfall.sources.storage import Journal

BATCH_ID_COLUMN = "batch_id"


class BatchLog:
    """A Parquet table partitioned by batch ID. Readers see only committed batches.

    On replay, an interrupted batch overwrites its partition and a committed batch is skipped.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._journal = Journal(spark, f"{path}/_journal")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch. This method can be passed directly to ``foreachBatch``."""
        if is_replay(batch_id, self._journal.latest().get("last_batch")):
            return
        batch_df.write.parquet(
            f"{self.path}/{BATCH_ID_COLUMN}={batch_id}", mode="overwrite"
        )
        self._journal.record(schema=batch_df.schema.jsonValue(), last_batch=batch_id)

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        metadata = self._journal.latest()
        if not metadata:
            raise FileNotFoundError(f"no batch has been written to {self.path}")
        df = self.spark.read.schema(
            StructType.fromJson(metadata["schema"]).add(BATCH_ID_COLUMN, LongType())
        ).parquet(self.path)
        return df.filter(col(BATCH_ID_COLUMN) <= metadata["last_batch"]).drop(
            BATCH_ID_COLUMN
        )


def is_replay(batch_id: int, last_batch_id: int | None) -> bool:
    """Return whether the sink has already committed this batch. Spark replays only the latest batch."""
    if last_batch_id is not None and batch_id < last_batch_id:
        raise RuntimeError(
            f"got batch {batch_id} after batch {last_batch_id}: the output belongs to another checkpoint"
        )
    return batch_id == last_batch_id
