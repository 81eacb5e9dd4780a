"""Build training sequences from raw documents: filter toxic, low-quality and near-duplicate documents, then pack.

Each stage takes the session, the previous stage's output, and the directory of the corpus tables. All stages
except the last only filter rows and preserve the input schema. Null and empty texts pass the first stage and
are dropped in the second, duplicate rows are dropped in the third, and empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from flagfall.llm.jaccard import drop_near_duplicates
from flagfall.llm.packing import pack_documents
from flagfall.llm.quality import drop_low_quality
from flagfall.llm.queries import PACKING_TOKENIZER, read_table
from flagfall.llm.tokens import vocabulary_path
from flagfall.llm.toxicity import drop_toxic, fit_toxicity
from flagfall.sources.scratch import materialize, work_tables


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents in ``sf_dir`` and drop the documents it classifies as toxic."""
    return drop_toxic(
        docs,
        fit_toxicity(
            read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
        ),
    )


def without_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, or that the weighted rules score as likely low quality."""
    return drop_low_quality(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum, and its position in a sequence."""
    return pack_documents(docs, vocabulary_path(PACKING_TOKENIZER)).withColumn(
        "ids_crc32", crc32("ids")
    )


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("quality_rules", without_low_quality),
    ("near_duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next to read."""
    *filter_stages, (_, final_stage) = PIPELINE_STAGES
    docs = read_table(spark, sf_dir, "documents")
    with work_tables(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
