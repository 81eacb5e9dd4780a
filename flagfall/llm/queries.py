"""Queries that run each corpus operator on a full table. Each takes a SparkSession and the data directory.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``pages`` (page_id, url, html)
and ``embeddings`` (vec_id, embedding), each stored as ``NAME.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    log1p,
    octet_length,
    regexp_count,
)

from flagfall.llm.extraction import extract_text
from flagfall.llm.jaccard import find_similar_components
from flagfall.llm.packing import chunk_documents, pack_pieces, choose_stream_count
from flagfall.llm.quality import assess_quality
from flagfall.llm.search import quantize, find_top_matches
from flagfall.llm.segmentation import encode_n_best
from flagfall.llm.sharding import assign_shards
from flagfall.llm.tokens import vocabulary_path
from flagfall.llm.toxicity import fit_toxicity, score_toxicity
from flagfall.llm.url_filter import ALLOW, BLOCK, classify_urls
from flagfall.llm.warc import WebArchive, with_originals
from flagfall.sources.scratch import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"

SHARDS = 24
ROW_OVERHEAD_BYTES = 8
MATCHES_PER_QUERY = 5
QUERY_SPACING = 50

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and compute its length in code points."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def best_segmentations(
    spark: SparkSession, data_dir: str, vocab_dir: str | None = None
) -> DataFrame:
    """Return each document's top three SentencePiece segmentations and whether each decodes losslessly."""
    return encode_n_best(
        read_table(spark, data_dir, "documents"),
        vocabulary_path(PIECE_MODEL, vocab_dir),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of near-equal byte size, clustering them by length and line count.

    All dimensions are derived from the text, so identical texts share a shard unless that would cause skew.
    """
    text = coalesce("text", lit(""))
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        log1p(octet_length(text)).alias("log_bytes"),
        log1p(regexp_count(text, lit("\n"))).alias("log_lines"),
    )
    sharded = assign_shards(
        metadata, ["log_bytes", "log_lines", "text_crc32"], shards=SHARDS
    )
    law_col = lit("bytes").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, vocab_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return each chunk's position and token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    chunks = chunk_documents(docs, vocabulary_path(PACKING_TOKENIZER, vocab_dir))
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"),
        choose_stream_count(docs),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, using a 0.75 Jaccard threshold on five-word shingles."""
    return find_similar_components(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics and whether it passes the quality filter."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    verdicts = assess_quality(read_table(spark, data_dir, "documents")).verdicts
    return verdicts.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_probability"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the labeled documents and predict every document's expected severity."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(
        docs, fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top five matches of each embedding whose id is divisible by 50."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return find_top_matches(
        vectors.filter(col("vec_id") % QUERY_SPACING == 0), vectors, MATCHES_PER_QUERY
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive every page, look up each URL in the index, and return metadata for the fetched records.

    If ``archive_dir`` is omitted, the archive is temporary and lasts only until Spark shuts down.
    """
    pages = read_table(spark, data_dir, "pages")
    archive = WebArchive(
        spark, archive_dir or create_scratch_folder(spark, "archive").path
    )
    archive.write(pages)
    records = archive.fetch(pages).withColumn(
        "payload_bytes", length("payload").cast("long")
    )
    return with_originals(
        records.drop("payload", "url"), "page_id", "payload_bytes"
    ).select(
        "page_id",
        coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to host reputation."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
