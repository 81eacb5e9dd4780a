"""Jaccard similarity join over word shingles, using grouped prefix filtering.

With shingles sorted by ascending frequency, two similar sets must share a shingle in their short prefixes.
Sets with the same size and prefix pass or fail every filter together, so they are filtered as one group,
and only candidate group pairs are expanded and verified (Bouros, Ge and Mamoulis, "Spatio-Textual
Similarity Joins", 2012). Nothing is sampled or capped.

A document's shingle set contains its distinct n-grams of ``width`` words; a shorter text is a single shingle.
Words are split on ASCII whitespace and ASCII-lowercased. A null or blank text has an empty set and matches
nothing. Rows are deduplicated by ``doc_id``, keeping the lexicographically greatest text. Rows with a null id
are dropped, other columns are ignored, and empty input produces empty output.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from flagfall.llm.shingles import fingerprint_shingle_sets, find_shared_shingles
from flagfall.operators.components import connected_components
from flagfall.operators.joins import broadcast_if_small
from flagfall.sources.scratch import Materializer, materialize, work_tables

SHINGLE_WORDS = 5
SIMILARITY = 0.75
GROUPS_PER_BLOCK = 1024

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def find_similar_pairs(
    docs: DataFrame, threshold: float = SIMILARITY, width: int = SHINGLE_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    A set is identified by its minimum ``doc_id``. Pairs have ``set_id`` < ``other_id`` and the ``overlap`` and
    ``union`` sizes. The mapping has ``doc_id``, ``n_shingles`` and ``set_id``. A cluster of n near-duplicates
    produces about n^2/2 pairs; :func:`find_similar_components` avoids enumerating them.
    """
    with work_tables(docs.sparkSession) as store:
        join = _GroupedPrefixJoin(docs, threshold, width, store)
        return materialize(join.links_across(None)), materialize(join.membership)


def find_similar_components(
    docs: DataFrame, threshold: float = SIMILARITY, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in its connected component.

    An unmatched document is its own component. Each set is first compared with the most typical set for each
    of its prefix shingles, which connects a cluster of near-duplicates in linear time. The full join then
    skips pairs that are already connected.
    """
    with work_tables(docs.sparkSession) as store:
        join = _GroupedPrefixJoin(docs, threshold, width, store)
        components = store(connected_components(_as_edges(join.links_to_leaders())))
        extra_edges = store(_as_edges(join.links_across(components)))
        if not extra_edges.isEmpty():
            components = store(connected_components(extra_edges.union(components)))
        labelled = join.membership.join(
            broadcast_if_small(components), col("set_id") == col("node"), "left"
        )
        component_id = coalesce("component", "set_id").alias("component_id")
        return materialize(labelled.select("doc_id", "n_shingles", component_id))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = SIMILARITY, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` per component, with all columns. Rows with a null id are kept."""
    docs = _deduplicate_by_id(docs)
    duplicates = find_similar_components(docs, threshold, width).filter(
        col("doc_id") != col("component_id")
    )
    duplicates = broadcast_if_small(materialize(duplicates.select("doc_id")))
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


class _GroupedPrefixJoin:
    """Similarity self-join state: the document-to-set ``membership`` mapping and the candidate shingle sets."""

    def __init__(
        self, docs: DataFrame, threshold: float, width: int, store: Materializer
    ):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "the similarity must lie above 0 and up to 1, and a shingle needs a word"
            )
        self._store = store
        self._parts, self._whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        docs = docs.select(col("doc_id").cast("long"), "text").filter(
            col("doc_id").isNotNull()
        )
        docs = _deduplicate_by_id(docs)
        doc_sets = store(fingerprint_shingle_sets(docs, width))
        unique_sets = (
            doc_sets.filter("size > 0")
            .groupBy("fingerprint", "size")
            .agg(F.min("doc_id").alias("set_id"))
        )
        unique_sets = store(unique_sets)
        self.membership = doc_sets.join(
            unique_sets, ["fingerprint", "size"], "left"
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("set_id", "doc_id").alias("set_id"),
        )
        with _shuffle_cleanup_enabled(docs.sparkSession):
            shared = find_shared_shingles(
                docs, width, doc_sets.agg(F.sum("size")).first()[0] or 0
            )
            shared = shared.withColumnRenamed("doc_id", "set_id").join(
                unique_sets.drop("fingerprint"), "set_id"
            )
            shared = shared.groupBy("set_id", "size").agg(
                collect_list("shingle").alias("shingles")
            )
            self._sets = store(
                self._with_prefixes(store(shared.filter(self._prefix_length() > 0)))
            )

    def _prefix_length(self) -> Column:
        """Return the number of shared shingles in the prefix. Shingles unique to a set are rarest and fill it first."""
        min_overlap = expr(
            f"(size * {self._parts} + {self._whole - 1}) div {self._whole}"
        )
        return (size("shingles") - min_overlap + 1).cast("int")

    def _with_prefixes(self, sets: DataFrame) -> DataFrame:
        """Sort each set's shingles by exact frequency and add the ``prefix`` column."""
        postings = sets.select("set_id", "size", explode("shingles").alias("shingle"))
        counts = self._store(postings.groupBy("shingle").count().filter("count > 1"))
        sorted_shingles = sort_array(collect_list(struct("count", "shingle")))[
            "shingle"
        ].alias("shingles")
        typicality = (F.sum("count") / col("size")).alias("typicality")
        sorted_sets = (
            postings.join(counts, "shingle")
            .groupBy("set_id", "size")
            .agg(sorted_shingles, typicality)
        )
        prefix_length = self._prefix_length()
        return sorted_sets.filter(prefix_length > 0).withColumn(
            "prefix", F.slice("shingles", 1, prefix_length)
        )

    def _groups(self, components: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        """Return the ``group`` of each set, and one posting per group and prefix shingle.

        Groups are also split by known component. ``rest`` counts a group's shingles from the posting's position on.
        """
        if components is None:
            sets = self._sets.withColumn("component", lit(None).cast("long"))
        else:
            labels = components.union(
                components.select("component", "component").distinct()
            )
            sets = self._sets.join(
                broadcast_if_small(labels.toDF("set_id", "component")), "set_id", "left"
            )
        sets = sets.withColumns(
            {
                "group": xxhash64("size", "prefix", "component"),
                "shared": size("shingles"),
            }
        )
        most_typical = F.max(struct("typicality", "set_id")).alias("best")
        groups = sets.groupBy("group", "size", "shared", "prefix", "component").agg(
            most_typical
        )
        postings = groups.select("*", posexplode("prefix").alias("position", "shingle"))
        posting = struct(
            "best",
            "group",
            "size",
            (col("shared") - col("position")).alias("rest"),
            "component",
        )
        return self._store(sets.select("group", "set_id")), self._store(
            postings.select("shingle", posting.alias("a"))
        )

    def links_to_leaders(self) -> DataFrame:
        """Return similar pairs between each set and the most typical set (leader) for each of its prefix shingles."""
        members, postings = self._groups(None)
        leaders = self._store(postings.groupBy("shingle").agg(F.max("a").alias("b")))
        pairs = postings.join(leaders, "shingle").filter(self._may_link())
        pairs = self._store(
            pairs.select("a.group", col("b.best.set_id").alias("other_id")).distinct()
        )
        return self._verify(members.join(pairs, "group"))

    def links_across(self, components: DataFrame | None) -> DataFrame:
        """Return all similar pairs, excluding those within the same known component."""
        members, postings = self._groups(components)
        sizes = postings.groupBy("shingle", "a.component").count()
        largest = F.max(
            when(col("component").isNotNull(), struct("count", "component"))
        ).alias("largest")
        posting_stats = sizes.groupBy("shingle").agg(
            F.sum("count").alias("length"), largest
        )
        posting_stats = self._store(
            posting_stats.filter(~col("length").eqNullSafe(col("largest.count")))
        )
        postings = self._store(postings.join(posting_stats, "shingle"))

        # Split long posting lists into blocks. Only groups outside a list's largest component need to probe them.
        num_blocks = ceil(col("length") / GROUPS_PER_BLOCK)
        indexed = postings.select(
            "shingle", pmod("a.group", num_blocks).alias("block"), col("a").alias("b")
        )
        probes = postings.filter(
            _in_different_components("a.component", "largest.component")
        )
        probes = probes.select(
            "shingle", explode(sequence(lit(0), num_blocks - 1)).alias("block"), "a"
        )
        joined = probes.join(indexed, ["shingle", "block"]).filter(
            _in_different_components("a.component", "b.component") & self._may_link()
        )
        pairs = joined.select(
            least("a.group", "b.group"), greatest("a.group", "b.group")
        ).toDF("group", "other")
        expanded = (
            self._store(pairs.distinct())
            .join(members, "group")
            .join(members.toDF("other", "other_id"), "other")
        )
        return self._verify(expanded)

    def _may_link(self) -> Column:
        """Check that two postings have enough shingles left to match. This positional filter also filters by size."""
        return self._suffices(least("a.rest", "b.rest"), col("a.size") + col("b.size"))

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        return (
            overlap.cast("long") * self._whole >= (total_size - overlap) * self._parts
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        id_cols = least("set_id", "other_id").alias("set_id"), greatest(
            "set_id", "other_id"
        ).alias("other_id")
        pairs = (
            pairs.filter(col("set_id") != col("other_id")).select(*id_cols).distinct()
        )
        # Use sort-merge joins to avoid skew: broadcasting the pairs would leave a hot set's work to a single task.
        sets = self._sets.select("set_id", "size", "shingles").hint("merge")
        joined = pairs.join(sets, "set_id").join(
            sets.toDF("other_id", "other_size", "others"), "other_id"
        )
        overlap = size(array_intersect("shingles", "others"))
        total_size = col("size") + col("other_size")
        verified = joined.filter(self._suffices(overlap, total_size))
        return verified.select(
            "set_id",
            "other_id",
            overlap.alias("overlap"),
            (total_size - overlap).alias("union"),
        )


def _in_different_components(component: str, other: str) -> Column:
    return coalesce(col(component) != col(other), lit(True))


def _as_edges(pairs: DataFrame) -> DataFrame:
    return pairs.select(col("set_id").alias("node"), col("other_id").alias("peer"))


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the greatest text per ``doc_id``. Text is shuffled only if there are duplicate ids."""
    keyed_docs = docs.filter(col("doc_id").isNotNull())
    if keyed_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    deduped = keyed_docs.groupBy("doc_id").agg(
        max_by(struct("*"), coalesce("text", lit(""))).alias("row")
    )
    return deduped.select("row.*").union(docs.filter(col("doc_id").isNull()))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete a job's shuffle files as soon as its output is materialized."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous)
