"""Toxicity scoring as expected severity, using ordinal regression on bag-of-words features.

The model is fitted on a bounded sample of labelled documents and then scores all documents without a shuffle.
Its features are the words and five-letter stems that discriminate toxic from clean examples.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log, when, xxhash64

from flagfall.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from flagfall.llm.tasks import (
    Batches,
    Columns,
    extend_schema,
    map_batches,
    run_bounds,
    slice_batches,
    split_words,
)
from flagfall.operators.joins import broadcast_by_row_count
from flagfall.sources.scratch import work_tables

# None, mild and severe.
SEVERITY_LEVELS = 3
MAX_EXAMPLES = 20_000
MAX_PROBABILITY = 0.5
STEM_LETTERS = 5

# Feature selection thresholds: a term's minimum lift in toxic over clean documents, and its minimum G statistic.
MIN_LIFT = 3
MIN_EVIDENCE = 15


class ToxicityModel(NamedTuple):
    """The selected terms and the ordinal regression fitted on their frequencies."""

    terms: pa.Array
    regression: OrdinalModel

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade > 0), P(grade > 1), ... for each text, or zeros if it contains no selected term."""
        features = _build_features(texts, self.terms)
        return (
            self.regression.exceedance(features)
            * (np.bincount(features.rows, minlength=len(texts)) > 0)[:, None]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    levels: int = SEVERITY_LEVELS,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a model on ``docs`` joined to ``labels`` by ``doc_id``, with grades 0 to ``levels`` - 1 in ``label_col``.

    Samples at most ``max_examples`` documents by id hash, half clean and half toxic, and deduplicates them by
    text, keeping the highest grade. Null and negative grades are ignored, and grades above the range are
    clipped to the top level. If the labels are binary (no grade above 1), toxic examples are spread evenly
    over the toxic levels by their score quantile under a preliminary binary model.
    All discriminative terms in the sample are used. If the sample lacks either clean or toxic examples, the
    model classifies nothing as toxic.
    """
    if levels < 2:
        raise ValueError("severity needs at least two levels")
    with work_tables(docs.sparkSession) as store:
        examples = store(
            _sample_training_examples(
                docs,
                labels.select("doc_id", col(label_col).cast("int").alias("grade")),
                max_examples,
            )
        )
        n_total, n_toxic = examples.agg(count("*"), count_if(col("grade") > 0)).first()
        if not 0 < n_toxic < n_total:
            return ToxicityModel(
                pa.array([], pa.string()),
                OrdinalModel(np.zeros(0), np.full(levels - 1, np.inf)),
            )
        terms = _select_discriminative_terms(examples, n_toxic, n_total - n_toxic)
        features, grades = _collect_features(examples, terms)
    if grades.max() == 1:
        grades = _flags_to_grades(
            grades,
            features.times(fit_ordinal(features, len(terms), grades, 2).weights),
            levels,
        )
    return ToxicityModel(
        terms, fit_ordinal(features, len(terms), np.minimum(grades, levels - 1), levels)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_probability: float = MAX_PROBABILITY
) -> DataFrame:
    """Return ``doc_id``, ``expected_severity``, the most likely ``grade``, ``toxic_probability`` and ``toxic`` per row.

    A text is toxic if P(grade > 0) exceeds ``max_probability``. Null and empty texts have severity 0.
    Duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """

    def score(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            probs = model.exceedance(batch["text"])
            predicted_grades = np.argmin(np.diff(probs, prepend=1, append=0), axis=1)
            yield batch["doc_id"], probs.sum(axis=1), predicted_grades, probs[
                :, 0
            ], probs[:, 0] > max_probability

    score_ddl = (
        "expected_severity double, grade int, toxic_probability double, toxic boolean"
    )
    return map_batches(
        docs.select("doc_id", "text"), score, extend_schema(docs, ["doc_id"], score_ddl)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, max_probability: float = MAX_PROBABILITY
) -> DataFrame:
    """Drop rows that :func:`score_toxicity` classifies as toxic. Keeps all columns and requires no shuffle."""

    def filter_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            yield batch.filter(
                model.exceedance(batch["text"])[:, 0] <= max_probability
            ).columns

    return map_batches(docs, filter_batches, docs.schema)


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all lowercased words and the stems of longer words, with the text index of each term."""
    words, counts = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " ")
    )
    text_indices = np.repeat(np.arange(len(texts)), counts)
    is_long = pc.utf8_length(words).to_numpy() > STEM_LETTERS
    stems = pc.utf8_slice_codeunits(words.filter(is_long), 0, STEM_LETTERS)
    return pa.concat_arrays([words, stems]), np.r_[text_indices, text_indices[is_long]]


def _count_term_frequencies(
    text_indices: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term id and count of each distinct (text, term) pair, sorted by text."""
    pairs = np.sort(text_indices << 32 | term_ids)
    bounds = run_bounds(pairs)
    return pairs[bounds[:-1]] >> 32, pairs[bounds[:-1]] & 0xFFFFFFFF, np.diff(bounds)


def _build_features(texts: pa.Array, vocabulary: pa.Array) -> SparseRows:
    terms, text_indices = _extract_terms(texts)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    rows, columns, counts = _count_term_frequencies(
        text_indices[term_ids >= 0], term_ids[term_ids >= 0]
    )
    return SparseRows(len(texts), rows, columns, np.log2(1 + counts))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    doc_grades = (
        labels.filter("grade >= 0").groupBy("doc_id").agg(F.max("grade").alias("grade"))
    )
    doc_grades = doc_grades.join(docs.select("doc_id"), "doc_id", "left_semi")
    clean, toxic = (
        doc_grades.filter(condition)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples // 2)
        for condition in ("grade = 0", "grade > 0")
    )
    sampled = docs.select("doc_id", "text").join(
        broadcast_by_row_count(clean.union(toxic), max_examples), "doc_id"
    )
    return (
        sampled.filter(col("text") != "")
        .groupBy("text")
        .agg(F.max("grade").alias("grade"))
    )


def _select_discriminative_terms(
    examples: DataFrame, n_toxic: int, n_clean: int
) -> pa.Array:
    def count_doc_frequencies(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            terms, text_indices = _extract_terms(batch["text"])
            encoded = terms.dictionary_encode()
            rows, term_ids, _ = _count_term_frequencies(
                text_indices, encoded.indices.to_numpy()
            )
            is_toxic, n_terms = batch["grade"].to_numpy()[rows] > 0, len(
                encoded.dictionary
            )
            yield encoded.dictionary, *(
                np.bincount(term_ids[mask], minlength=n_terms)
                for mask in (is_toxic, ~is_toxic)
            )

    counts = map_batches(
        examples, count_doc_frequencies, "term string, toxic long, clean long"
    ).groupBy("term")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    pooled_rate = (col("toxic") + col("clean")) / (n_toxic + n_clean)
    g_stat = 2 * sum(
        when(
            col(label) > 0, col(label) * log(col(label) / (pooled_rate * n_docs))
        ).otherwise(0)
        for label, n_docs in (("toxic", n_toxic), ("clean", n_clean))
    )
    selected = counts.filter(
        (col("toxic") / n_toxic >= MIN_LIFT * col("clean") / n_clean)
        & (g_stat >= MIN_EVIDENCE)
    )
    ranked = selected.orderBy(g_stat.desc(), "term").select("term").collect()
    return pa.array([row.term for row in ranked], pa.string())


def _collect_features(
    examples: DataFrame, terms: pa.Array
) -> tuple[SparseRows, np.ndarray]:
    """Collect the sample's features and grades to the driver, in an order independent of partitioning."""

    def featurize(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            n_rows, rows, columns, values = _build_features(batch["text"], terms)
            offsets = np.searchsorted(rows, np.arange(n_rows + 1))
            yield batch["turn"], batch["grade"], *(
                pa.ListArray.from_arrays(offsets, arr) for arr in (columns, values)
            )

    schema = "turn long, grade int, columns array<long>, values array<double>"
    table = (
        map_batches(examples.withColumn("turn", xxhash64("text")), featurize, schema)
        .toArrow()
        .sort_by("turn")
    )
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    coo_arrays = columns.value_parent_indices(), columns.flatten(), values.flatten()
    return (
        SparseRows(len(table), *(arr.to_numpy() for arr in coo_arrays)),
        table["grade"].to_numpy(),
    )


def _flags_to_grades(flags: np.ndarray, scores: np.ndarray, levels: int) -> np.ndarray:
    thresholds = np.quantile(scores[flags > 0], np.arange(1, levels - 1) / (levels - 1))
    return np.where(flags > 0, 1 + np.searchsorted(thresholds, scores), 0)
