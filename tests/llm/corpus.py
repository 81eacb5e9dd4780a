"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

SYLLABLES = "ba co di fe gu ha jo ki lu ma ne po ra si tu vé wa zü".split()

# Edge cases: null, blank, non-Latin scripts, unusual whitespace and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "Étude étude ÉTUDE e\u0301tude \u0301x ΟΔΟΣ İ",
    "no\u00a0break\u2003em\x1cfile\x85next\u2028line",
    "漢字かな交じり文 😀😀 a\x00b ▁ mark <|endoftext|> it's 1234",
    "  leading,  doubled   and trailing blanks \n\n",
    "a" * 20_000,
    "la " * 20_000,
]


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng, sentences = random.Random(seed), []
    while num_words > 0:
        length = min(num_words, rng.randint(5, 14))
        sentence = " ".join(
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(length)
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
        num_words -= length
    return "".join(sentences).strip()


def make_near_duplicate(text: str, seed: int, num_edits: int) -> str:
    """Create a near-duplicate by randomly replacing, deleting or inserting words."""
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"new{seed}x{i}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of documents with sequential IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts)).repartition(3)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(column_names, lit("clash")))
