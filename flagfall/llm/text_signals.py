"""Document-level text quality signals, computed with built-in Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

REPEAT_WORDS = 8

_WHITESPACE = r"[\x20\x09-\x0D]"
_NON_WHITESPACE = r"[^\x20\x09-\x0D]"
_SYMBOLS = r"[#*$%&|<>]+"
_CAPITALS = r"\p{Lu}{2,}"
_SENTENCE_END = r"[.!?](?<=[\p{Ll}\p{Lo}].)(?!\S)|[。！？]"
_PLAIN_WORD = r"""^[("'¡¿\p{Pi}]?\p{L}[\p{L}\p{M}'’-]*+[.,;:!?]?[)"\p{Pf}]?[.,]?$"""


def text_signals(text: Column) -> Column:
    """Return a struct of counts, all 0 for null or empty text. Words are delimited by ASCII whitespace.

    - ``n_words`` and ``word_chars``: words and the code points they contain;
    - ``n_symbols``: characters among ``#*$%&|<>``;
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line;
    - ``n_repeat_words``: words covered by repeated 8-grams, including the first occurrence;
    - ``n_distinct_words`` and ``n_plain_words``: unique words, and alphabetic words with optional ordinary punctuation;
    - ``capital_chars`` and ``n_sentences``: characters in uppercase runs, and prose-style sentence endings.
    """
    text = coalesce(text, lit(""))

    def build_counts(words: Column, hashes: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": octet_length(text)
            - octet_length(regexp_replace(text, _SYMBOLS, "")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _let(_window_hashes(hashes, 1), _count_repeated_words),
            "n_distinct_words": size(array_distinct(hashes)),
            "n_plain_words": size(
                F.filter(words, lambda word: word.rlike(_PLAIN_WORD))
            ),
            "capital_chars": F.length(
                concat_ws("", regexp_extract_all(text, lit(_CAPITALS), 0))
            ),
            "n_sentences": regexp_count(text, lit(_SENTENCE_END)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def compute_signals(words: Column) -> Column:
        hashes = transform(words, lambda word: xxhash64(word))
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(_NON_WHITESPACE))
        inputs = struct(hashes.alias("hashes"), lines.alias("lines"))
        return _let(
            inputs, lambda bound: build_counts(words, bound["hashes"], bound["lines"])
        )

    return _let(array_remove(split(text, _WHITESPACE), ""), compute_signals)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _window_hashes(hashes: Column, span: int) -> Column:
    """Combine 64-bit hashes of ``span``-word n-grams, doubling their length until it reaches ``REPEAT_WORDS``."""
    if span == REPEAT_WORDS:
        return hashes
    count = greatest(size(hashes) - span, lit(0))
    doubled = zip_with(
        F.slice(hashes, 1, count),
        F.slice(hashes, span + 1, count),
        lambda a, b: xxhash64(a, b),
    )
    return _let(doubled, lambda ngram_hashes: _window_hashes(ngram_hashes, 2 * span))


def _count_repeated_words(ngram_hashes: Column) -> Column:
    """Count words covered by repeated n-grams. Sorting makes duplicates adjacent, keeping the cost near linear."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["hash"].isin(
                get(sorted_entries, i - 1)["hash"], get(sorted_entries, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WORDS)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    entries = transform(
        ngram_hashes,
        lambda value, start: struct(value.alias("hash"), start.alias("start")),
    )
    has_repeats = size(array_distinct(ngram_hashes)) < size(ngram_hashes)
    return when(
        has_repeats,
        _let(_let(sort_array(entries), find_duplicate_starts), count_covered),
    ).otherwise(0)
