"""Extract the main text of web pages by inferring each host's template from token equivalence classes.

Tokens that a site's generator emits together occur equally often on every page of the host, so they share
an occurrence vector. Such a class is valid if it is frequent, consistently ordered and nested in its enclosing
classes. The valid classes form the template, and the remaining text is the data (Arasu and
Garcia-Molina, "Extracting Structured Data from Web Pages", 2003).

Duplicate articles also share vectors. On a page that consists mostly of shared text, a class therefore counts as
template only if it occurs on every page of the host, or on far more pages than the shared text does.

Vectors are never materialized; each is identified by a hash that supports partial aggregation. Templates are never
collected either: they are a token table from which each page joins only its own tokens, so no task holds a whole host.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from flagfall.llm.markup import Block, Page
from flagfall.llm.slots import Layout, Template
from flagfall.llm.tasks import (
    Batches,
    Columns,
    as_columns,
    as_rows,
    extend_schema,
    map_batches,
    slice_batches,
)
from flagfall.llm.urls import url_host
from flagfall.operators.joins import broadcast_if_small
from flagfall.sources.scratch import Materializer, materialize, work_tables

MIN_PAGES = 4
# Text is treated as boilerplate if its page count exceeds a duplicated article's by more than this factor.
DUPLICATE_FACTOR = 2

# Token roles: template text on all of a host's pages (FIXED) or only some (OPTIONAL), frequent text that is
# not part of the template (PASSAGE), or a template element that holds variable text (SLOT).
FIXED = "fixed"
OPTIONAL = "optional"
PASSAGE = "passage"
SLOT = "slot"

_TOKEN_SCHEMA = "struct<token: long, parent: long, depth: int, is_text: boolean, times: int, weight: long>"
_ENTRY_COLUMNS = "token", "role", "support", "weight"


def extract_text(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` (the article's blocks in page order, one per line) for each row.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are removed.
    Character references are decoded and whitespace within a block is collapsed. ``templates`` are inferred
    from the pages unless provided. Pages with no host template or no URL are extracted using only their own
    markup. Null HTML produces empty text. Duplicate rows are preserved, extra columns
    are ignored, and empty input produces empty output.
    """
    keyed_pages = pages.select(
        "page_id",
        "url",
        "html",
        _host(),
        xxhash64("page_id", "url", "html").alias("key"),
    )
    with work_tables(pages.sparkSession) as materializer:
        tokenized = materializer(_tokenize(keyed_pages, "host", "key"))
        templates = (
            materializer(_infer_template_entries(tokenized, MIN_PAGES, materializer))
            if templates is None
            else templates
        )
        page_entries = tokenized.select(
            "host", "key", explode("tokens.token").alias("token")
        )
        # Hash collisions on the key are harmless: a page only gains extra entries that it never looks up.
        page_entries = page_entries.join(
            broadcast_if_small(templates), ["host", "token"]
        ).groupBy("host", "key")
        page_entries = materialize(
            page_entries.agg(collect_set(struct(*_ENTRY_COLUMNS)).alias("entries"))
        )
    # Force a sort-merge join: repeated entries compress well, so the files look small even when too large to broadcast.
    joined = keyed_pages.join(page_entries.hint("merge"), ["host", "key"], "left")

    def extract_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "html"):
            rows = as_rows(batch.select(["html", "entries"]))
            yield batch["page_id"], batch["url"], [
                _extract_main_text(html or "", entries or []) for html, entries in rows
            ]

    return map_batches(
        joined, extract_batches, extend_schema(pages, ["page_id", "url"], "text string")
    )


def infer_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Return the ``role``, ``support`` (page count) and ``weight`` for each ``host`` and ``token``.

    A class must occur on at least ``min_pages`` pages, regardless of host size. The roles are ``fixed``, ``optional``,
    ``passage`` and ``slot``. A slot's weight is the total weight of its variable text across all pages.
    """
    with work_tables(pages.sparkSession) as materializer:
        return materialize(
            _infer_template_entries(
                materializer(_tokenize(pages.select(_host(), "html"), "host")),
                min_pages,
                materializer,
            )
        )


def _host() -> Column:
    return nullif(url_host(col("url")), lit("")).alias("host")


def _tokenize(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    def tokenize_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "html"):
            yield *(batch[name] for name in passthrough_cols), [
                _page_tokens(html) for html in batch["html"].to_pylist()
            ]

    non_null_pages = pages.select(*passthrough_cols, "html").dropna()
    tokenized = map_batches(
        non_null_pages,
        tokenize_batches,
        extend_schema(
            non_null_pages, passthrough_cols, f"tokens array<{_TOKEN_SCHEMA}>"
        ),
    )
    return tokenized.withColumn("page", monotonically_increasing_id())


def _infer_template_entries(
    tokenized: DataFrame, min_pages: int, materializer: Materializer
) -> DataFrame:
    def build_entries(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            rows = as_rows(batch.select(["host", "tokens"]))
            yield as_columns(
                (host, *entry)
                for host, tokens in rows
                for entry in _build_template_tree(tokens)
            )

    token_keys = ["host", "token"]
    occurrences = tokenized.select("host", "page", posexplode("tokens")).select(
        "host", "page", "pos", "col.*"
    )
    token_stats = occurrences.groupBy(*token_keys, "parent", "depth", "is_text").agg(
        bit_xor(xxhash64("page", "times")).alias("vector"),
        F.count("*").alias("support"),
        F.sum("weight").alias("weight"),
        F.min("page").alias("first_page"),
    )
    frequent_tokens = materializer(token_stats.filter(col("support") >= min_pages))

    with_vectors = occurrences.join(
        broadcast_if_small(frequent_tokens.select(*token_keys, "vector")), token_keys
    )
    rank_in_class = row_number().over(
        Window.partitionBy("page", "vector").orderBy("pos")
    )
    ranks_by_token = with_vectors.withColumn("place", rank_in_class).groupBy(
        *token_keys
    )
    ordered_tokens = ranks_by_token.agg(
        (F.min("place") == F.max("place")).alias("ordered")
    ).filter("ordered")
    valid_tokens = materializer(
        frequent_tokens.join(ordered_tokens, token_keys, "left_semi")
    )

    # A token has the same ancestors wherever it occurs, so its first page is enough to place it in the tree.
    first_pages = materializer(
        valid_tokens.select(col("first_page").alias("page")).distinct()
    )
    page_tokens = tokenized.join(broadcast_if_small(first_pages), "page", "left_semi")
    page_tokens = page_tokens.select(
        "host", "page", explode("tokens.token").alias("token")
    )
    is_first = (col("page") == col("first_page")).alias("is_first")
    token_struct = struct(
        "depth", "token", "parent", "is_text", "vector", "support", "weight", is_first
    )
    page_tokens = page_tokens.join(
        broadcast_if_small(valid_tokens), token_keys
    ).groupBy("host", "page")
    page_tokens = page_tokens.agg(
        sort_array(collect_list(token_struct)).alias("tokens")
    )
    entries = map_batches(
        page_tokens,
        build_entries,
        "host string, token long, role string, support long, weight long",
    )
    entries = entries.groupBy(*token_keys, "role", "support").agg(
        F.sum("weight").alias("weight")
    )
    return entries.filter((col("role") != SLOT) | (col("weight") > 0))


def _page_tokens(html: str) -> list[tuple]:
    """Return a page's distinct tokens in first-occurrence order. An element's weight is that of its direct content."""
    layout = Layout(Page(html))
    page = layout.page
    depths = {None: 0}
    occurrences = []
    for element in page.elements:
        depths[element] = depth = depths[element.parent] + 1
        occurrences.append(
            (
                element.start,
                element.token,
                element.parent and element.parent.token,
                depth,
                False,
            )
        )
    for position, block in enumerate(page.blocks):
        occurrences.append(
            (
                position,
                block.token,
                block.element.token,
                depths[block.element] + 1,
                True,
            )
        )
    weights: Counter[int] = Counter()
    for block in layout.content:
        weights[block.token] += block.weight
        weights[layout.container[block.element].token] += block.weight
    token_counts = Counter(
        occurrence[1:]
        for occurrence in sorted(occurrences, key=lambda occurrence: occurrence[0])
    )
    return [(*token, count, weights[token[0]]) for token, count in token_counts.items()]


def _build_template_tree(tokens: list[dict]) -> Iterator[tuple[int, str, int, int]]:
    """Build a tree from a page's valid tokens, outermost first, and yield entries for those first seen on this page.

    A non-root element belongs to the template only if its parent does. Text must also have an ancestor in its own
    equivalence class; otherwise it is just a passage shared by several articles. Template text is subtracted
    from its slot's weight by emitting a negative-weight entry.
    """
    elements: dict[int, dict] = {}
    max_support = max(token["support"] for token in tokens)
    for token in tokens:
        parent = elements.get(token["parent"])
        support = token["support"]
        weight = token["weight"]
        if parent is None and token["parent"] is not None:
            continue
        if not token["is_text"]:
            token["classes"] = {token["vector"], *(parent["classes"] if parent else ())}
            token["slot"] = token if weight or not parent else parent["slot"]
            elements[token["token"]] = token
        if not token["is_first"]:
            continue
        if not token["is_text"]:
            yield token["token"], SLOT, support, weight
        elif token["vector"] in parent["classes"]:
            yield token["token"], (
                OPTIONAL if support < max_support else FIXED
            ), support, weight
            yield parent["slot"]["token"], SLOT, parent["slot"]["support"], -weight
        elif weight:
            yield token["token"], PASSAGE, support, weight


def _extract_main_text(html: str, entries: list[dict]) -> str:
    layout = Layout(Page(html))
    fixed, optional, passages = (
        {entry["token"]: entry["support"] for entry in entries if entry["role"] == role}
        for role in (FIXED, OPTIONAL, PASSAGE)
    )
    slot_weights = {
        entry["token"]: entry["weight"] / entry["support"]
        for entry in entries
        if entry["role"] == SLOT
    }

    def get_article_blocks(duplicate_count: int) -> list[Block]:
        boilerplate_tokens = (
            token
            for token, support in optional.items()
            if support > DUPLICATE_FACTOR * duplicate_count
        )
        return layout.main_blocks(Template({*fixed, *boilerplate_tokens}, slot_weights))

    blocks = get_article_blocks(0)
    if optional:
        duplicate_count = _count_duplicate_pages(blocks, passages)
        if not duplicate_count and not any(
            block.element.tag == "h1" and block.token not in passages
            for block in blocks
        ):
            # If duplicates use a container that no other page has, their entire article is classified as template.
            candidate_blocks = layout.main_blocks(Template(fixed, slot_weights))
            variable_weight = sum(
                slot_weights.get(container.token, 0)
                for container in layout.weights(candidate_blocks)
            )
            duplicate_count = _count_duplicate_pages(
                candidate_blocks, passages | optional, variable_weight
            )
        if duplicate_count:
            blocks = get_article_blocks(duplicate_count)
    return "\n".join(block.text for block in blocks)


def _count_duplicate_pages(
    blocks: list[Block], support_by_token: Mapping[int, int], variable_weight: float = 0
) -> int:
    """Return the longest shared block's support if shared blocks outweigh the rest plus ``variable_weight``, else 0."""
    shared_blocks = [block for block in blocks if block.token in support_by_token]
    if (
        2 * sum(block.weight for block in shared_blocks)
        <= sum(block.weight for block in blocks) + variable_weight
    ):
        return 0
    return support_by_token[max(shared_blocks, key=lambda block: block.weight).token]
