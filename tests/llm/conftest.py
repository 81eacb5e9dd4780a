"""Shared corpus fixtures for the LLM tests."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS

# Synthetic URLs, several of them deliberately malformed.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "HTTP://WWW.Example.ORG/es/a?b#c",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org",
    "http://example.org?/es/",
    "http://example.org:80/es/",
    "a://É.com/de/\nb c://d",
    "http://org/",
]
EDGE_CASE_VECTORS = [
    None,
    [0.0] * 64,
    [0.0] * 64,
    *([value] + [0.1] * 63 for value in (None, math.nan, math.inf, -math.inf)),
]


@pytest.fixture(scope="session")
def large_corpus(data_folder: Path) -> str:
    """Return the path to a corpus of 10,000 generated documents, 40% of them labeled."""
    return str(data_folder / "sf0.1")


@pytest.fixture(scope="session")
def odd_corpus(sample_extract: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the sample corpus tables, appending edge-case rows."""
    edge_case_rows = {
        "documents": [{"text": text} for text in EDGE_CASE_TEXTS * 2],
        "pages": [
            {"url": url, "html": html}
            for url, html in zip(EDGE_CASE_URLS, EDGE_CASE_TEXTS)
        ],
        "embeddings": [{"embedding": vector} for vector in EDGE_CASE_VECTORS],
        "labels": [],
    }
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in edge_case_rows.items():
        table = pq.read_table(f"{sample_extract}/{name}.parquet")
        rows = [
            {table.column_names[0]: 10**12 + 50 * i, **row}
            for i, row in enumerate(rows)
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_corpus(odd_corpus: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create empty copies of the corpus tables."""
    output_dir = tmp_path_factory.mktemp("no_corpus")
    for path in Path(odd_corpus).iterdir():
        pq.write_table(pq.read_table(path).slice(0, 0), output_dir / path.name)
    return str(output_dir)
