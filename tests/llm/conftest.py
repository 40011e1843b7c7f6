"""Document fixtures for the text operators. All inline text in these tests is synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from townledger.llm.queries import read_documents

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "address block count digest fingerprint host ids keep_id kept line others page salt score spans"
    " start words"
).split()


def generate_text(
    seed: int, words: int, syllables: str = "ka lo mi nu re sa ti vo ze pu"
) -> str:
    """Generate nonsense words deterministically from ``seed``."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(words)
    )


LONG_TEXT = generate_text(0, 150_000)
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "aa", "s", 0),
    (3, " \n\t ", "aa", None, 4),
    (4, generate_text(4, 60), "aa", "s", 1),
    (4, generate_text(4, 60), "aa", "s", 1),
    (5, generate_text(4, 60), None, "s", None),
    (None, generate_text(6, 60), "aa", "s", 1),
    (7, LONG_TEXT, "aa", "t", 1),
    (-8, "Zwölf 😀 \x00 漢字", "aa", "t", 1),
    (9, "12345", "aa", "t", 5),
]
EDGE_CASE_IDS = sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None)


def collect_by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def collect_sorted_ids(df) -> list[int]:
    return sorted(row.doc_id for row in df.select("doc_id").collect())


@pytest.fixture
def corpus(frame):
    """Return a factory that builds documents from an id-to-text dict or a list of texts."""

    def make_corpus(texts, partitions=3):
        rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
        return frame("doc_id bigint, text string", rows).repartition(partitions)

    return make_corpus


@pytest.fixture
def odd_docs(frame):
    """Return documents with nulls, empty and long texts, ties, duplicates and colliding columns."""
    return frame(DOCUMENTS_SCHEMA, EDGE_CASE_ROWS).withColumns(
        {name: F.lit(name) for name in COLLIDING_COLUMN_NAMES}
    )


@pytest.fixture
def no_docs(frame):
    return frame(DOCUMENTS_SCHEMA, [])


@pytest.fixture(scope="session")
def sample(spark, landing) -> dict:
    """Return the sample documents keyed by ``doc_id``."""
    return collect_by_id(read_documents(spark, landing))
