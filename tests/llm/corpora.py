"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.tables import create_local_df
from tests.support import collect_rows

Row = tuple[int | None, str | None]

_SYLLABLES = [onset + vowel for onset in "bdfgklmnprstvz" for vowel in "aeiouü"]
VOCABULARY = list(
    dict.fromkeys(
        "".join(random.Random(n).choices(_SYLLABLES, k=1 + n % 4)) for n in range(9000)
    )
)
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / (rank + 3) for rank in range(len(VOCABULARY))))
# Names that collide with the operators' temporary and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """row digest score label rank fingerprint identity kept keep_id n_lines length group
              text_hash payload original block wins part _salt odd.name""".split()


def words(seed: int, num_words: int) -> list[str]:
    return random.Random(seed).choices(
        VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words
    )


def generate_prose(seed: int, num_words: int) -> str:
    """Generate random text with one twelve-word sentence per line."""
    tokens = words(seed, num_words)
    return "\n".join(
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    )


def make_edge_case_rows(long_doc_words: int = 60_000) -> list[Row]:
    """Return rows with null, extreme and duplicate IDs, and null, empty, huge and duplicate texts."""
    return [
        (-(2**63) + 1, generate_prose(901, 40)),
        (2**63 - 1, generate_prose(901, 40)),
        (None, generate_prose(901, 40)),
        (None, generate_prose(902, 30)),
        (None, generate_prose(902, 30)),
        (None, None),
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        *[(9004, generate_prose(903, 50))] * 3,
        (9005, generate_prose(904, 50)),
        (9005, generate_prose(905, 50)),
        (9006, "\x00 İẞ 日本語 🙂 é ?"),
        (9007, "1 + 2"),
        (9008, generate_prose(906, long_doc_words)),
        (9009, "z" * 5 * long_doc_words),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Row], num_partitions: int = 3
) -> DataFrame:
    """Create a multi-partition documents DataFrame with ``CONFLICTING_COLUMNS`` added."""
    df = create_local_df(spark, rows, "doc_id BIGINT, text STRING").coalesce(
        num_partitions
    )
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id BIGINT, label INT")


def assert_same_rows(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    assert Counter(collect_rows(actual_df)) == Counter(map(tuple, expected))


def assert_documents_equal(actual_df: DataFrame, expected: Iterable[Row]) -> None:
    """Assert that ``actual_df`` holds the expected documents with their extra columns unchanged."""
    assert actual_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_same_rows(
        actual_df, [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in expected]
    )
