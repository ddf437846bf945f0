"""Helpers for building small test corpora. All texts are synthetic."""

import cProfile
import random
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "X  y",
    "naïve 😀 文字    ",
    "\x00" * 70,
]


def make_documents(
    spark: SparkSession, texts: list[str | None] | dict[int, str | None]
) -> DataFrame:
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def random_words(rng: random.Random, count: int, vocab_size: int = 2000) -> list[str]:
    return [f"w{int(vocab_size ** rng.random())}é" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


def generate_near_duplicates(
    seed: int, lengths: list[int], copies: int, edit_rate: float
) -> list[str]:
    """Generate one cluster of near-duplicate texts per length and return all texts shuffled."""
    rng, texts = random.Random(seed), []
    for length in lengths:
        cluster = [random_words(rng, length)]
        while len(cluster) < copies:
            num_edits = rng.randrange(2 + int(length * edit_rate))
            cluster.append(apply_random_edits(rng, rng.choice(cluster), num_edits))
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return texts


def plain_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def count_python_calls(func: Callable[[], object]) -> int:
    with cProfile.Profile() as profile:
        func()
    return sum(entry.callcount for entry in profile.getstats())


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build four documents with nulls, duplicate ids and columns that collide with internal names."""
    rows = [
        (1, "a"),
        (1, "b c d"),
        (1, None),
        (2, None),
        (2, None),
        (3, ""),
        (4, "b c d"),
    ]
    docs = spark.createDataFrame(
        [*rows, (None, "lost")], "doc_id long, text string"
    ).coalesce(2)
    colliding_names = "block count row score size rate copies kept spans held_out toxic domain l r `a.b`"
    extra_columns = [f"map(1, 2) AS {name}" for name in colliding_names.split()]
    return docs.selectExpr(
        "*", "string(NULL) AS lang", "string(NULL) AS source", *extra_columns
    )
