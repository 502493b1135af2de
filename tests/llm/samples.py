"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from wearwatch.functions.frames import create_local_df

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "key row size count score kept copy n_words n_tokens secrets block digest _salt _rank".split()


def prose(seed: int, words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"w{rng.randrange(vocabulary)}" if rng.random() < 0.8 else "the"
        for _ in range(words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, prose(1, 80), "a"),
    (1, prose(1, 80), "a"),
    (2, None, "a"),
    (3, "", None),
    (4, " \t\r\n\x0b\x0c ", "b"),
    (5, "One", "b"),
    (6, "ONE", None),
    (None, prose(2, 60), "a"),
    (None, None, None),
    (7, "Ünï côdé \x00 😀😀 İß x\nsame line\n\nsame line\r\nsame line", "B"),
    (8, prose(3, 60_000), "a"),
    (9, "x" * 200_000, "é"),
    (-10, prose(4, 70), "a"),
    (-10, prose(5, 70), "b"),
]
EDGE_CASE_TEXTS = [text for _, text, _ in EDGE_CASE_DOCUMENTS]


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    return create_local_df(
        spark,
        [(*row, "a")[:3] for row in rows],
        "doc_id long, text string, source string",
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, create_map(lit("mine"), lit(1)))
    )
