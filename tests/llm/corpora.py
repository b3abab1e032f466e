"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = "an be co di en fa go hi in jo ka le mi no or pa re st th un".split()

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """
canonical component_id count doc fingerprint found hits kept key length n_words offset path score
secrets spans text.length weight words _chunk _salt
""".split()


def prose(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate sentences of random synthetic words, three sentences per line."""
    rng, parts = random.Random(seed), []
    for i in range(n_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        separator = ".\n" if i % 27 == 26 else ". " if i % 9 == 8 else " "
        parts.append((word.capitalize() if i % 9 == 0 else word) + separator)
    return "".join(parts).strip()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with nulls, empty and very long text, duplicate rows and IDs, and unusual Unicode."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\v\f "),
        (None, prose(1, 30)),
        (None, None),
        (9003, prose(2, 40)),
        (9003, prose(2, 40)),
        (9004, prose(3, 25)),
        (9004, prose(4, 35)),
        (9005, prose(5, 30_000)),
        (9006, "x" * 100_000),
        (
            -(1 << 63),
            "\ufeffÉTÉ İstanbul ß 漢字\u00a0かな \U0001f600\u2028e\u0301 \x00 one",
        ),
        ((1 << 63) - 1, "?!"),
    ]


def make_corpus_df(
    spark: SparkSession, rows: Iterable[Sequence], extra: str = ""
) -> DataFrame:
    """Build a two-partition DataFrame of ``doc_id, text``, extra fields and conflicting columns."""
    docs = make_df(
        spark, rows, f"doc_id long, text string{extra and ', '}{extra}"
    ).coalesce(2)
    return docs.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    )


def in_order(values: Iterable[tuple]) -> list[tuple]:
    """Expected rows in the order that ``tests.support.rows`` gives."""
    return sorted(
        values,
        key=lambda row: [(v is None, v) for v in row if not isinstance(v, float)],
    )
