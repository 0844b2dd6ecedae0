"""Small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from nearpass.sources.literal import create_literal_df

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu ve wi xo yu zé".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """row row_id row_hash copies size score matches fingerprint component_id shard position task
    virtual_slot key count draw piece weight target first listed anchor features quality part start block""".split()


def prose(seed: int, n_words: int) -> str:
    """Generate random words. Texts with different seeds share no long word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_literal_df(spark, rows, StructType.fromDDL(schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that could collide with an operator's internal columns, plus one with a dot in its name."""
    return df.withColumns(
        {
            name: lit("extra")
            for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
            if name not in df.columns
        }
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents with null or duplicate IDs, duplicate rows, and null, empty, blank, non-ASCII or very long text."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n"),
        (904, "x" * 100_000),
        (905, prose(905, 120_000)),
        (906, "Ünï cöde \U0001f600 日本語\x00 end\n"),
        (907, prose(907, 60)),
        (907, prose(907, 60)),
        (908, prose(908, 60)),
        (908, prose(909, 60)),
        (None, prose(910, 60)),
        (None, None),
        (-(2**63), "two words"),
    ]


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
