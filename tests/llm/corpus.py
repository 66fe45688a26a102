"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.sources.tables import create_local_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use themselves, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "predicted",
        "lang_pred",
        "size",
        "key",
        "lane",
        "row",
        "row_key",
        "kept",
        "node",
        "weight",
        "epoch",
    ),
    *(
        "holder",
        "rank",
        "before",
        "found",
        "base",
        "span",
        "at",
        "ids",
        "decoded",
        "n_tokens",
        "word",
        "n",
        "label",
    ),
    *(
        "part",
        "n_parts",
        "conversation",
        "vector",
        "statistics",
        "quality",
        "odd.name with `marks`",
    ),
)

SYLLABLES = {
    "en": ("th", "ing", "ea", "wh", "ly", "ou", "sh"),
    "de": ("sch", "ü", "ein", "tz", "keit", "ä", "ber"),
    "ru": ("ст", "ов", "жи", "на", "ый", "ко", "пр"),
}


def prose(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        )
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) rows and add all CONFLICTING_COLUMNS."""
    padded_rows = ([*row, None, None][:4] for row in rows)
    df = create_local_table(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in padded_rows],
        DOCUMENTS_SCHEMA,
    )
    return with_conflicting_columns(df).repartition(n_partitions)


def get_optimized_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()
