"""Column expressions and row filters shared by the text operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.scratch import materialize_lookup

SPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_SPACE_PATTERN = r"[^\x20\x09-\x0D]"
WORD_PATTERN = f"{NON_SPACE_PATTERN}+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def count_words(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only. All-ASCII text uses ``lower``, which gives the same result much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def row_key() -> Column:
    """Build a document key that handles null or duplicate ids. Only rows with the same id and text share a key."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def filter_by_keep_flags(docs_df: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Filter ``docs_df`` by ``flags_df`` (row_key, kept) and deduplicate on row key, preserving all columns.

    Only the keys of dropped and duplicate rows are joined, which avoids shuffling the text as long as they are few.
    """
    counts_df = flags_df.groupBy("row_key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    affected_keys_df = materialize_lookup(
        counts_df.filter("NOT kept OR n_rows > 1").drop("n_rows"), "verdicts"
    )
    keyed_df = docs_df.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    unaffected_df = keyed_df.join(affected_keys_df, "row_key", "left_anti")
    deduplicated_df = keyed_df.join(
        affected_keys_df.filter("kept"), "row_key", "left_semi"
    ).dropDuplicates(["row_key"])
    return unaffected_df.unionByName(deduplicated_df).select("row.*")
