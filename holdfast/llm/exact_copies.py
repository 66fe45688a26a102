"""Exact deduplication by tree-merging sorted runs of digests, using only DataFrame operations.

Each input partition is a leaf that sorts its digests into runs, one per digest range. Runs are merged in a binomial
tree: first between partitions whose ids differ in the lowest bit, then in the next bit, and so on. A multiway merge
combines several of these levels into one shuffle. Every merge keeps a single entry per text, so heavily duplicated
texts cause no data skew, and range partitioning distributes even the root of the tree across the cluster.

To guard against hash collisions, entries are merged only if their SHA-256 digests, byte lengths and independent 64-bit
hashes all match. The texts themselves are read once and never shuffled.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.columns import (
    filter_by_keep_flags,
    lower_ascii,
    null_to_empty,
    row_key,
)
from holdfast.llm.scratch import materialize_table, materialize_lookup

# Deduplicate sorted (text, rank, n_rows) entries by text, keeping the first (smallest) rank and summing n_rows.
_GROUP_STARTS_SQL = "filter(sequence(0, size(merged) - 1), at -> NOT get(merged, at - 1).text <=> merged[at].text)"
_COLLAPSE_DUPLICATES_SQL = """
    zip_with(firsts, concat(slice(firsts, 2, size(firsts)), array(size(merged))), (first, end) -> named_struct(
        'text', merged[first].text,
        'rank', merged[first].rank,
        'n_rows', aggregate(sequence(first, end - 1), 0L, (total, at) -> total + merged[at].n_rows)))
"""


def _compute_fingerprints(
    docs_df: DataFrame, normalise: Callable[[Column], Column]
) -> DataFrame:
    normalised_df = docs_df.select(
        row_key().alias("row_key"), normalise(null_to_empty("text")).alias("text")
    )
    fingerprint = F.struct(
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.octet_length("text").alias("n_bytes"),
        F.xxhash64("text").alias("witness"),
    )
    return normalised_df.select(
        "row_key", fingerprint.alias("text"), F.spark_partition_id().alias("holder")
    )


def merge_sorted_runs(
    runs_df: DataFrame, n_holders: int, bits_per_level: int
) -> DataFrame:
    """Merge sorted runs (holder, digest_range, run) into one run per range. ``holder`` is the source partition id."""
    for _ in range(math.ceil((n_holders - 1).bit_length() / bits_per_level)):
        grouped = runs_df.groupBy(
            F.shiftright("holder", bits_per_level).alias("holder"), "digest_range"
        )
        # Spark sorts structs with an adaptive merge sort, which detects the presorted runs and only merges them.
        merged_df = grouped.agg(
            F.sort_array(F.flatten(F.collect_list("run"))).alias("merged")
        )
        runs_df = merged_df.withColumn("firsts", F.expr(_GROUP_STARTS_SQL)).selectExpr(
            "holder", "digest_range", f"{_COLLAPSE_DUPLICATES_SQL} AS run"
        )
    return runs_df


def find_exact_duplicates(
    docs_df: DataFrame,
    keep_largest: bool = False,
    normalise: Callable[[Column], Column] = lower_ascii,
    bits_per_level: int = 3,
    run_length: int = 1024,
) -> DataFrame:
    """Flag exact duplicates, returning (doc_id, keep_id, group_size, kept, text_sha256, row_key) for each input row.

    Texts are duplicates if they are identical after ``normalise``, with null treated as empty. Each group keeps its
    smallest doc_id, or its largest with ``keep_largest``; a null id is kept only if there is no other. Rows that repeat
    the kept id and text all count towards ``group_size`` and are all flagged as kept. Other columns are ignored, and
    empty input produces empty output.

    Each merge combines up to ``2 ** bits_per_level`` runs, each with at most about ``run_length`` entries.
    """
    if bits_per_level < 1 or run_length < 1:
        raise ValueError("bits_per_level and run_length must be at least 1")
    sort_key = F.bitwise_not if keep_largest else F.positive
    fingerprints_df = materialize_table(
        _compute_fingerprints(docs_df, normalise), "fingerprints"
    )
    n_rows, max_partition = fingerprints_df.agg(
        F.count("*"), F.coalesce(F.max("holder"), F.lit(0))
    ).first()
    range_width = 16**15 // max(1, math.ceil(n_rows / run_length)) + 1

    doc_id = F.col("row_key.doc_id")
    rank = F.struct(doc_id.isNull().alias("missing"), sort_key(doc_id).alias("id"))
    entries_df = fingerprints_df.groupBy("holder", "text").agg(
        F.min(rank).alias("rank"), F.count("*").alias("n_rows")
    )
    digest_range = F.expr(
        f"bigint(conv(left(hex(text.digest), 15), 16, 10)) DIV {range_width}"
    ).alias("digest_range")
    run = F.sort_array(F.collect_list(F.struct("text", "rank", "n_rows"))).alias("run")
    merged_df = merge_sorted_runs(
        entries_df.groupBy("holder", digest_range).agg(run),
        max_partition + 1,
        bits_per_level,
    )
    duplicates_df = materialize_lookup(
        merged_df.select(F.inline("run")).filter("n_rows > 1"), "copied-texts"
    )

    keep_id = F.when(F.isnull("n_rows"), doc_id).otherwise(sort_key(F.col("rank.id")))
    return fingerprints_df.join(duplicates_df, "text", "left").select(
        doc_id.alias("doc_id"),
        keep_id.alias("keep_id"),
        F.coalesce("n_rows", F.lit(1)).alias("group_size"),
        doc_id.eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("text.digest")).alias("text_sha256"),
        "row_key",
    )


def drop_exact_duplicates(docs_df: DataFrame, keep_largest: bool = False) -> DataFrame:
    """Return exactly one row per distinct text, as compared by ``find_exact_duplicates``, preserving all columns."""
    flags_df = find_exact_duplicates(docs_df, keep_largest)
    # With duplicate ids, texts that differ only in case can all be flagged as kept. Break ties by the smallest hash.
    kept_groups = flags_df.filter("kept AND group_size > 1").groupBy("text_sha256")
    hashes_df = kept_groups.agg(
        F.min("row_key.text_hash").alias("chosen"),
        F.max("row_key.text_hash").alias("other"),
    )
    ties_df = materialize_lookup(hashes_df.filter("chosen < other"), "contested-texts")
    keep_flag = F.expr("kept AND coalesce(chosen = row_key.text_hash, true)")
    return filter_by_keep_flags(
        docs_df,
        flags_df.join(ties_df, "text_sha256", "left").withColumn("kept", keep_flag),
    )
