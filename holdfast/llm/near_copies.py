"""Near-duplicate detection with an exact Jaccard self-join on word shingles, using a token-group matrix.

1. Prefix filtering: tokens are sorted from rare to common. Two similar sets must share several of their first few
   tokens, so tasks emit only those tokens, called *probes*. Identical sets are deduplicated into one node.
2. Nodes with too few shared probes are pruned. The rest are clustered (the ``family`` column) by size and most frequent
   probe, which co-locates variants of the same text. Large clusters are split into groups of bounded size.
3. A matrix records which clusters contain which probes. Self-joining it gives an upper bound on the overlap between
   members of two clusters, leaving the few candidate cluster pairs that may contain a link.
4. Each group in a candidate cluster is stored with the union of its tokens. A query is checked against that union
   first, and is compared exactly with the group's members only if the upper bound meets the threshold.
5. For pairs of large clusters, each group is initially compared only with the other cluster's first group. This
   connects most variants in linear time, and a second pass compares only the members that are still unconnected.

No step loses connectivity or emits all pairs within a cluster. Ordering and grouping only affect how much is pruned.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.llm.batches import (
    SLICE_BYTES,
    as_lists,
    limit_arrow_batch_size,
    broadcast,
    flatten_bytes,
    lengths_to_offsets,
    chunk_by_size,
    sum_partitions,
    slice_text_batches,
)
from holdfast.llm.columns import filter_by_keep_flags, row_key
from holdfast.llm.components import connected_components
from holdfast.llm.scratch import materialize_table, materialize_lookup, stored_briefly
from holdfast.llm.token_groups import (
    Group,
    find_similar_pairs,
    shingle_tokens,
    token_sets,
)

# Corpus-wide token frequencies are estimated with a sketch of 2 ** SKETCH_BITS counters.
SKETCH_BITS = 22

# Minimum number of probes that similar sets share. Requiring more than one filters out coincidental matches.
SHARED_PROBES = 4

# Approximate upper limits on the number of members and tokens per group.
GROUP_MEMBERS, GROUP_TOKENS = 512, 1 << 18


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                f"a shingle needs a word, and the similarity must be 1 to 100 percent: {self}"
            )

    def probes_needed(self, size: str) -> Column:
        """Return the minimum number of probes that a set of this size shares with any similar set."""
        return F.expr(
            f"least({SHARED_PROBES}, ({size} * {self.percent}L + 99) DIV 100)"
        )


def _rank_sketch_counters(docs: DataFrame, similarity: SimilarityConfig) -> np.ndarray:
    """Count tokens bucketed by their low bits, and rank the counters by ascending frequency."""

    def update_counters(counters: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in slice_text_batches([batch]):
            tokens, _ = shingle_tokens(chunk["text"], similarity.shingle_words)
            np.add.at(
                counters, tokens.view(np.int64) & (len(counters) - 1), np.float32(1)
            )

    counters = sum_partitions(
        docs.select("text"), 1 << SKETCH_BITS, np.float32, update_counters
    )
    ranks = np.empty(len(counters), np.uint32)
    ranks[np.argsort(counters, kind="stable")] = np.arange(
        len(counters), dtype=np.uint32
    )
    return ranks


def _build_shingle_profiles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return a unique id, the shingle set's size and digest, and the probes (rarest first) for each row."""
    ranks = broadcast(docs.sparkSession, _rank_sketch_counters(docs, similarity))

    def profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            tokens, offsets = shingle_tokens(batch["text"], similarity.shingle_words)
            # Replacing the counter index with its rank keeps tokens distinct and makes them sort by rarity.
            frequency_ranks = ranks.value.take(
                tokens.view(np.int64) & ((1 << SKETCH_BITS) - 1)
            ).astype(np.uint64)
            shingle_sets = token_sets(
                frequency_ranks << np.uint64(64 - SKETCH_BITS)
                | tokens >> np.uint64(SKETCH_BITS),
                offsets,
            )
            probes = [
                shingles[
                    : len(shingles) * (100 - similarity.percent) // 100 + SHARED_PROBES
                ]
                for shingles in shingle_sets
            ]
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "size": np.int32([len(shingles) for shingles in shingle_sets]),
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "probes": as_lists(
                        np.concatenate(probes).view(np.int64),
                        lengths_to_offsets([len(prefix) for prefix in probes]),
                    ),
                }
            )

    keyed_docs = docs.select(row_key().alias("row_key"), "text")
    profile_fields = StructType.fromDDL(
        "size int, set_digest binary, probes array<long>"
    )
    schema = StructType([keyed_docs.schema["row_key"], *profile_fields])
    return keyed_docs.mapInArrow(profile_batches, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _assign_nodes(profiles: DataFrame) -> DataFrame:
    """Add ``node``, the first row with the same shingle set, and ``weight``, the number of such rows.

    Rows with empty sets remain separate nodes.
    """
    distinct_sets = (
        profiles.filter("size > 0")
        .groupBy("set_digest")
        .agg(F.expr("min(row) node"), F.expr("count(*) weight"))
    )
    joined = profiles.join(
        materialize_lookup(distinct_sets.filter("weight > 1"), "copied-sets"),
        "set_digest",
        "left",
    )
    return joined.withColumns(
        {"node": F.coalesce("node", "row"), "weight": F.coalesce("weight", F.lit(1))}
    )


def _find_shared_probes(nodes: DataFrame) -> DataFrame:
    """Return the probes that occur in more than one node.

    ``reach`` is an upper bound on the size of any overlap that has the probe among its first tokens.
    """
    probes = nodes.select(
        "node", "size", F.posexplode("probes").alias("place", "token")
    )
    token_counts = (
        probes.groupBy("token")
        .agg(F.count("*").alias("n_holders"))
        .filter("n_holders > 1")
    )
    with stored_briefly(token_counts, "shared-tokens") as shared_tokens:
        max_overlap = F.least(
            "size", F.col("size") - F.col("place") + (SHARED_PROBES - 1)
        )
        joined = probes.join(shared_tokens.hint("shuffle_hash"), "token")
        return materialize_table(
            joined.withColumn("reach", max_overlap).drop("place"), "shared-probes"
        )


def _assign_clusters(
    probes: DataFrame, similarity: SimilarityConfig, group_members: int
) -> DataFrame:
    """Return (node, n_shared, family, capacity) for nodes that may have a link. ``capacity`` is the group size."""
    node_stats = probes.groupBy("node", "size").agg(
        F.max(F.struct("n_holders", "token")).alias("anchor"),
        F.count("*").alias("n_shared"),
    )
    size_bucket = F.ceil(4 * F.log2("size"))
    capacity = F.greatest(
        F.lit(1),
        F.least(F.lit(group_members), GROUP_TOKENS / F.pow(2, size_bucket / 4)),
    ).alias("capacity")
    candidates = node_stats.filter(
        F.col("n_shared") >= similarity.probes_needed("size")
    )
    return candidates.select(
        "node",
        "n_shared",
        F.xxhash64("anchor.token", size_bucket).alias("family"),
        capacity,
    )


def _find_candidate_cluster_pairs(
    probes: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the cluster pairs (left, right), including self-pairs, whose overlap bounds allow a link."""
    cells = probes.join(members.select("node", "family"), "node").groupBy(
        "token", "family"
    )
    matrix = materialize_table(
        cells.agg(
            F.expr("min(size) size"), F.expr("max(reach) reach"), F.expr("count(*) n")
        ),
        "matrix",
    )
    token_matches = matrix.alias("a").join(matrix.alias("b"), "token")
    token_matches = token_matches.filter(
        "a.family < b.family OR a.family = b.family AND a.n > 1"
    ).filter(
        f"least(a.reach, b.reach) * {100 + similarity.percent}L >= {similarity.percent} * (bigint(a.size) + b.size)"
    )
    pairs = token_matches.groupBy(
        F.col("a.family").alias("left"), F.col("b.family").alias("right")
    )
    has_enough_probes = F.count("*") >= F.min(
        similarity.probes_needed("greatest(a.size, b.size)")
    )
    return pairs.agg(has_enough_probes.alias("enough")).filter("enough").drop("enough")


def _assign_groups(members: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the members of paired clusters with their ``group_id``, and the pairs with each side's group count.

    The member with the most shared probes, most likely the original text, is assigned to its cluster's first group.
    """
    clusters = members.groupBy("family").agg(
        F.ceil(F.count("*") / F.min("capacity")).alias("n_groups"),
        F.max(F.struct("n_shared", "weight", "node")).node.alias("original"),
    )
    large_clusters = materialize_lookup(
        clusters.filter("n_groups > 1"), "large-families"
    )
    for side in ("left", "right"):
        pairs = pairs.join(
            large_clusters.selectExpr(f"family AS {side}", f"n_groups AS n_{side}"),
            side,
            "left",
        )
    pairs = materialize_table(pairs.fillna(1), "family-pairs")

    paired_members = members.join(
        pairs.selectExpr("explode(array(left, right)) AS family").distinct(),
        "family",
        "left_semi",
    )
    group_index = F.expr(
        "if(node = original, 0, pmod(xxhash64(node), coalesce(n_groups, 1)))"
    )
    return (
        paired_members.join(large_clusters, "family", "left").withColumn(
            "group_id", F.xxhash64("family", group_index)
        ),
        pairs,
    )


def _build_groups(
    docs: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Re-read the texts of ``members`` (row_key, node, weight, group_id) and pack each group with its token union."""

    def pack_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_members = batch["members"].flatten()
            offsets = lengths_to_offsets(np.asarray(batch["members"].value_lengths()))
            nodes, weights, texts = (
                np.asarray(flat_members.field("node")),
                np.asarray(flat_members.field("weight")),
                flat_members.field("text"),
            )
            for chunk in chunk_by_size(
                np.diff(flatten_bytes(texts)[1][offsets]), SLICE_BYTES
            ):
                tokens = shingle_tokens(
                    texts[offsets[chunk.start] : offsets[chunk.stop]],
                    similarity.shingle_words,
                )
                shingle_sets = iter(token_sets(*tokens))
                spans = map(slice, offsets[chunk], offsets[1:][chunk])
                packed = [
                    Group.of(
                        nodes[span],
                        weights[span],
                        [next(shingle_sets) for _ in nodes[span]],
                    ).pack()
                    for span in spans
                ]
                yield pa.record_batch(
                    {"group_id": batch["group_id"][chunk], "packed": packed}
                )

    texts = docs.select(row_key().alias("row_key"), "text").join(members, "row_key")
    grouped = texts.groupBy("group_id").agg(
        F.collect_set(F.struct("node", "weight", "text")).alias("members")
    )
    return grouped.mapInArrow(pack_groups, "group_id long, packed array<binary>")


def _open_groups(
    pairs: DataFrame, groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def compare_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = []
            for left, right in zip(batch["queries"], batch["other_group"], strict=True):
                queries = Group.unpack(left.as_py())
                group = Group.unpack(right.as_py()) if right.is_valid else queries
                matches.append(find_similar_pairs(queries, group, similarity.percent))
            yield pa.record_batch(
                list(np.concatenate(matches).T), ["node", "other", "n_links"]
            )

    joined = pairs.join(groups.toDF("left_id", "queries"), "left_id").join(
        groups.toDF("right_id", "packed"), "right_id"
    )
    comparisons = joined.selectExpr(
        "queries", "if(left_id = right_id, NULL, packed) AS other_group"
    )
    return comparisons.mapInArrow(compare_pairs, "node long, other long, n_links long")


def _compare_clusters(
    docs: DataFrame,
    members: DataFrame,
    pairs: DataFrame,
    similarity: SimilarityConfig,
    in_full: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return the links (node, other, n_links) between paired clusters, and the pairs that still need a full comparison.

    Unless ``in_full`` is set, two groups are compared only if they are the same or one is its cluster's first group.
    """
    assignments, pairs = _assign_groups(members, pairs)
    all_indices_sql = "sequence(if(left = right, i, 0), n_right - 1)"
    right_indices_sql = (
        all_indices_sql
        if in_full
        else f"if(i = 0, {all_indices_sql}, array(if(left = right, i, 0)))"
    )
    group_pairs = (
        pairs.selectExpr("*", "explode(sequence(0, n_left - 1)) AS i")
        .hint("rebalance")
        .selectExpr("*", f"explode({right_indices_sql}) AS j")
        .selectExpr("xxhash64(left, i) AS left_id", "xxhash64(right, j) AS right_id")
    )
    assignments = materialize_lookup(
        assignments.select("row_key", "node", "weight", "group_id"), "group-members"
    )
    with stored_briefly(
        _build_groups(docs, assignments, similarity), "groups"
    ) as groups:
        links = materialize_table(
            _open_groups(group_pairs, groups, similarity), "links"
        )
    return links, pairs.filter(
        F.lit(not in_full) & F.expr("n_left > 1 AND n_right > 1")
    )


def _find_unconnected_pairs(
    members: DataFrame, pairs: DataFrame, roots: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split paired clusters by component, and return the reassigned members and the unconnected subcluster pairs.

    Components too small to fill a group are combined into one subcluster with a null ``root``.
    """
    clusters = pairs.selectExpr("explode(array(left, right)) AS family").distinct()
    labelled = members.join(clusters, "family", "left_semi").join(roots, "node", "left")
    labelled = materialize_table(
        labelled.withColumn("root", F.coalesce("root", "node")), "rooted-members"
    )
    sizes = labelled.groupBy("family", "root").agg(
        F.expr("count(*) >= min(capacity) AS fills_group")
    )
    labelled = labelled.join(
        materialize_lookup(sizes.filter("fills_group"), "large-parts"),
        ["family", "root"],
        "left",
    )
    labelled = labelled.withColumn("root", F.when(F.col("fills_group"), F.col("root")))
    subclusters = labelled.select(
        "family", "root", F.xxhash64("family", "root").alias("part")
    ).distinct()

    joined = pairs.join(subclusters.alias("a"), F.expr("a.family = left")).join(
        subclusters.alias("b"), F.expr("b.family = right")
    )
    unconnected = joined.filter(
        "(left != right OR a.part <= b.part) AND coalesce(a.root != b.root, true)"
    )
    unconnected = materialize_table(
        unconnected.selectExpr("a.part AS left", "b.part AS right"), "unconnected-parts"
    )
    return labelled.withColumn("family", F.xxhash64("family", "root")), unconnected


def _link_nodes(
    docs: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
    group_members: int,
) -> DataFrame:
    """Return (node, root, n_links) for each node that is linked to another node."""
    probes = _find_shared_probes(nodes)
    clusters = _assign_clusters(probes, similarity, group_members)
    members = materialize_table(
        clusters.join(nodes.select("row_key", "node", "weight"), "node"),
        "family-members",
    )
    pairs = _find_candidate_cluster_pairs(probes, members, similarity)
    links, pending_pairs = _compare_clusters(
        docs, members, pairs, similarity, in_full=count_links
    )
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(links)
    if not pending_pairs.isEmpty():
        members, pending_pairs = _find_unconnected_pairs(members, pending_pairs, roots)
        if not pending_pairs.isEmpty():
            new_links, _ = _compare_clusters(
                docs, members, pending_pairs, similarity, in_full=True
            )
            roots = connected_components(new_links.select("node", "other").union(roots))
    return link_counts.join(roots, "node", "full")


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
    group_members: int = GROUP_MEMBERS,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id, kept and row_key for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id in the connected component, and ``kept`` flags that document's row and any
    duplicates of that row. Null ids sort last. Text that is null or has no words has no shingles or links. Other
    columns are ignored, and empty input produces empty output.

    ``count_links`` adds ``n_links``, the number of other similar or identical rows. This requires comparing all groups
    in a cluster, which is quadratic in the cluster's number of distinct texts.
    """
    limit_arrow_batch_size(docs.sparkSession)
    profiles = _assign_nodes(
        materialize_table(_build_shingle_profiles(docs, similarity), "set-profiles")
    )
    linked_nodes = _link_nodes(
        docs, profiles.filter("row = node"), similarity, count_links, group_members
    )
    profiles = profiles.join(
        materialize_lookup(linked_nodes, "linked-sets"), "node", "left"
    ).withColumn("root", F.coalesce("root", "node"))

    sort_key = F.struct(F.isnull("row_key.doc_id"), "row_key")
    components = profiles.groupBy("root").agg(
        F.min(sort_key).row_key.alias("first"), F.count("*").alias("n_rows")
    )
    canonical_key = F.coalesce("first", "row_key")
    return profiles.join(
        materialize_lookup(components.filter("n_rows > 1"), "components"),
        "root",
        "left",
    ).select(
        "row_key.doc_id",
        F.col("size").cast("long").alias("n_shingles"),
        canonical_key.doc_id.alias("component_id"),
        (canonical_key == F.col("row_key")).alias("kept"),
        "row_key",
        *(
            [F.expr("zeroifnull(n_links) + weight - 1 AS n_links")]
            if count_links
            else []
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to one row per component found by ``find_near_duplicates``, preserving all columns."""
    return filter_by_keep_flags(docs, find_near_duplicates(docs, similarity))
