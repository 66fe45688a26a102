"""Approximate nearest neighbours by cosine similarity, using greedy search over an NN-descent graph.

NN-descent (Dong, Charikar and Li, 2011) assumes that a neighbour of a neighbour is likely to be a neighbour. Each
iteration joins every node with its forward and reverse neighbours, compares them pairwise, and updates their links with
any closer candidates. Neighbourhood size is bounded, so each iteration is linear in the number of vectors.

Identical vectors are deduplicated into one node. Nodes are hash-partitioned into shards of bounded size, and links
never cross shards. A task can therefore search a shard's graph in memory, and recall does not degrade as the table
grows. Each block of queries is run against every shard, and the results are merged.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.batches import as_binary, as_lists, flatten_bytes, lengths_to_offsets
from holdfast.llm.scratch import materialize_table, materialize_lookup

# A node id packs the shard into the high bits and the slot within that shard into the low bits. A link packs the
# squared distance and the target slot the same way, so links sort by distance.
SLOT_BITS = 24
SLOT_MASK = (1 << SLOT_BITS) - 1
NO_LINK = np.iinfo(np.int64).max

# The graph is built on unit vectors quantized to 16-bit fixed point, so distances are exact integers on any machine.
QUANTIZATION_SCALE = 1 << 14

# Number of top nodes expanded in each beam search step.
STRIDE = 16

_LINKED_NODE_SQL = f"node & ~{SLOT_MASK}L | link & {SLOT_MASK}"


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph index: ``nodes`` (node, first_id, vector, neighbours) and duplicates in ``copies`` (first_id, vec_id)."""

    nodes: DataFrame
    copies: DataFrame
    n_shards: int


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_valid_sql = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    return (
        vectors.filter(f"vec_id IS NOT NULL AND {is_valid_sql}")
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _l2_normalize(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened L2-normalized vectors and their offsets. Values are scaled first to avoid overflow."""
    values = np.asarray(vectors.flatten())
    lengths = np.asarray(vectors.value_lengths())
    offsets = lengths_to_offsets(lengths)
    values = values / np.repeat(
        np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths
    )
    return (
        values
        / np.repeat(np.sqrt(np.add.reduceat(values * values, offsets[:-1])), lengths),
        offsets,
    )


def _assign_shards(distinct_vectors: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Assign each distinct vector a node id and quantized code. Vectors of different dimensions never share a shard."""

    @F.arrow_udf("binary")
    def quantize(vectors: pa.Array) -> pa.Array:
        values, offsets = _l2_normalize(vectors)
        return as_binary(np.rint(values * QUANTIZATION_SCALE).astype(np.int16), offsets)

    id_hash = F.xxhash64(F.lit(seed), "first_id")
    sharded = distinct_vectors.withColumn(
        "shard",
        F.size("vector").cast("long") * n_shards + F.pmod(id_hash, F.lit(n_shards)),
    )
    slot = (
        F.row_number().over(Window.partitionBy("shard").orderBy(id_hash, "first_id"))
        - 1
    )
    node = (F.shiftleft("shard", SLOT_BITS) + slot).alias("node")
    shard_size = F.count("*").over(Window.partitionBy("shard")).alias("shard_size")
    return sharded.select(node, shard_size, "first_id", "vector").withColumn(
        "code", quantize("vector")
    )


def _build_neighbourhoods(graph: DataFrame, degree: int) -> DataFrame:
    """Collect the ``members`` of each ``centre``: its forward neighbours and nearest ``degree`` reverse neighbours."""
    outgoing = graph.selectExpr("node AS centre", "links AS outward")
    incoming = graph.select("node", F.explode("links").alias("link")).selectExpr(
        f"{_LINKED_NODE_SQL} AS centre",
        f"link & ~{SLOT_MASK}L | node & {SLOT_MASK} AS inward",
    )
    links = F.concat(
        F.flatten(F.collect_list("outward")),
        F.slice(F.sort_array(F.collect_list("inward")), 1, degree),
    )
    grouped = outgoing.unionByName(incoming, allowMissingColumns=True).groupBy(
        F.col("centre").alias("node")
    )
    members_sql = (
        f"array_distinct(transform(links, link -> {_LINKED_NODE_SQL})) AS members"
    )
    return grouped.agg(links.alias("links")).selectExpr("node AS centre", members_sql)


def _local_join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare neighbourhood members pairwise and emit the candidate links that improve on each member's worst link."""
    for batch in batches:
        members = batch["members"].flatten()
        nodes = np.asarray(members.field("node"))
        worst_links = np.asarray(members.field("worst"))
        code_bytes, offsets = flatten_bytes(members.field("code"))
        candidates = []
        n_candidates = np.zeros(len(nodes), np.int64)
        for start, end in pairwise(
            lengths_to_offsets(np.asarray(batch["members"].value_lengths())).tolist()
        ):
            codes = (
                code_bytes[offsets[start] : offsets[end]]
                .view(np.int16)
                .reshape(end - start, -1)
                .astype(np.float64)
            )
            dot_products = codes @ codes.T
            distances = (
                dot_products.diagonal()[:, None]
                + dot_products.diagonal()
                - 2 * dot_products
            )
            links = (
                distances.astype(np.int64) << SLOT_BITS | nodes[start:end] & SLOT_MASK
            )
            np.fill_diagonal(links, NO_LINK)
            is_closer = links < worst_links[start:end, None]
            n_candidates[start:end] = is_closer.sum(axis=1)
            candidates.append(links[is_closer])
        candidate_batch = pa.record_batch(
            {
                "node": nodes,
                "links": as_lists(
                    np.concatenate(candidates), lengths_to_offsets(n_candidates)
                ),
            }
        )
        yield candidate_batch.filter(n_candidates > 0)


def _run_nn_descent_step(
    graph: DataFrame, memberships: DataFrame, degree: int
) -> DataFrame:
    """Improve the graph (node, code, links) by comparing the nodes that share a centre in ``memberships``."""
    node_states = graph.select(
        "node",
        "code",
        F.coalesce(F.get("links", degree - 1), F.lit(NO_LINK)).alias("worst"),
    )
    joined = memberships.join(node_states.hint("shuffle_hash"), "node")
    neighbourhoods = joined.groupBy("centre").agg(
        F.collect_list(F.struct("node", "code", "worst")).alias("members")
    )
    candidates = neighbourhoods.select("members").mapInArrow(
        _local_join, "node long, links array<long>"
    )
    nearest_links = F.slice(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("links")))), 1, degree
    ).alias("links")
    code = F.collect_list("code")[0].alias("code")
    return materialize_table(
        graph.unionByName(candidates, allowMissingColumns=True)
        .groupBy("node")
        .agg(code, nearest_links),
        "graph",
    )


def build_neighbour_graph(
    embeddings: DataFrame,
    degree: int = 24,
    shard_rows: int = 32_768,
    max_iterations: int = 12,
    tolerance: float = 0.02,
    seed: int = 42,
) -> NeighbourGraph:
    """Index the valid rows of ``embeddings`` (vec_id, embedding), with ``degree`` links per distinct vector.

    NN-descent stops once an iteration reduces the total link distance by a fraction less than ``tolerance``. Rows are
    dropped if the id is null or the vector is null, empty, all zeros, or contains a null or non-finite component.
    Duplicate ids are resolved by keeping the greatest vector. Other columns are ignored, and empty input produces an
    empty graph.
    """
    if degree < 1 or not 1 <= shard_rows <= SLOT_MASK // 2:
        raise ValueError(
            f"degree must be at least 1, and shard_rows between 1 and {SLOT_MASK // 2}"
        )
    vectors = materialize_table(_clean_embeddings(embeddings), "vectors")
    distinct_vectors = vectors.groupBy("vector").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("n_rows")
    )
    distinct_vectors = materialize_table(distinct_vectors, "distinct-vectors")
    duplicates = vectors.join(distinct_vectors.filter("n_rows > 1"), "vector").select(
        "first_id", "vec_id"
    )
    n_shards = max(1, math.ceil(distinct_vectors.count() / shard_rows))
    sharded = materialize_table(
        _assign_shards(distinct_vectors, n_shards, seed), "nodes"
    )

    # Initialize the links by assigning each node to two random buckets, each about the size of a neighbourhood.
    n_buckets = F.ceil(F.col("shard_size") / (2 * degree))
    buckets = [
        F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), "node"), n_buckets) * 2 + salt
        for salt in range(2)
    ]
    bucketed = sharded.select("node", F.explode(F.array(*buckets)).alias("link"))
    unlinked = sharded.select(
        "node", "code", F.array().cast("array<long>").alias("links")
    )
    graph = _run_nn_descent_step(
        unlinked, bucketed.selectExpr("node", f"{_LINKED_NODE_SQL} AS centre"), degree
    )

    previous_distance = math.inf
    for _ in range(max_iterations):
        (total_distance,) = graph.selectExpr(
            f"sum(aggregate(links, 0D, (sum, link) -> sum + (link >> {SLOT_BITS})))"
        ).first()
        if not total_distance or total_distance > (1 - tolerance) * previous_distance:
            break
        memberships = _build_neighbourhoods(graph, degree).selectExpr(
            "centre", "explode(members || array(centre)) AS node"
        )
        graph = _run_nn_descent_step(graph, memberships, degree)
        previous_distance = total_distance

    slots_sql = f"transform(members, node -> int(node & {SLOT_MASK})) AS neighbours"
    adjacency = _build_neighbourhoods(graph, degree).selectExpr(
        "centre AS node", slots_sql
    )
    nodes = sharded.select("node", "first_id", "vector").join(adjacency, "node")
    return NeighbourGraph(
        materialize_table(nodes, "neighbour-graph"), duplicates, n_shards
    )


def _beam_search(
    query: np.ndarray, unit_vectors: np.ndarray, neighbours: np.ndarray, beam: int
) -> np.ndarray:
    """Keep the ``beam`` most similar nodes seen, greedily expanding the best until all of them have been expanded."""
    similarity = np.full(len(unit_vectors), np.nan)
    expanded = np.zeros(len(unit_vectors), bool)
    # Slots are in random order, so the first ones serve as random entry points.
    candidates = np.zeros(0, np.intp)
    unscored = np.arange(min(beam, len(unit_vectors)))
    while True:
        similarity[unscored] = unit_vectors[unscored] @ query
        candidates = np.concatenate([candidates, unscored])
        candidates = candidates[
            np.argsort(-similarity[candidates], kind="stable")[:beam]
        ]
        frontier = candidates[~expanded[candidates]][:STRIDE]
        if not len(frontier) or len(candidates) == len(unit_vectors):
            return candidates
        expanded[frontier] = True
        adjacent = neighbours[frontier].ravel()
        adjacent = np.sort(adjacent[np.isnan(similarity[adjacent])])
        unscored = adjacent[np.diff(adjacent, prepend=-1) > 0]


def _search_shard(
    queries: pa.Table, nodes: pa.Table, n_results: int, beam: int
) -> pa.Table:
    results = {"query_id": [], "first_id": [], "score": []}
    if queries.num_rows and nodes.num_rows:
        nodes = nodes.sort_by("node")
        ids = np.asarray(nodes["first_id"])
        adjacency_lists = nodes["neighbours"].combine_chunks()
        unit_vectors = _l2_normalize(nodes["vector"].combine_chunks())[0].reshape(
            len(ids), -1
        )
        degrees = np.asarray(adjacency_lists.value_lengths())
        neighbours = np.zeros((len(ids), degrees.max()), np.intp)
        neighbours[np.arange(degrees.max()) < degrees[:, None]] = (
            adjacency_lists.flatten()
        )
        query_vectors = _l2_normalize(queries["vector"].combine_chunks())[0].reshape(
            queries.num_rows, -1
        )
        for query_id, query in zip(
            queries["vec_id"].to_pylist(), query_vectors, strict=True
        ):
            candidates = _beam_search(query, unit_vectors, neighbours, beam)
            scores = (unit_vectors[candidates] * query).sum(axis=1).clip(-1, 1)
            top_indices = np.lexsort((ids[candidates], -scores))[:n_results]
            results["query_id"] += [query_id] * len(top_indices)
            results["first_id"] += ids[candidates[top_indices]].tolist()
            results["score"] += scores[top_indices].tolist()
    return pa.table(
        results,
        pa.schema(
            {"query_id": pa.int64(), "first_id": pa.int64(), "score": pa.float64()}
        ),
    )


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    beam: int = 256,
    block_rows: int = 8192,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each row in ``queries`` (vec_id, embedding).

    Returns query_id, rank, vec_id and score, the double-precision cosine similarity of the original vectors. Ties are
    broken by the smaller id. Results exclude the query's own id and vectors of a different dimension, and contain fewer
    than ``k`` rows if there are too few candidates. Queries are validated the same way as indexed rows. A wider
    ``beam`` improves recall. Each task holds one shard and about ``block_rows`` queries in memory.
    """
    if not 1 <= k < beam:
        raise ValueError(f"k must be at least 1 and less than the beam, not {k}")
    valid_queries = materialize_table(_clean_embeddings(queries), "queries")
    n_blocks = max(1, math.ceil(valid_queries.count() / block_rows))
    n_shards = graph.n_shards
    query_blocks = valid_queries.selectExpr(
        "*",
        f"pmod(xxhash64(vec_id), {n_blocks}) AS block",
        f"explode(sequence(size(vector) * {n_shards}L, (size(vector) + 1) * {n_shards}L - 1)) AS shard",
    )
    all_blocks_sql = f"explode(sequence(0L, {n_blocks - 1})) AS block"
    shards = graph.nodes.selectExpr(
        "*", all_blocks_sql, f"node >> {SLOT_BITS} AS shard"
    )
    shard_results = (
        query_blocks.groupBy("shard", "block")
        .cogroup(shards.groupBy("shard", "block"))
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k + 1, beam),
            "query_id long, first_id long, score double",
        )
    )

    # Ties are broken by the smaller id, so only a vector's first k + 1 duplicates can appear in any query's top k.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("first_id").orderBy("vec_id")
    )
    top_duplicates = materialize_lookup(
        graph.copies.withColumn("place", duplicate_rank).filter(
            F.col("place") <= k + 1
        ),
        "first-copies",
    )
    candidates = shard_results.join(top_duplicates, "first_id", "left").withColumn(
        "vec_id", F.coalesce("vec_id", "first_id")
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        .alias("rank")
    )
    return (
        candidates.filter("vec_id != query_id")
        .select("query_id", rank, "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def measure_recall(
    graph: NeighbourGraph, queries: DataFrame, k: int, beam: int = 256
) -> float:
    """Return recall@k against a brute-force search, run by using a beam wide enough to cover any shard."""
    ground_truth = search_graph(graph, queries, k, beam=SLOT_MASK).select(
        "query_id", "vec_id"
    )
    matched = ground_truth.join(
        search_graph(graph, queries, k, beam), ["query_id", "vec_id"], "left"
    )
    return matched.selectExpr(
        "coalesce(try_divide(count(rank), count(*)), 1D)"
    ).first()[0]
