"""Cluster near duplicates using ProbMinHash LSH banding and exact verification.

Identical texts collapse into one *node*, and nodes whose signatures match in a band share a *bucket*. Buckets can
be arbitrarily large, so their pairs are never enumerated. Texts are verified in bounded-size *tiles*, in two passes:

1. Every node is grouped with its *anchor*, the most central node in its buckets. This resolves nearly all
   buckets and merges a large group of near duplicates in linear time.
2. A bucket may still contain clusters that were never compared in the same tile, mostly texts that share one
   passage. A node is pruned if so many of its shingles are unique to its cluster that it cannot match another.
   Among the remaining nodes, every block with nodes outside the largest cluster is compared with every other
   block in the bucket, so no candidate pair is missed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from dagloom.llm.documents import pack_row_struct, text_digest, select_texts
from dagloom.llm.in_task.arrays import (
    sizes_to_offsets,
    distinct,
    build_list_column,
    offsets_to_row_indices,
)
from dagloom.llm.in_task.shingles import Shingles, compute_band_keys
from dagloom.llm.tasks import map_slices
from dagloom.operators.graph.components import find_connected_components
from dagloom.operators.skew import prepare_lookup, skew_join, repartition_by_keys
from dagloom.scratch import materialize, count_rows, save

BLOCK_BYTES = 4 << 20
BLOCK_TEXTS = 256
SHARD_TEXT_BYTES = 1 << 20
# Small slices keep the signature registers in the CPU cache while they are updated.
_SIGNATURE_SLICE_BYTES = 512 << 10
# Sentinel cluster id for a shingle that occurs in multiple texts.
_SHARED = -1
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if the probability Jaccard similarity of their frequency-weighted shingles is at least
    ``threshold``. With the default bands, the false negative rate is 5e-6 at similarity 0.8 and 6e-9 at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_registers: int = 6


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, class_id, class_size, kept)`` for every row.

    A cluster is a connected component of matching rows. Its ``class_id`` is its smallest ``doc_id``, and that row
    is marked ``kept``. The full text is split on whitespace and compared in lowercase.

    Null text is treated as empty. A text shorter than one shingle forms a single shingle, and a text with no words
    matches only exact duplicates. Null ids sort last, so ``class_id`` is null only if every id in the cluster is.
    Ties between different texts with the same id go to the smaller digest; duplicate rows count toward
    ``class_size`` and get the same ``kept`` value. Other columns are ignored, and empty input gives an empty result.
    """
    return _assign_clusters(docs, similarity).select(
        "doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, even with duplicate rows, preserving all columns regardless of name."""
    key = struct(col("doc_id").cast("long").alias("doc_id"), "digest").alias("key")
    key_counts = (
        _assign_clusters(docs, similarity)
        .filter("class_size > 1")
        .groupBy(key, "kept")
        .count()
    )
    duplicate_keys = save(
        key_counts.filter("NOT kept OR count > 1"), repeated="count_if(kept)"
    )
    rows = pack_row_struct(docs, col("doc_id"), text_digest()).select("row", key)
    deduplicated = skew_join(
        rows, prepare_lookup(duplicate_keys.rows), "key", "left_anti"
    )
    if duplicate_keys.totals["repeated"]:
        kept_duplicates = skew_join(
            rows, prepare_lookup(duplicate_keys.rows.filter("kept")), "key", "left_semi"
        )
        deduplicated = deduplicated.union(kept_duplicates.dropDuplicates(["key"]))
    return deduplicated.select("row.*")


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = select_texts(docs, text_digest())
    signatures = materialize(_compute_signatures(texts, similarity))
    nodes = signatures.groupBy("digest", "n_bytes", "buckets").agg(
        expr("min(doc_id) AS doc_id"), expr("count(1) AS n")
    )
    # Materialize so that node ids are assigned only once.
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))
    components = find_connected_components(
        _find_similarity_edges(texts, nodes, similarity)
    )
    labeled_nodes = (
        nodes.drop("buckets")
        .join(components, "node", "left")
        .withColumn("leader", coalesce("leader", "node"))
    )
    labeled_nodes = materialize(labeled_nodes)
    clusters = labeled_nodes.groupBy("leader").agg(
        expr("min(struct(doc_id IS NULL AS unnamed, doc_id, digest)) AS first"),
        expr("sum(n) AS class_size"),
    )
    clusters_by_digest = skew_join(
        labeled_nodes.select("digest", "leader"), clusters, "leader"
    )
    return skew_join(
        signatures.select("doc_id", "digest"), clusters_by_digest, "digest"
    ).selectExpr(
        "doc_id",
        "digest",
        "first.doc_id AS class_id",
        "class_size",
        "doc_id <=> first.doc_id AND digest = first.digest AS kept",
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_buckets(batch: pa.RecordBatch) -> dict:
        shingles = Shingles.of(batch["text"], similarity.shingle_words)
        band_keys = compute_band_keys(
            shingles.signatures(similarity.bands * similarity.band_registers),
            similarity.bands,
        )
        has_words = np.diff(shingles.bounds) > 0
        return {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "n_bytes": pc.binary_length(batch["text"]),
            "buckets": build_list_column(
                band_keys[has_words].ravel(),
                sizes_to_offsets(has_words * similarity.bands),
            ),
        }

    return map_slices(
        texts,
        compute_buckets,
        "doc_id long, digest binary, n_bytes long, buckets array<long>",
        _SIGNATURE_SLICE_BYTES,
    )


def _find_similarity_edges(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return sparse ``(src, dst, home)`` edges with the same connected components as all matches within buckets."""
    members = nodes.selectExpr("node", "explode(buckets) AS bucket")
    shared_buckets = (
        members.groupBy("bucket").agg(expr("count(1) AS size")).filter("size > 1")
    )
    members = materialize(skew_join(members, prepare_lookup(shared_buckets), "bucket"))
    candidates = materialize(
        nodes.drop("buckets", "n").join(_select_anchors(members), "node")
    )
    candidate_lookup = prepare_lookup(candidates).selectExpr(
        "digest", "doc_id AS first_id", "node"
    )
    candidate_texts = skew_join(texts, candidate_lookup, "digest").filter(
        "doc_id <=> first_id"
    )
    candidate_texts = materialize(candidate_texts.select("node", "text").distinct())

    blocks = materialize(_assign_blocks(candidates, "anchor"))
    tile_members = blocks.selectExpr(
        "block AS tile", "explode(array(anchor, node)) AS node", "anchor"
    ).distinct()
    tile_members = tile_members.selectExpr(
        "tile", "node", "node AS class", "node = anchor AS leads"
    )
    merges = _find_cluster_merges(tile_members, candidate_texts, similarity)

    labeled_nodes = blocks.join(
        merges.toDF("node", "class"), "node", "left"
    ).withColumn("class", coalesce("class", "node"))
    unresolved = _find_unresolved_members(members.join(labeled_nodes, "node"))
    if count_rows(unresolved):
        unmatchable = _find_unmatchable_nodes(unresolved, candidate_texts, similarity)
        unresolved = _find_unresolved_members(
            unresolved.join(unmatchable, "node", "left_anti")
        )
    if count_rows(unresolved):
        merges = merges.union(
            _find_cluster_merges(
                _assign_remaining_tiles(unresolved), candidate_texts, similarity
            )
        ).distinct()
    return merges.withColumn("home", col("dst"))


def _select_anchors(members: DataFrame) -> DataFrame:
    """Return ``(node, anchor)`` by centrality, since an original collides with more nodes than any of its copies."""
    centrality = F.sum("size").over(Window.partitionBy("node"))
    ranked = members.select("bucket", struct(centrality, "node").alias("rank"))
    top_ranked = ranked.groupBy("bucket").agg(expr("max(rank) AS rank"))
    return (
        skew_join(members, top_ranked, "bucket")
        .groupBy("node")
        .agg(expr("max(rank).node AS anchor"))
    )


def _assign_blocks(nodes: DataFrame, *group_cols: str) -> DataFrame:
    """Add ``block`` by hash-partitioning each group into blocks that roughly fit the byte and text count limits."""
    required_blocks = greatest(F.sum("n_bytes") / BLOCK_BYTES, count("*") / BLOCK_TEXTS)
    block_counts = nodes.groupBy(*group_cols).agg(ceil(required_blocks).alias("parts"))
    block = xxhash64(*group_cols, pmod(xxhash64("node"), "parts"))
    return skew_join(nodes, block_counts, group_cols).select(
        *nodes.columns, block.alias("block")
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple clusters and multiple blocks.

    ``crowd`` holds the bucket's size and the id of its largest cluster; ``stray`` flags members outside that cluster.
    """
    members = materialize(members.select("bucket", "node", "n_bytes", "block", "class"))
    cluster_stats = members.groupBy("bucket", "class").agg(
        expr("count(1) AS size"), expr("min(block) AS low"), expr("max(block) AS high")
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        expr(
            "struct(sum(size) AS size, max(struct(size, class)).class AS class) AS crowd"
        ),
        expr("count(1) > 1 AND min(low) < max(high) AS is_open"),
    )
    unresolved = skew_join(members, bucket_stats.filter("is_open"), "bucket")
    return materialize(
        unresolved.selectExpr(
            *members.columns, "crowd", "class <> crowd.class AS stray"
        )
    )


def _find_unmatchable_nodes(
    unresolved: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return nodes that cannot match another cluster, using their shared shingle weight as a bound on similarity.

    Each slice emits each distinct shingle once, so even the most common shingle does not skew its shard.
    """
    nodes = save(
        unresolved.select("node", "class", "n_bytes").distinct(), n_bytes="sum(n_bytes)"
    )
    n_shards = 1 + nodes.totals["n_bytes"] // SHARD_TEXT_BYTES

    def shard_shingles(batch: pa.RecordBatch) -> dict:
        shingles = Shingles.of(batch["text"], similarity.shingle_words)
        hashes, first_indices, doc_counts = np.unique(
            shingles.hashes, return_index=True, return_counts=True
        )
        row_indices = offsets_to_row_indices(shingles.bounds)[first_indices]
        shards, sizes = np.unique(
            (hashes >> np.uint64(33)).astype(np.int64) * n_shards >> 31,
            return_counts=True,
        )
        columns = {
            "hashes": hashes.view(np.int64),
            "nodes": batch["node"].to_numpy()[row_indices],
            "classes": np.where(
                doc_counts > 1, _SHARED, batch["class"].to_numpy()[row_indices]
            ),
            "shares": shingles.shares[first_indices],
        }
        return {
            "shard": shards,
            **{
                name: build_list_column(values, sizes_to_offsets(sizes))
                for name, values in columns.items()
            },
        }

    def sum_exclusive_weights(shard: pa.Table) -> pa.Table:
        hashes, node_ids, cluster_ids, weights = (
            pc.list_flatten(column).to_numpy() for column in shard.columns[1:]
        )
        _, first_indices, hash_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        is_shared = (
            np.bincount(
                hash_indices,
                (cluster_ids != cluster_ids[first_indices][hash_indices])
                | (cluster_ids == _SHARED),
            )
            > 0
        )
        unique_nodes, node_indices = distinct(node_ids)
        return pa.table(
            {
                "node": unique_nodes,
                "private": np.bincount(
                    node_indices, weights * ~is_shared[hash_indices]
                ),
            }
        )

    schema = "shard long, hashes array<long>, nodes array<long>, classes array<long>, shares array<double>"
    sharded_shingles = map_slices(
        texts.join(prepare_lookup(nodes.rows), "node"), shard_shingles, schema
    )
    partial_sums = sharded_shingles.groupBy("shard").applyInArrow(
        sum_exclusive_weights, "node long, private double"
    )
    exclusive_weights = partial_sums.groupBy("node").agg(
        expr("sum(private) AS private")
    )
    return exclusive_weights.filter(
        col("private") > 1 - similarity.threshold + _ROUNDING_TOLERANCE
    ).select("node")


def _assign_remaining_tiles(unresolved: DataFrame) -> DataFrame:
    """Assign a tile to each pair of blocks sharing a bucket in which either has a node outside the largest cluster.

    Nodes are blocked by the largest cluster of their largest bucket, so its outliers occupy few blocks.
    """
    nodes = unresolved.groupBy("node", "n_bytes", "class")
    nodes = materialize(
        nodes.agg(expr("max(crowd).class AS near"), expr("any(stray) AS ever_stray"))
    )
    nodes = materialize(
        _assign_blocks(nodes, "near", "ever_stray").select("node", "class", "block")
    )
    bucket_blocks = (
        unresolved.select("bucket", "node", "stray")
        .join(nodes, "node")
        .groupBy("bucket", "block")
    )
    bucket_blocks = materialize(bucket_blocks.agg(expr("any(stray) AS stray")))
    block_pairs = skew_join(
        bucket_blocks,
        bucket_blocks.filter("stray").selectExpr("bucket", "block AS other"),
        "bucket",
    )
    tiles = block_pairs.selectExpr(
        "sort_array(array_distinct(array(block, other))) AS blocks"
    ).distinct()
    tile_members = skew_join(
        tiles.selectExpr("xxhash64(blocks) AS tile", "explode(blocks) AS block"),
        nodes,
        "block",
    )
    return tile_members.selectExpr("tile", "node", "class", "false AS leads")


def _find_cluster_merges(
    tile_members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``(src, dst)`` cluster merges found in each tile. A cluster flagged ``leads`` keeps its id."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("leads", "descending"), ("class", "ascending")])
        cluster_ids, labels = distinct(tile["class"].to_numpy())
        shingles = Shingles.of(tile["text"].combine_chunks(), similarity.shingle_words)
        merged_ids = np.empty(len(cluster_ids), np.int64)
        merged_ids[labels] = cluster_ids[shingles.connect(labels, similarity.threshold)]
        return pa.table(
            {
                "src": cluster_ids[merged_ids != cluster_ids],
                "dst": merged_ids[merged_ids != cluster_ids],
            }
        )

    tile_texts = skew_join(prepare_lookup(tile_members), texts, "node")
    return materialize(
        repartition_by_keys(tile_texts, "tile")
        .groupBy("tile")
        .applyInArrow(verify_tile, "src long, dst long")
    )
