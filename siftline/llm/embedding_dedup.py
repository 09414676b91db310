"""Embedding near-duplicate detection: a cosine similarity self-join with binary quantization to prune candidates.

Identical vectors are counted and indexed once. Random-hyperplane LSH assigns each vector to one bucket (``cell``) in
each of several hash tables, and only its codes (see ``binary_codes``) are shuffled there. Confidence bounds on the
estimated inner products prune nearly all pairs. Full vectors are fetched only for the remaining candidate pairs,
which are verified in double precision. Tasks emit link counts and a spanning forest, never the pairs themselves.

Vectors within half the threshold angle of a common point form a clique. Cliques around the centroids of large
near-duplicate groups are counted in aggregate, and their members are only compared with vectors outside the clique.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from math import acos, ceil, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
)

from siftline.errors import InvalidInput
from siftline.llm.binary_codes import Quantizer, candidate_pair_mask
from siftline.llm.components import assign_component_ids
from siftline.llm.frames import left_join_null_safe, materialize
from siftline.llm.groups import BOTH, LEFT, RIGHT, assign_tiles, map_groups, union_sets
from siftline.llm.texts import Texts
from siftline.sources.scratch import frees_scratch

CELL_ROWS = 512
MIN_CELL_BITS = 4
TILE_ROWS = 1024
# Sample size for detecting large groups. This is only an optimization and does not affect the result.
SAMPLE_ROWS = 2000
MIN_SAMPLED_GROUP = 8

_INDEX_SCHEMA = "node bigint, dims int, team bigint, cells array<bigint>, codes binary, factors array<float>"
_VALUES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking vectors whose cosine similarity is at least ``threshold``.

    ``miss_rate`` bounds the probability that a pair exactly at the threshold shares no LSH bucket; closer pairs are
    missed far less often. A pair is pruned if its estimate is ``deviations`` standard deviations below the threshold.
    """

    threshold: float = 0.95
    miss_rate: float = 1e-4
    deviations: float = 5.0
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise InvalidInput(
                f"threshold and miss_rate must lie between 0 and 1, got {self}"
            )

    def table_shape(self, num_vectors: int) -> tuple[int, int]:
        """Return the table count and hyperplanes per table that keep buckets small at the configured miss rate."""
        num_bits = max(MIN_CELL_BITS, ceil(log2(max(num_vectors, 1) / CELL_ROWS)))
        collision_prob = (1 - acos(self.threshold) / pi) ** num_bits
        return ceil(log(self.miss_rate) / log(1 - collision_prob)), num_bits


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _scale_vectors(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled float64 vectors and their norms. Power-of-two scaling is exact and keeps squares in range."""
    vectors = _to_matrix(lists).astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def _find_large_group_centres(
    nodes: DataFrame, num_nodes: int, threshold: float
) -> dict[int, np.ndarray]:
    """Return the normalized centroid of each large near-duplicate group, keyed by the id of one of its nodes."""
    sample_df = nodes.filter(
        f"pmod(xxhash64(node), {max(num_nodes, 1)}) < {SAMPLE_ROWS}"
    ).limit(SAMPLE_ROWS)
    sample = sample_df.selectExpr(
        "node", "size(embedding) AS dims", "embedding"
    ).toArrow()
    centroids = {}
    for dims in pc.unique(sample["dims"]).to_pylist():
        rows = sample.filter(pc.equal(sample["dims"], dims))
        vectors, norms = _scale_vectors(rows["embedding"])
        unit_vectors = vectors / norms[:, None]
        adjacency = unit_vectors @ unit_vectors.T >= threshold
        degrees = adjacency.sum(axis=1)
        while degrees[densest_idx := int(degrees.argmax())] >= MIN_SAMPLED_GROUP:
            members = np.flatnonzero(adjacency[densest_idx])
            centroid = unit_vectors[members].sum(axis=0)
            centroids[rows["node"][densest_idx].as_py()] = centroid / np.linalg.norm(
                centroid
            )
            degrees -= adjacency[:, members].sum(axis=1)
            adjacency[:, members] = False
    return centroids


def _assign_cliques(
    unit_vectors: np.ndarray, centroids: dict[int, np.ndarray], threshold: float
) -> pa.Array:
    """Return, for each vector, the id of a centroid safely within half the threshold angle, or null if none is."""
    clique_ids = np.full(len(unit_vectors), -1)
    for clique_id, centroid in centroids.items():
        if len(centroid) == unit_vectors.shape[1]:
            clique_ids[unit_vectors @ centroid > sqrt((1 + threshold) / 2) + 1e-9] = (
                clique_id
            )
    return pa.array(clique_ids, mask=clique_ids < 0)


def _build_index(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    num_nodes = nodes.count()
    threshold = similarity.threshold
    seed = similarity.seed
    (num_tables, num_bits), centroids = similarity.table_shape(
        num_nodes
    ), _find_large_group_centres(nodes, num_nodes, threshold)

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_quantizer = cache(partial(Quantizer, seed=seed))
        for batch in batches:
            for dims in pc.unique(batch["dims"]).to_pylist():
                rows = batch.filter(pc.equal(batch["dims"], dims))
                vectors, norms = _scale_vectors(rows["embedding"])
                unit_vectors = vectors / norms[:, None]
                codes, factors = get_quantizer(dims).encode(unit_vectors)
                hyperplanes = np.random.default_rng([seed, dims, 1]).standard_normal(
                    (num_tables, dims, num_bits)
                )
                cells = np.stack(
                    [
                        (vectors @ planes > 0) @ (1 << np.arange(num_bits))
                        for planes in hyperplanes
                    ],
                    axis=1,
                )
                yield pa.record_batch(
                    {
                        "node": rows["node"],
                        "dims": rows["dims"],
                        "team": _assign_cliques(unit_vectors, centroids, threshold),
                        "cells": pa.array(list(cells)),
                        "codes": pa.array([code.tobytes() for code in codes]),
                        "factors": pa.array(list(factors)),
                    }
                )

    return nodes.selectExpr("node", "size(embedding) AS dims", "embedding").mapInArrow(
        index_batches, _INDEX_SCHEMA
    )


def _map_tile_candidates(
    tiled_df: DataFrame,
    similarity: SimilarityConfig,
    func: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each tile and the left and right row indices of the pairs not pruned by their codes."""
    threshold = similarity.threshold
    deviations = similarity.deviations
    seed = similarity.seed
    quantizers: dict[int, Quantizer] = {}

    def process_tiles(rows: pa.Table, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
        for tile in (
            rows[start:end]
            for start, end in zip(offsets[:-1], offsets[1:])
            if end - start > 1
        ):
            dims, sides = tile["dims"][0].as_py(), tile["side"].to_numpy()
            if dims not in quantizers:
                quantizers[dims] = Quantizer(dims, seed)
            codes, factors = Texts.of(tile["codes"]).data.reshape(
                len(tile), -1
            ), _to_matrix(tile["factors"])
            left, right = np.flatnonzero(sides != RIGHT), np.flatnonzero(sides != LEFT)
            estimates = (
                quantizers[dims].decode(codes[idx], factors[idx], i)
                for i, idx in enumerate((left, right))
            )
            clique_ids = pc.coalesce(
                tile["team"], pc.bit_wise_not(tile["node"])
            ).to_numpy()
            is_candidate = candidate_pair_mask(*estimates, threshold, deviations) & (
                clique_ids[left, None] != clique_ids[right]
            )
            left_idx, right_idx = np.nonzero(
                np.triu(is_candidate, 1) if sides[0] == BOTH else is_candidate
            )
            if len(left_idx):
                yield from func(tile, left[left_idx], right[right_idx]).to_batches()

    return map_groups(tiled_df, "tile", process_tiles, schema)


def _select_candidate_nodes(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    is_candidate = np.zeros(len(tile), bool)
    is_candidate[left] = is_candidate[right] = True
    return tile.select(["node", "table", "tile", "side"]).filter(is_candidate)


def _verify_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, threshold: float
) -> pa.Table:
    """Verify pairs by exact cosine, skipping those that collide in an earlier table so each link is counted once."""
    for cells in _to_matrix(tile["cells"]).T[: tile["table"][0].as_py()]:
        is_new = cells[left] != cells[right]
        left, right = left[is_new], right[is_new]
    vectors, norms = _scale_vectors(tile["embedding"])
    dot_products = np.empty(len(left))
    batch_size = max(1, _VALUES_PER_BATCH // vectors.shape[1])
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(left), batch_size)
    ):
        dot_products[batch] = np.einsum(
            "ij,ij->i", vectors[left[batch]], vectors[right[batch]]
        )
    is_link = dot_products / (norms[left] * norms[right]) >= threshold
    left, right = left[is_link], right[is_link]

    nodes = tile["node"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    np.add.at(link_counts, left, copy_counts[right])
    np.add.at(link_counts, right, copy_counts[left])
    union_sets(roots, left, right)
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _find_similarity_edges(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges from a ``node`` to a ``root`` in its component, each with a partial count of its ``links``."""
    index = materialize(_build_index(nodes, similarity))
    cell_members = index.selectExpr(
        "*", "posexplode(cells) AS (table, signs)"
    ).selectExpr(
        "node",
        "dims",
        "team",
        "codes",
        "factors",
        "table",
        "xxhash64(dims, table, signs) AS cell",
    )
    tiled_df = assign_tiles(cell_members, TILE_ROWS)
    candidates = _map_tile_candidates(
        tiled_df,
        similarity,
        _select_candidate_nodes,
        "node bigint, table int, tile bigint, side tinyint",
    )
    candidate_vectors = (
        materialize(candidates).join(index, "node").join(nodes.drop("first_id"), "node")
    )
    verify = partial(_verify_pairs, threshold=similarity.threshold)
    verified_edges = _map_tile_candidates(
        candidate_vectors, similarity, verify, "node bigint, root bigint, links bigint"
    )

    clique_members = index.filter("team IS NOT NULL").join(nodes, "node")
    # Safe to broadcast: there are fewer cliques than sampled rows.
    clique_sizes = broadcast(
        clique_members.groupBy("team").agg(
            F.min("node").alias("root"), F.sum("copies").alias("size")
        )
    )
    return materialize(
        verified_edges.union(
            clique_members.join(clique_sizes, "team").selectExpr(
                "node", "root", "size - copies"
            )
        )
    )


@frees_scratch
def near_duplicate_vectors(
    vectors: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id`` and ``embedding``.

    ``n_links`` counts the other rows linked to the row, ``component_id`` is the smallest id in its connected
    component, and ``kept`` marks the row with that id. No link is below the threshold. Null, empty and zero vectors
    and those with a null or non-finite element have no links. Vectors of different dimensions are never linked.
    Duplicate rows are linked like any other identical vectors. A row with a null id can also be linked, and is kept
    only if its component has no non-null id.
    """
    input_df = vectors.select(col("vec_id").cast("bigint"), "embedding")
    valid_df = input_df.filter(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    distinct_df = valid_df.groupBy("embedding").agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    nodes = materialize(distinct_df.withColumn("node", monotonically_increasing_id()))

    edges = _find_similarity_edges(nodes, similarity)
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    duplicates_df = (
        assign_component_ids(nodes, edges.select("node", "root"))
        .join(degrees, "node", "left")
        .selectExpr(
            "embedding", "coalesce(links, 0) + copies - 1 AS n_links", "component_id"
        )
        .filter("n_links > 0")
    )
    return (
        left_join_null_safe(
            input_df, materialize(duplicates_df), {"embedding": col("embedding")}
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )
