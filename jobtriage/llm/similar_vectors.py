"""Group near-duplicate embeddings using tiled comparisons on principal components.

1. Deduplicate identical vectors into weighted nodes and assign each node to a few index cells.
2. Compare each cell's nodes in one task. Oversized cells are split into tiles that are compared pairwise.
3. Oversized cells usually come from a large cluster of near duplicates. Nodes close to the cluster's centre
   form a clique, whose links are counted with a single sum and whose tiles are never compared with each other.

Each pair is counted only in its first shared cell. Tasks return a link count and one edge per linked
node instead of emitting all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtriage.llm.arrays import to_list_array, to_padded_matrix, iter_vector_slices
from jobtriage.llm.cluster import ship_package_to_executors
from jobtriage.llm.components import connected_components, with_component_min
from jobtriage.llm.cosine_tiles import (
    CosineSearch,
    find_densest_direction,
    in_clique,
    union_components,
)
from jobtriage.llm.integer_vectors import EMBEDDING_IS_FINITE
from jobtriage.llm.lookups import with_lookup_struct, broadcast_or_salted_join
from jobtriage.llm.vector_cells import CellIndex, fit_cell_index
from jobtriage.sources.storage import Scratch, store

_IS_VALID_EMBEDDING = f"exists(embedding, x -> x != 0) AND {EMBEDDING_IS_FINITE}"
_TILE_VALUES = 1 << 20
_SLICE_VALUES = 1 << 18
# Above this many probes per vector, scale up the number of cells so each cell still fits in a tile.
_BASELINE_PROBES = 4
# Approximate number of vectors sampled from an oversized cell to find the centre of its largest cluster.
_CENTRE_ROWS = 256


@dataclass(frozen=True)
class RoutingConfig:
    """Candidate generation settings. All vectors are assigned to cells; sampling is only used to fit the index."""

    # Minimum recall for pairs at the similarity threshold. A value of 1 compares all pairs, at quadratic cost.
    min_recall: float = 0.99
    # Target number of distinct vectors per index cell.
    cell_rows: int = 512
    # Maximum number of vectors, and of total vector elements, used to fit the principal axes and the index.
    sample_rows: int = 8192
    sample_values: int = 1 << 22


EXACT_ROUTING = RoutingConfig(min_recall=1)


def group_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    tile_rows: int = 4096,
    routing: RoutingConfig = RoutingConfig(),
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` (the component's smallest id) and `kept` for each row.

    A candidate pair is linked if and only if the cosine similarity of its `embedding` values, in double
    precision, is at least `min_cosine`. With `EXACT_ROUTING` all pairs are candidates; identical vectors
    always are. `tile_rows` bounds memory usage per task.

    Vectors that are null, empty or all zeros, or that contain null or non-finite values, have no links.
    Vectors of different dimensions are never linked. Rows with duplicate ids are counted separately.
    `component_id` is null only if all ids in the component are null. Other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1")
    spark = vectors.sparkSession
    embeddings = vectors.select("vec_id", "embedding")
    ship_package_to_executors(spark)
    agg_exprs = [F.count("*").alias("weight"), F.min("vec_id").alias("first_id")]
    with Scratch(spark) as scratch:
        distinct_vectors = scratch.store(
            embeddings.filter(_IS_VALID_EMBEDDING).groupBy("embedding").agg(*agg_exprs)
        )
        index = spark.sparkContext.broadcast(
            _fit_index(distinct_vectors, min_cosine, routing)
        )
        nodes, links = _CosineLinker(index, min_cosine, tile_rows, scratch).link(
            distinct_vectors
        )
        roots = connected_components(links.select("node", "root"), scratch)
        grouped_nodes = (
            with_component_min(
                nodes.select("node", "first_id"), roots, "first_id", scratch
            )
            .join(links.groupBy("node").agg(F.sum("n").alias("n_links")), "node")
            .join(nodes.select("node", "embedding", "weight"), "node")
        )
        group_lookup = store(
            grouped_nodes.selectExpr("embedding AS key", "weight", "leader", "n_links"),
            "vector-groups",
        )
    return (
        with_lookup_struct(
            embeddings, F.col("embedding"), group_lookup, "found", weight="weight"
        )
        .selectExpr(
            "vec_id",
            "coalesce(found.n_links, 0L) AS n_links",
            "coalesce(found.leader, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _fit_index(
    distinct_vectors: DataFrame, min_cosine: float, routing: RoutingConfig
) -> CellIndex:
    n_vectors, max_dim = distinct_vectors.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 1)"
    ).first()
    max_rows = max(min(routing.sample_rows, routing.sample_values // max_dim), 1)
    hash_bucket = F.pmod(F.xxhash64("embedding"), F.lit(max(n_vectors, 1)))
    sampled_vectors = (
        distinct_vectors.filter(hash_bucket < max_rows)
        .orderBy(F.xxhash64("embedding"))
        .limit(max_rows)
    )
    sample = to_padded_matrix(
        sampled_vectors.select("embedding").toArrow()["embedding"].combine_chunks()
    )
    if not len(sample):
        return CellIndex(np.ones((1, 1)))
    n_cells = math.ceil(n_vectors / routing.cell_rows)
    index = fit_cell_index(sample, n_cells, min_cosine, routing.min_recall)
    if index.probes <= _BASELINE_PROBES:
        return index
    return fit_cell_index(
        sample,
        n_cells * index.probes // _BASELINE_PROBES,
        min_cosine,
        routing.min_recall,
    )


@dataclass(frozen=True)
class _CosineLinker:
    index: Broadcast
    min_cosine: float
    tile_rows: int
    scratch: Scratch

    def link(self, distinct_vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the nodes with assigned ids, and link rows with a reachable `root` and a partial link count `n`."""
        nodes = self.scratch.replace(distinct_vectors, self._routed(distinct_vectors))
        capacity_expr = (
            f"least({self.tile_rows}, {_TILE_VALUES} DIV max(length) + 1) AS capacity"
        )
        cell_sizes = (
            _explode_cells(nodes)
            .groupBy("cell")
            .agg(F.count("*").alias("size"), F.expr(capacity_expr))
        )
        oversized_cells = self.scratch.store(cell_sizes.filter("size > capacity"))
        links = nodes.filter("weight > 1").selectExpr(
            "node", "node AS root", "weight - 1 AS n"
        )
        if oversized_cells.isEmpty():
            tiled_nodes = _explode_cells(nodes).selectExpr(
                "*", "bigint(NULL) AS clique", "0L AS tile", "0L AS partner"
            )
        else:
            members = self.scratch.store(
                self._clique_members(_explode_cells(nodes), oversized_cells)
            )
            links = links.union(self._clique_links(members))
            tiled_nodes = self._tiled(
                _explode_cells(nodes.join(members.drop("weight"), "node", "left")),
                oversized_cells,
            )
        return nodes, self.scratch.store(links.union(self._compared(tiled_nodes)))

    def _routed(self, distinct_vectors: DataFrame) -> DataFrame:
        index = self.index

        def assign_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for embeddings in batches:
                for row_slice in iter_vector_slices(embeddings, _SLICE_VALUES):
                    cells = index.value.cells(to_padded_matrix(embeddings[row_slice]))
                    # Offset cell ids so vectors of different dimensions never share a cell.
                    cells += embeddings[row_slice].value_lengths().to_numpy()[
                        :, None
                    ] * np.int64(index.value.n_cells)
                    yield to_list_array(
                        cells.ravel(), np.arange(len(cells) + 1) * cells.shape[1]
                    )

        routed_vectors = distinct_vectors.withColumn(
            "cells", F.arrow_udf(assign_cells, "array<long>")("embedding")
        )
        return routed_vectors.selectExpr(
            "*", "size(embedding) AS length", "monotonically_increasing_id() AS node"
        )

    def _clique_members(
        self, cell_assignments: DataFrame, oversized_cells: DataFrame
    ) -> DataFrame:
        """Return nodes close to the centre of an oversized cell, with `clique` set to the largest such cell."""
        min_cosine = self.min_cosine

        def find_centre(sample: pa.Table) -> pa.Table:
            vectors = to_padded_matrix(
                sample.sort_by("lot")["embedding"].combine_chunks()
            )
            direction = find_densest_direction(vectors, min_cosine)
            return sample.select(["cell", "size"])[:1].append_column(
                "centre", pa.array([direction])
            )

        def is_near_centre(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for embeddings, centres in batches:
                for row_slice in iter_vector_slices(embeddings, _SLICE_VALUES):
                    yield pa.array(
                        in_clique(
                            to_padded_matrix(embeddings[row_slice]),
                            to_padded_matrix(centres[row_slice]),
                            min_cosine,
                        )
                    )

        hashed_nodes = broadcast_or_salted_join(
            cell_assignments, oversized_cells, "cell", "inner"
        ).withColumn("lot", F.xxhash64("embedding"))
        samples = hashed_nodes.filter(f"pmod(lot, size) < {_CENTRE_ROWS}").select(
            "cell", "size", "lot", "embedding"
        )
        centres = samples.groupBy("cell").applyInArrow(
            find_centre, "cell long, size long, centre array<double>"
        )
        candidates = broadcast_or_salted_join(
            cell_assignments, self.scratch.store(centres), "cell", "inner"
        )
        members = candidates.filter(
            F.arrow_udf(is_near_centre, "boolean")("embedding", "centre")
        )
        return members.groupBy("node", "weight").agg(
            F.expr("max((size, cell)).cell AS clique")
        )

    def _clique_links(self, members: DataFrame) -> DataFrame:
        agg_exprs = [
            F.min("node").alias("root"),
            F.sum("weight").alias("total"),
            F.count("*").alias("size"),
        ]
        clique_stats = self.scratch.store(members.groupBy("clique").agg(*agg_exprs))
        members_with_stats = broadcast_or_salted_join(
            members, clique_stats.filter("size > 1"), "clique", "inner"
        )
        return members_with_stats.selectExpr("node", "root", "total - weight AS n")

    def _tiled(
        self, cell_assignments: DataFrame, oversized_cells: DataFrame
    ) -> DataFrame:
        """Assign each row a `tile` and replicate it per `partner` tile. Inner tiles hold a cell's largest clique."""
        clique_sizes = cell_assignments.groupBy("cell", "clique").agg(
            F.count("clique").alias("n")
        )
        largest_cliques = clique_sizes.groupBy("cell").agg(
            F.expr("max((n, clique)) AS largest")
        )
        layouts = oversized_cells.join(largest_cliques, "cell").selectExpr(
            "cell",
            "size",
            "largest.clique AS inner_clique",
            "ceil((size - largest.n) / capacity) AS outer_tiles",
            "ceil(largest.n / capacity) AS inner_tiles",
        )
        is_inner = "clique = inner_clique"
        return (
            broadcast_or_salted_join(
                cell_assignments, self.scratch.store(layouts), "cell", "left"
            )
            .fillna({"outer_tiles": 1, "inner_tiles": 0})
            .filter("outer_tiles > 0")
            .selectExpr(
                "*",
                f"if({is_inner}, outer_tiles + pmod(hash(node), inner_tiles), pmod(hash(node), outer_tiles)) AS tile",
                f"explode(sequence(0L, outer_tiles - 1 + if({is_inner}, 0, inner_tiles))) AS partner",
            )
        )

    def _compared(self, tiled_nodes: DataFrame) -> DataFrame:
        index, min_cosine = self.index, self.min_cosine

        def compare_tile_pair(key: tuple[pa.Scalar, ...], tiles: pa.Table) -> pa.Table:
            return _compare_tiles(
                tiles, *(part.as_py() for part in key), index.value.axes, min_cosine
            )

        key_exprs = [
            "cell",
            "least(tile, partner) AS low",
            "greatest(tile, partner) AS high",
        ]
        keyed_nodes = tiled_nodes.selectExpr(
            *key_exprs, "tile", "node", "weight", "clique", "cells", "embedding"
        )
        return keyed_nodes.groupBy("cell", "low", "high").applyInArrow(
            compare_tile_pair, "node long, root long, n long"
        )


def _explode_cells(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("cell", F.explode("cells"))


def _compare_tiles(
    tiles: pa.Table,
    cell: int,
    low_tile: int,
    high_tile: int,
    axes: np.ndarray,
    min_cosine: float,
) -> pa.Table:
    """Return each linked node's local component root and the weighted link count attributed to this tile pair."""
    tiles = tiles.sort_by("tile")
    nodes, weights, tile_ids = (
        tiles[name].to_numpy() for name in ("node", "weight", "tile")
    )
    cliques = tiles["clique"].fill_null(-1).to_numpy()
    cells = tiles["cells"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    search = CosineSearch(
        to_padded_matrix(tiles["embedding"].combine_chunks()), axes, min_cosine
    )
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left, right, adjacency in search.links(
        np.flatnonzero(tile_ids == low_tile), np.flatnonzero(tile_ids == high_tile)
    ):
        adjacency &= (cliques[left, None] != cliques[right]) | (cliques[right] < 0)
        for prev_cell in np.intersect1d(cells[left][cells[left] < cell], cells[right]):
            adjacency[
                np.ix_(
                    (cells[left] == prev_cell).any(axis=1),
                    (cells[right] == prev_cell).any(axis=1),
                )
            ] = False
        link_counts[left] += adjacency @ weights[right]
        link_counts[right] += weights[left] @ adjacency
        union_components(roots, left, right, adjacency)
    return pa.table({"node": nodes, "root": nodes[roots], "n": link_counts}).filter(
        link_counts > 0
    )
