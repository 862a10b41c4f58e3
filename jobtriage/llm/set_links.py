"""Exact Jaccard verification of candidate neighbourhoods without materializing all pairs.

A neighbourhood consists of a pivot and its members, any two of which may be similar.

1. Compare each member with its pivot. This connects most members of a duplicate group.
2. If the members still span multiple components, compare those outside the largest component with all
   others. Comparisons run in bounded-size tiles (pairs of blocks) that emit only new links.

The resulting connected components are the same as with all-pairs verification of every neighbourhood.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtriage.functions.sql import columns
from jobtriage.llm.arrays import lengths_to_parent_indices
from jobtriage.llm.cluster import ship_package_to_executors
from jobtriage.llm.components import connected_components, with_component
from jobtriage.operators.joins import compute_salt_counts, join_in_shards
from jobtriage.sources.storage import Scratch

# The maximum is an approximate cap on members per block, even for small sets. Inner blocks are sized to
# match the outer blocks they are paired with, subject to the minimum, which balances tiles at little cost.
_MIN_BLOCK_MEMBERS, _MAX_BLOCK_MEMBERS = 256, 1024
# Number of shingles weighted as one ordinary row when salting a pivot's members across tasks.
_SHINGLES_PER_ROW = 25

# Members outside a neighbourhood's largest component go in the first (outer) blocks, the rest in inner blocks.
_BLOCK = "if(outside, pmod(hash(node), outer_blocks), outer_blocks + pmod(hash(node), inner_blocks))"
_OUTER_BLOCKS = "sequence(0L, outer_blocks - 1)"
_ALL_BLOCKS = "sequence(0L, outer_blocks + inner_blocks - 1)"
_FIRST_INNER_BLOCK = "array(outer_blocks)"


@dataclass(frozen=True)
class JaccardLinker:
    """Links nodes whose sets satisfy 100 * intersection size >= `min_percent` * union size.

    `members` has columns `pivot`, `node` and `n_shingles`; `sets` has columns `node` and `shingles`.
    """

    members: DataFrame
    sets: DataFrame
    min_percent: int
    block_shingles: int
    scratch: Scratch

    def components(self) -> DataFrame:
        """Return the `connected_components` of all links within neighbourhoods."""
        roots = connected_components(self._pivot_links(), self.scratch)
        unresolved = self._unsettled(roots)
        large_groups = unresolved.filter("outer_blocks > 1")
        if not large_groups.isEmpty():
            # Comparing against one block of the largest component links most remaining members at linear cost.
            sample_links = self._tile_links(
                large_groups.filter("block <= outer_blocks"), _FIRST_INNER_BLOCK
            )
            roots = self._extended(roots, sample_links)
            unresolved = self._unsettled(roots)
        return self._extended(roots, self._tile_links(unresolved, _ALL_BLOCKS))

    def _pivot_links(self) -> DataFrame:
        # Union size is the sum of both sizes minus the intersection. Rearranged to compute the intersection once.
        is_similar = (
            f"{100 + self.min_percent} * shared >= {self.min_percent} * both_sizes"
        )
        salt_counts = compute_salt_counts(
            self.members, ["pivot"], weight=f"1 + n_shingles / {_SHINGLES_PER_ROW}"
        )
        members = self.members.join(self.sets, "node")
        pivots = self.sets.toDF("pivot", "others")
        return (
            join_in_shards(
                members, pivots, ["pivot"], "inner", "xxhash64(node)", salt_counts
            )
            .withColumn(
                "shared", F.expr("bigint(size(array_intersect(shingles, others)))")
            )
            .withColumn("both_sizes", F.expr("n_shingles + size(others)"))
            .filter(is_similar)
            .select("node", "pivot")
        )

    def _unsettled(self, roots: DataFrame) -> DataFrame:
        """Return the members of neighbourhoods that span multiple components, with block assignments."""
        labelled_members = self.scratch.store(with_component(self.members, roots))
        size_col = F.expr(
            f"sum(greatest(n_shingles, {self.block_shingles // _MAX_BLOCK_MEMBERS})) AS size"
        )
        component_sizes = labelled_members.groupBy("pivot", "component").agg(
            size_col, F.count("*").alias("n")
        )
        outer_blocks = f"ceil((sum(size) - max(size)) / {self.block_shingles})"
        n_inner = "max((size, component, n)).n"
        inner_block_rows = f"greatest(try_divide(sum(n) - {n_inner}, {outer_blocks}), {_MIN_BLOCK_MEMBERS})"
        layout_exprs = {
            "largest": "max((size, component, n)).component",
            "outer_blocks": outer_blocks,
            "inner_blocks": f"ceil(greatest(max(size) / {self.block_shingles}, {n_inner} / {inner_block_rows}))",
        }
        layouts = component_sizes.groupBy("pivot").agg(*columns(layout_exprs))
        return (
            labelled_members.join(
                self.scratch.store(layouts.filter("outer_blocks > 0")), "pivot"
            )
            .withColumn("outside", F.expr("component != largest"))
            .withColumn("block", F.expr(_BLOCK))
        )

    def _tile_links(self, unresolved: DataFrame, outer_partners_expr: str) -> DataFrame:
        """Find links within each pair of blocks. Pairs of inner blocks are already connected and are skipped."""
        ship_package_to_executors(unresolved.sparkSession)
        min_percent = self.min_percent

        def find_links(tile: pa.Table) -> pa.Table:
            return _link_tile(tile, min_percent)

        return (
            unresolved.join(self.sets, "node")
            .withColumn(
                "partner",
                F.expr(f"explode(if(outside, {outer_partners_expr}, {_OUTER_BLOCKS}))"),
            )
            .filter("block != partner")
            .withColumns(
                {
                    "low": F.least("block", "partner"),
                    "high": F.greatest("block", "partner"),
                }
            )
            .select("pivot", "low", "high", "component", "outside", "shingles")
            .groupBy("pivot", "low", "high")
            .applyInArrow(find_links, "node long, root long")
        )

    def _extended(self, roots: DataFrame, links: DataFrame) -> DataFrame:
        links = self.scratch.store(links)
        return (
            roots
            if links.isEmpty()
            else connected_components(roots.union(links), self.scratch)
        )


def _link_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    """Return a spanning forest of links between the tile's components that have similar members."""
    sets = tile["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    _, shingle_ids, shingle_counts = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    row_indices = lengths_to_parent_indices(sizes)
    is_shared = shingle_counts[shingle_ids] > 1
    # Prune members with too few shared shingles to reach the threshold, such as most that share only a passage.
    is_candidate = (
        100 * np.bincount(row_indices[is_shared], minlength=len(sizes))
        >= min_percent * sizes
    )
    keep_mask = is_shared & is_candidate[row_indices]
    shingle_ids = shingle_ids[keep_mask]
    row_indices = row_indices[keep_mask]
    offsets = np.searchsorted(row_indices, np.arange(len(sizes) + 1))

    components = tile["component"].to_numpy().copy()
    links = []
    for member in np.flatnonzero(is_candidate & tile["outside"].to_numpy()):
        has_shingle = np.zeros(len(shingle_counts), bool)
        has_shingle[shingle_ids[offsets[member] : offsets[member + 1]]] = True
        intersection_sizes = np.bincount(
            row_indices[has_shingle[shingle_ids]], minlength=len(sizes)
        )
        is_similar = 100 * intersection_sizes >= min_percent * (
            sizes + sizes[member] - intersection_sizes
        )
        for other_component in np.setdiff1d(components[is_similar], components[member]):
            links.append((other_component, components[member]))
            components[components == other_component] = components[member]
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["node", "root"])
