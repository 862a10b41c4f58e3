"""Hard negative mining: build training triplets of an anchor, a same-label positive and a high-scoring negative.

A negative that scores about as high as the positive is probably mislabelled, while one far below gives no
training signal. Negatives are therefore selected from a window defined as percentages of the positive's score.
Two searches over all rows find the positives and then the negatives, both using spanning trees of the anchors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtriage.llm.anchor_trees import AnchorTree
from jobtriage.llm.arrays import lengths_to_offsets, concat_ranges
from jobtriage.llm.block_search import (
    HIGHEST,
    LOWEST,
    VectorBlock,
    BlockConfig,
    TopKAccumulator,
    with_row_id,
    search_blocks,
)
from jobtriage.llm.integer_vectors import EMBEDDING_IS_FINITE, prepare_exact_matmul
from jobtriage.sources.storage import Scratch, store

_ANCHORS_PER_TREE = 512
# A small first batch fills the top-k results and narrows the score windows. Later batches are larger.
_FIRST_CANDIDATES, _CANDIDATES_AT_ONCE = 256, 2048


@dataclass(frozen=True)
class MiningConfig:
    """Number of triplets per anchor and score thresholds for hard negatives."""

    positives: int = 5
    negatives: int = 3
    # Inclusive bounds on a negative's score, as percentages of its positive's score.
    min_percent: int = 50
    max_percent: int = 95
    # Each component x is quantized to floor(scale * x).
    scale: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.min_percent <= self.max_percent <= 100
        ):
            raise ValueError(
                "the counts must be positive, and the percentages must ascend from 0 to 100"
            )


def mine_hard_negatives(
    anchors_df: DataFrame,
    vectors_df: DataFrame,
    config: MiningConfig = MiningConfig(),
    block_config: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Return triplets as `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`.

    Both inputs need `vec_id`, `embedding` and `label`; other columns are ignored. Candidates are scored by
    integer inner product with the anchor and ordered by descending score, then ascending id. An anchor's
    positives are the top rows with its label. Each positive's negatives are the top rows with other labels
    in its score window, ranked from 1. The search is exact and excludes rows with the anchor's own id.

    Rows with a null id, label or vector, or with a null or non-finite component, are skipped. Shorter
    vectors are zero-padded. Rows are not deduplicated. A positive with no negatives produces no triplets,
    and an empty input produces an empty result.
    """
    candidates_df = _select_valid_vectors(vectors_df)
    with Scratch(vectors_df.sparkSession) as scratch:
        # Anchors with the same label are closest together, so sorting by label keeps the tree edges short.
        indexed_anchors_df = with_row_id(
            _select_valid_vectors(anchors_df), ["label", "vec_id"], "anchor", scratch
        )

        def search(queries_df: DataFrame, k: int, same_label: bool) -> DataFrame:
            search_factory = partial(WindowSearch, k=k, same_label=same_label)
            return search_blocks(
                queries_df,
                candidates_df,
                search_factory,
                k,
                config.scale,
                block_config,
                scratch,
            )

        unbounded_window = F.expr(
            f"array(struct(anchor AS contest, {LOWEST + 1}L AS low, {HIGHEST}L AS high))"
        )
        positives_df = search(
            indexed_anchors_df.withColumn("windows", unbounded_window),
            config.positives,
            same_label=True,
        )
        pairs_df = scratch.store(_with_score_windows(positives_df, config))

        windows_df = pairs_df.groupBy("anchor").agg(
            F.collect_list(F.struct("contest", "low", "high")).alias("windows")
        )
        negatives_df = search(
            indexed_anchors_df.join(windows_df, "anchor").orderBy("anchor"),
            config.negatives,
            same_label=False,
        )
        pairs_with_ids_df = pairs_df.join(
            indexed_anchors_df.selectExpr("anchor", "vec_id AS anchor_id"), "anchor"
        )
        triplets_df = negatives_df.join(pairs_with_ids_df, "contest").selectExpr(
            "anchor_id",
            "positive_id",
            "rank",
            "vec_id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )
        return store(triplets_df, "hard-negatives")


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {EMBEDDING_IS_FINITE}"
    )
    return valid_df.selectExpr("bigint(vec_id) AS vec_id", "label", "embedding")


def _with_score_windows(positives_df: DataFrame, config: MiningConfig) -> DataFrame:
    """Assign each anchor-positive pair a `contest` id and a [`low`, `high`] score window, dropping empty windows."""
    one_percent = "CAST(score AS decimal(20, 0)) * 0.01"
    return positives_df.selectExpr(
        "contest AS anchor",
        "vec_id AS positive_id",
        "score AS positive_score",
        f"bigint(ceil({one_percent} * {config.min_percent})) AS low",
        f"bigint(floor({one_percent} * {config.max_percent})) AS high",
        "monotonically_increasing_id() AS contest",
    ).filter("low <= high")


class WindowSearch:
    """Running top-k search within each score window of an anchor block, over same-label or different-label rows.

    A window's lower bound rises as its top-k results improve. `n_scored` counts the pairs not pruned by bounds.
    """

    def __init__(self, anchors: VectorBlock, k: int, same_label: bool) -> None:
        self._anchors = anchors
        self._same_label = same_label
        self._labels = anchors.columns["label"].dictionary_encode()
        windows = anchors.columns["windows"]
        self._first_windows = lengths_to_offsets(windows.value_lengths().to_numpy())
        fields = (
            windows.flatten().field(name).to_numpy()
            for name in ("contest", "low", "high")
        )
        self.contests, self._lows, self._highs = fields
        self.leaders = TopKAccumulator(len(self.contests), k)
        self.n_scored = 0
        offsets = range(0, len(anchors.vectors), _ANCHORS_PER_TREE)
        self._trees = {
            offset: AnchorTree(anchors.vectors[offset : offset + _ANCHORS_PER_TREE])
            for offset in offsets
        }

    def scan(self, block: VectorBlock) -> None:
        anchors, vectors = prepare_exact_matmul(self._anchors.vectors, block.vectors)
        row_labels = (
            pc.index_in(block.columns["label"], self._labels.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        for offset, tree in self._trees.items():
            tree_slice = slice(offset, offset + _ANCHORS_PER_TREE)
            anchor_labels = self._labels.indices.to_numpy()[tree_slice]
            candidate_indices = np.flatnonzero(
                np.isin(row_labels, anchor_labels) | (not self._same_label)
            )
            split_points = range(
                _FIRST_CANDIDATES, len(candidate_indices), _CANDIDATES_AT_ONCE
            )
            for batch in filter(len, np.split(candidate_indices, split_points)):
                eligible = (
                    anchor_labels[:, None] == row_labels[batch]
                ) == self._same_label
                lows, highs = self._hulls()
                matches = tree.in_windows(
                    anchors[tree_slice],
                    vectors[batch],
                    lows[tree_slice],
                    highs[tree_slice],
                    eligible,
                )
                self._enter(
                    offset + matches.anchors,
                    block.numbers("vec_id")[batch[matches.candidates]],
                    matches.scores,
                )
                self.n_scored += matches.n_scored

    def _hulls(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each anchor, the minimum and maximum score that any of its windows can still accept."""
        lows = np.maximum(self._lows, self.leaders.scores[:, -1])
        offsets = self._first_windows[:-1]
        return np.minimum.reduceat(lows, offsets), np.maximum.reduceat(
            self._highs, offsets
        )

    def _enter(
        self, anchor_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        counts = np.diff(self._first_windows)[anchor_indices] * (
            ids != self._anchors.numbers("vec_id")[anchor_indices]
        )
        windows = concat_ranges(self._first_windows[anchor_indices], counts)
        ids = ids.repeat(counts)
        scores = scores.repeat(counts)
        in_window = (self._lows[windows] <= scores) & (scores <= self._highs[windows])
        self.leaders.offer(windows[in_window], ids[in_window], scores[in_window])
