"""Spark jobs for boosting, where a single pass over the data serves requests from many models.

Rows are hash-partitioned into shards (``stripes``) and models are assigned to groups (``teams``).
Each partition holds one shard for one group: blocks of binned rows, plus each row's current margin
for every model in the group. A pass sends only node paths to the executors and returns only
histograms, whose size is independent of the row count. Trees are evaluated in batches by a job
that merges margin counts on the executors.

Training needs one pass per level of every tree. The blocks are therefore stored as an RDD, whose
jobs skip query planning and start several times faster.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache, partial, reduce
from operator import add
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Row
from pyspark.sql import functions as F

from riskloom.operators.boosting.blocks import (
    BLOCK_ROWS,
    MAX_ROWS,
    Block,
    LeafPaths,
    TreeUpdates,
    RequestBatch,
    PassRequest,
    NodeHistograms,
    Tile,
)
from riskloom.operators.boosting.bundles import BundledCodes, find_sparse_bundles
from riskloom.operators.boosting.dataset import FeatureBins, TrainingSet
from riskloom.operators.boosting.tally import EvalMetrics, MarginCounts
from riskloom.session import ship_package, task_slots
from riskloom.sources.folders import RollingCheckpoint

# Per-partition limits on size and number of models.
PARTITION_BYTES = 128 * 2**20
TEAM_MODELS = 256
# Number of (row, feature, model) cells needed to justify the startup cost of another task.
CELLS_PER_TASK = 600_000
# Shards are not split below this many rows just to fill task slots.
STRIPE_ROWS = 8192
# At this many rows per shard, computing histograms costs far more than transferring them.
LARGE_DATASET_ROWS = 100_000
# Maximum number of shards whose histograms are merged by a single task.
FAN_IN = 32
# Within these shard and size limits, histograms are collected directly to avoid a shuffle. Beyond
# them, executors merge first, so the data collected does not grow with row count or task slots.
FETCH_STRIPES = 4
FETCH_BYTES = 192 * 2**20
# Pad tiles because TCP delays partial segments by about 40 ms, which would double the time per pass.
MIN_TILE_BYTES = 66_000

_BLOCK_SCHEMA = "target INT, codes BINARY, labels BINARY, folds BINARY, keys BINARY"
Content = TypeVar("Content")


class PartitionLayout(NamedTuple):
    """Partitioning scheme with ``stripes * teams`` partitions (row shards by model groups)."""

    models: int
    stripes: int
    teams: int

    @classmethod
    def choose(
        cls, num_models: int, rows: int, features: int, slots: int
    ) -> PartitionLayout:
        """Choose a layout within the partition limits, using as many task slots as the workload justifies.

        Each extra shard adds histograms to shuffle, and each extra model group adds a copy of the rows.
        """
        # Each model has a fixed overhead equivalent to a few hundred rows.
        cells = num_models * features * (rows + STRIPE_ROWS // 16)
        slots = min(slots, math.ceil(cells / CELLS_PER_TASK))
        spare_slots = slots // max(2, rows // LARGE_DATASET_ROWS)
        num_groups = min(
            num_models, max(math.ceil(num_models / TEAM_MODELS), spare_slots)
        )
        row_bytes = features + 8 + 4 * math.ceil(num_models / num_groups)
        num_shards = max(2, math.ceil(rows * row_bytes / PARTITION_BYTES))
        full_wave_tasks = slots * math.ceil(num_shards * num_groups / slots)
        return cls(
            num_models,
            max(num_shards, min(full_wave_tasks // num_groups, rows // STRIPE_ROWS)),
            num_groups,
        )


class PassExecutor:
    """Runs passes over the partitioned rows, tracking margins for a changing set of about ``num_models`` models."""

    def __init__(self, data: TrainingSet, num_models: int) -> None:
        if data.size > MAX_ROWS:
            raise ValueError(
                f"gradient sums over more than {MAX_ROWS} rows could overflow"
            )
        spark = data.rows.sparkSession
        ship_package(spark)
        self.widths = data.bins.widths
        self.rows = data.size
        self.layout = layout = PartitionLayout.choose(
            num_models, data.size, len(self.widths), task_slots(spark)
        )
        shard_id = F.expr(f"int(pmod(key, {layout.stripes}))")
        blocks_df = data.rows.repartitionById(layout.stripes, shard_id)
        blocks_df = blocks_df.mapInArrow(
            partial(_encode_blocks, data.bins, layout), _BLOCK_SCHEMA
        )
        if layout.teams > 1:
            blocks_df = blocks_df.repartitionById(
                layout.stripes * layout.teams, "target"
            )
        self._admitted = 0
        self._state = RollingCheckpoint()
        self._state.advance(blocks_df.rdd.map(_init_tile))
        self._stored = self._state.rdd

    def admit(self, active_ids: Iterable[int]) -> int:
        """Allocate a model ID that maps to the group with the fewest active models."""
        num_groups = self.layout.teams
        group_sizes = np.bincount(
            np.fromiter(active_ids, int) % num_groups, minlength=num_groups
        )
        self._admitted += 1
        return (self._admitted - 1) * num_groups + int(group_sizes.argmin())

    def run(
        self, requests: Mapping[int, PassRequest]
    ) -> list[tuple[list[int], NodeHistograms]]:
        """Run one pass and return the model IDs and aggregated histograms of each group with requests."""
        by_group, (_, num_partials, num_groups) = self._by_team(requests), self.layout
        batches = {
            group: RequestBatch.of(group_requests)
            for group, group_requests in by_group.items()
        }
        hist_rdd = self._state.rdd.mapPartitionsWithIndex(
            partial(_measure, batches, self.widths, num_groups)
        )

        def exceeds_collect_limit() -> bool:
            result_bytes = sum(
                batch.answer_bytes(sum(self.widths)) for batch in batches.values()
            )
            return (
                num_partials > FETCH_STRIPES
                or num_partials * result_bytes > FETCH_BYTES
            )

        while num_partials > 1 and exceeds_collect_limit():
            num_partials = math.ceil(num_partials / FAN_IN)
            hist_rdd = hist_rdd.map(
                partial(_rekey_by_partition, num_partials * num_groups)
            ).reduceByKey(add, num_partials * num_groups, int)
        partials = defaultdict(list)
        for partition_id, histograms in hist_rdd.collect():
            partials[partition_id % num_groups].append(histograms)
        return [
            (list(group_requests), reduce(add, partials[group]))
            for group, group_requests in by_group.items()
        ]

    def score(
        self, requests: Mapping[int, PassRequest]
    ) -> dict[int, list[EvalMetrics]]:
        """Return each model's metrics over all rows, in the order of its request's ``tallies``."""
        _, num_shards, num_groups = self.layout
        num_evals = sum(len(request.tallies) for request in requests.values())
        num_tasks = min(
            num_evals,
            num_shards * num_groups,
            1 + math.ceil(num_evals * self.rows / CELLS_PER_TASK),
        )
        count_fn = partial(_count_margins, self._by_team(requests), num_groups)
        counts_rdd = self._stored.mapPartitionsWithIndex(count_fn).reduceByKey(
            add, num_tasks
        )
        metrics = counts_rdd.mapValues(MarginCounts.scores).collectAsMap()
        return {
            model_id: [
                metrics[model_id, eval_idx] for eval_idx in range(len(request.tallies))
            ]
            for model_id, request in requests.items()
        }

    @contextmanager
    def storing_margins(
        self, new_trees: Mapping[int, Sequence[LeafPaths]]
    ) -> Iterator[None]:
        """Apply new trees to the checkpointed margins, dropping models absent from ``new_trees``.

        A pass run inside the context reads the updated margins and materialises the checkpoint.
        Evaluation reads the previous margins until the context exits, so it can run concurrently.
        """
        updates = {
            group: TreeUpdates.of(trees)
            for group, trees in self._by_team(new_trees).items()
        }
        update_fn = partial(_apply_tree_updates, updates, self.layout.teams)
        with self._state.advancing(self._state.rdd.mapPartitionsWithIndex(update_fn)):
            yield
        self._stored = self._state.rdd

    def close(self) -> None:
        self._state.close()

    def _by_team(
        self, by_model: Mapping[int, Content]
    ) -> dict[int, dict[int, Content]]:
        by_group = defaultdict(dict)
        for model_id, value in by_model.items():
            by_group[model_id % self.layout.teams][model_id] = value
        return by_group


def _rebatch_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while len(buffer) > BLOCK_ROWS:
            yield buffer[:BLOCK_ROWS]
            buffer = buffer[BLOCK_ROWS:]
    if buffer:
        yield buffer


def _encode_blocks(
    bins: FeatureBins, layout: PartitionLayout, stripe: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_partition = TaskContext.get().partitionId() * layout.teams
    for table in _rebatch_into_blocks(stripe):
        codes = np.hstack(
            [bins.encode(chunk) for chunk in table["vector"].chunks if len(chunk)]
        )
        block = Block.of(codes, table["label"], table["fold"], table["key"])
        columns = {name: [array.tobytes()] for name, array in block._asdict().items()}
        for partition_id in range(first_partition, first_partition + layout.teams):
            yield pa.record_batch(
                {"target": pa.array([partition_id], pa.int32())} | columns
            )


def _init_tile(packed: Row) -> Tile:
    block = Block.from_bytes(*packed[1:])
    if bundles := find_sparse_bundles(block.codes):
        block = block._replace(codes=BundledCodes(block.codes, bundles))
    return Tile(
        block, {}, bundles, bytes(max(0, MIN_TILE_BYTES - len(pickle.dumps(block))))
    )


@cache
def _freeze_gc() -> None:
    """Freeze existing objects so the worker's GC run after each task does not rescan loaded modules."""
    gc.collect()
    gc.freeze()


def _measure(
    orders: dict[int, RequestBatch],
    widths: Sequence[int],
    teams: int,
    number: int,
    tiles: Iterable[Tile],
) -> Iterator[tuple[int, NodeHistograms]]:
    _freeze_gc()
    batch, total = orders.get(number % teams), None
    # Drain the iterator even for idle groups: Spark does not reuse a worker that leaves input unread.
    for tile in tiles:
        if batch is not None:
            histograms = tile.measure(batch, widths)
            total = histograms if total is None else total + histograms
    if total is not None:
        yield number, total.accumulated(widths)


def _count_margins(
    requests: dict[int, dict[int, PassRequest]],
    teams: int,
    number: int,
    tiles: Iterable[Tile],
) -> Iterator[tuple[tuple[int, int], MarginCounts]]:
    _freeze_gc()
    tiles = list(tiles)
    for model_id, request in requests.get(number % teams, {}).items():
        for eval_idx, keys in enumerate(
            zip(*(tile.tally_keys(model_id, request) for tile in tiles))
        ):
            yield (model_id, eval_idx), MarginCounts.of(np.concatenate(keys))


def _rekey_by_partition(
    partitions: int, addressed: tuple[int, NodeHistograms]
) -> tuple[int, NodeHistograms]:
    return addressed[0] % partitions, addressed[1]


def _apply_tree_updates(
    changes: dict[int, TreeUpdates], teams: int, number: int, tiles: Iterable[Tile]
) -> Iterator[Tile]:
    updates = changes.get(number % teams)
    for tile in tiles:
        margins = (
            {}
            if updates is None
            else dict(zip(updates.models.tolist(), tile.margins_after(updates)))
        )
        yield tile._replace(margins=margins)
