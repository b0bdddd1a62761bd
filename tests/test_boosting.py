"""Test that distributed boosting matches a reference implementation under any partitioning."""

import pickle
from dataclasses import replace
from threading import Event

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from riskloom.operators.boosting import blocks, growth, passes, training
from riskloom.operators.boosting.bundles import find_sparse_bundles
from riskloom.operators.boosting.dataset import (
    FeatureColumns,
    TrainingSet,
    compute_bin_edges,
)
from riskloom.operators.boosting.model import load_models, predict, save_models
from riskloom.operators.boosting.params import EarlyStopping, TreeParams
from riskloom.operators.boosting.training import Candidate, fit_all
from riskloom.operators.boosting.trees import MARGIN_UNITS, margin_to_probability
from riskloom.operators.boosting.validation import build_kfold_set, grid_cv, kfold_score
from riskloom.sources.tables import create_local_df
from tests.support import brute_force_auc, collect_rows

FEATURES = FeatureColumns(("a", "b", "c", "constant"))
SMALL_TREE_PARAMS = TreeParams(
    learning_rate=0.3, tree_limit=6, num_leaves=6, max_depth=3
)


@pytest.fixture(scope="module")
def arrays():
    """Return features with NaNs and infinities, labels that depend on them, and IDs for three folds."""
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(size=(1500, 3)), np.ones(1500)])
    missing = rng.random(1500) < 0.15
    risk = 1.5 * x[:, 0] + 2 * x[:, 1] * (x[:, 2] > 0) + 2 * missing
    y = (risk + rng.logistic(size=1500) > 1).astype(int)
    x[missing, 1], x[:5, 0], x[5:10, 2] = np.nan, np.inf, -np.inf
    return x, y, np.arange(1500) % 3


@pytest.fixture(scope="module")
def table(spark, arrays):
    x, y, folds = (array.tolist() for array in arrays)
    rows = [(n, *x[n], y[n], folds[n]) for n in range(len(y))]
    schema = (
        "id BIGINT, a DOUBLE, b DOUBLE, c DOUBLE, constant DOUBLE, label INT, fold INT"
    )
    return create_local_df(spark, rows, schema).coalesce(2)


@pytest.fixture(scope="module")
def data(table):
    return TrainingSet.prepare(table, FEATURES, F.col("fold"), max_bins=12)


def predict_scores(table, models) -> np.ndarray:
    return predict(table, models).toPandas().sort_values("id").pred.to_numpy()


def reference_boosting(x, y, edges, params: TreeParams) -> np.ndarray:
    """Run leaf-wise boosting with an exhaustive split search on raw rows and return the probabilities."""

    def l1_thresholded_gradient(mask):
        return np.sign(g[mask].sum()) * max(abs(g[mask].sum()) - params.reg_alpha, 0)

    def leaf_gain(mask):
        return l1_thresholded_gradient(mask) ** 2 / (h[mask].sum() + params.reg_lambda)

    def candidate_splits(leaf_index, mask, depth):
        min_hessian = h[mask].mean() * params.min_child_samples
        for values, thresholds in zip(x.T, edges) if depth != params.max_depth else ():
            for threshold in thresholds:
                for right in (
                    mask & (values > threshold),
                    mask & ~(values <= threshold),
                ):
                    left = mask & ~right
                    if min(h[left].sum(), h[right].sum()) >= min_hessian:
                        yield leaf_gain(left) + leaf_gain(right) - leaf_gain(
                            mask
                        ), leaf_index, left, right

    margins = np.full(len(y), np.log(y.mean() / (1 - y.mean())))
    for _ in range(params.tree_limit):
        p = 1 / (1 + np.exp(-margins))
        g, h = p - y, p * (1 - p)
        leaves = [(np.ones(len(y), bool), 0)]
        while len(leaves) < params.num_leaves:
            splits = [
                split
                for n, leaf in enumerate(leaves)
                for split in candidate_splits(n, *leaf)
            ]
            _, leaf_index, left, right = max(splits, key=lambda split: split[0])
            depth = leaves.pop(leaf_index)[1] + 1
            leaves += [(left, depth), (right, depth)]
        for mask, _ in leaves:
            leaf_value = -l1_thresholded_gradient(mask) / (
                h[mask].sum() + params.reg_lambda
            )
            margins[mask] += params.learning_rate * leaf_value
    return 1 / (1 + np.exp(-margins))


def test_default_training_matches_reference_boosting(table, arrays):
    data = TrainingSet.prepare(table, FEATURES)
    baseline = replace(SMALL_TREE_PARAMS, tree_limit=3)
    regularized = replace(baseline, reg_alpha=3.0, reg_lambda=9.0)
    param_sets = [
        baseline,
        regularized,
        replace(baseline, max_depth=None),
        TreeParams(tree_limit=2),
    ]
    for fit in fit_all(data, [Candidate(params) for params in param_sets]):
        expected = reference_boosting(*arrays[:2], data.bins.edges, fit.params)
        np.testing.assert_allclose(
            predict_scores(table, fit.models), expected, atol=2e-4
        )


def test_overlapping_trees_reach_similar_auc_to_sequential_trees(data):
    params = replace(SMALL_TREE_PARAMS, learning_rate=0.2, tree_limit=25)
    candidates = [
        Candidate(replace(params, overlap=overlap), (0, 1, 2)) for overlap in (1, 12)
    ]
    sequential, overlapping = fit_all(data, candidates, EarlyStopping("auc", 50))
    assert overlapping.best.auc > max(0.83, sequential.best.auc - 0.01)


def test_validation_metrics_are_exact_and_trigger_early_stopping(table, data, arrays):
    _, y, folds = arrays
    params = replace(
        SMALL_TREE_PARAMS,
        learning_rate=0.9,
        tree_limit=200,
        subsample=0.8,
        colsample_bytree=0.75,
    )
    (fit,) = fit_all(
        data,
        [Candidate(params, (1,))],
        EarlyStopping("log_loss", 4),
        track_training=True,
    )
    losses = [metrics.log_loss for metrics in fit.valid]
    assert (
        fit.best_round
        == 1 + np.argmin(losses)
        == len(losses) - 4
        == len(fit.models[0].trees)
    )

    pred = predict_scores(table, fit.models)
    for curve, mask in ((fit.valid, folds == 1), (fit.train, folds != 1)):
        p, y_true = pred[mask], y[mask]
        loss = -np.log(np.where(y_true, p, 1 - p)).mean()
        expected = len(p), ((p > 0.5) == y_true).sum(), loss, brute_force_auc(p, y_true)
        assert tuple(curve[fit.best_round - 1]) == pytest.approx(expected, rel=1e-12)


def test_models_are_independent_of_partitioning_and_cache_eviction(
    table, data, monkeypatch
):
    candidates = [
        Candidate(
            replace(SMALL_TREE_PARAMS, subsample=0.7, colsample_bytree=0.5), (0, 1, 2)
        )
    ]
    expected = fit_all(data, candidates, EarlyStopping("auc", 50))
    cluster_overrides = {
        "PARTITION_BYTES": 6000,
        "TEAM_MODELS": 2,
        "FAN_IN": 2,
        "FETCH_BYTES": -1,
    }
    for name, value in cluster_overrides.items():
        monkeypatch.setattr(passes, name, value)
    monkeypatch.setattr(training, "PASSES_PER_STORE", (2, 2))
    original_run = passes.PassExecutor.run

    def run_after_unpersist(self, requests):
        self._state.rdd.unpersist(blocking=True)
        return original_run(self, requests)

    monkeypatch.setattr(passes.PassExecutor, "run", run_after_unpersist)
    repartitioned = TrainingSet.prepare(
        table.repartition(7), FEATURES, F.col("fold"), max_bins=12
    )
    assert fit_all(repartitioned, candidates, EarlyStopping("auc", 50)) == expected


def test_concurrent_groups_fit_same_models_when_one_finishes_early(data, monkeypatch):
    tree_limits = 1, 6, 2, 1, 1, 3, 2
    candidates = [
        Candidate(replace(SMALL_TREE_PARAMS, tree_limit=limit), (0, 1))
        for limit in tree_limits
    ]
    expected = fit_all(data, candidates, EarlyStopping("auc", 50))
    monkeypatch.setattr(training, "SHIFT_MODELS", 1)
    monkeypatch.setattr(training, "PASSES_PER_STORE", (3, 3))
    assert fit_all(data, candidates, EarlyStopping("auc", 50), at_once=2) == expected


@pytest.mark.parametrize(
    ("models", "rows"), [(1, 100), (4, 10**11), (864, 30_000), (864, 10**9)]
)
def test_no_partition_holds_all_rows_or_exceeds_size_limit(models, rows):
    _, row_shards, model_groups = passes.PartitionLayout.choose(
        models, rows, features=200, slots=4000
    )
    assert row_shards >= 2 and model_groups <= models
    assert (
        rows / row_shards * (200 + 4 * models / model_groups) <= passes.PARTITION_BYTES
    )


@pytest.mark.parametrize("rows", [1, 300, 20_000])
def test_only_small_tiles_are_padded_to_fill_a_tcp_segment(rows):
    codes = np.random.default_rng(0).integers(32, size=(3, rows), dtype=np.uint8)
    block = blocks.Block.of(codes, *[pa.array([1] * rows)] * 3)
    fields = [array.tobytes() for array in block]
    (tile,) = passes._apply_tree_updates({}, 1, 0, [passes._init_tile((0, *fields))])
    assert 0 < len(pickle.dumps(tile)) - max(2**16, sum(map(len, fields))) < 2000


def test_trees_respect_leaf_limit_and_column_sampling(data):
    params = replace(
        SMALL_TREE_PARAMS, num_leaves=5, max_depth=None, colsample_bytree=0.5
    )
    (model,) = fit_all(data, [Candidate(params)])[0].models
    assert max(len(tree.values) for tree in model.trees) == 5
    assert all(len({rule[0] for _, rule in tree.splits}) <= 2 for tree in model.trees)
    assert model.split_counts()["constant"] == 0


def compute_root_sums(
    labels: list[int], margin: int, params: TreeParams = SMALL_TREE_PARAMS
) -> blocks.NodeHistograms:
    """Compute the root histograms of a single block whose rows all have the same margin."""
    keys = pa.array(np.random.default_rng(0).integers(2**62, size=len(labels)))
    codes = np.ones((1, len(labels)), np.uint8)
    block = blocks.Block.of(
        codes, labels=pa.array(labels), folds=pa.array(labels), keys=keys
    )
    batch = blocks.RequestBatch.of(
        {0: blocks.PassRequest(params, None, (), 0, paths=[()], tallies=())}
    )
    return blocks.Tile(block, {0: np.full(len(labels), margin)}).measure(
        batch, widths=[2]
    )


def test_full_block_of_extreme_gradients_is_summed_exactly():
    num_rows = blocks.BLOCK_ROWS
    margin = -40 * MARGIN_UNITS
    totals = compute_root_sums([1] * num_rows, margin).histograms[0, :, 1]
    assert totals.tolist() == [-num_rows * blocks.GRADIENT_SCALE, num_rows]
    subsampled = compute_root_sums(
        [1] * num_rows, margin, replace(SMALL_TREE_PARAMS, subsample=0.9)
    )
    assert (
        subsampled.histograms[0, 1, 1]
        == subsampled.rows[0]
        == pytest.approx(0.9 * num_rows, rel=0.01)
    )


def test_large_nodes_use_feature_pairs_and_all_histograms_are_exact(monkeypatch):
    rng = np.random.default_rng(1)
    bin_counts = (32, 3, 17, 2, 32)
    num_rows = 8001
    codes = np.array(
        [rng.integers(num_bins, size=num_rows) for num_bins in bin_counts], np.uint8
    )
    labels = rng.integers(2, size=num_rows)
    folds = rng.integers(4, size=num_rows)
    block = blocks.Block.of(codes, *map(pa.array, (labels, folds, np.arange(num_rows))))
    selective = blocks.encode_condition((0, 30, True)) + 1
    broad = blocks.encode_condition((2, 8, False))
    node_masks = {
        (): True,
        (selective,): np.isin(codes[0], (0, 31)),
        (broad,): codes[2] <= 8,
    }
    original_sums = blocks._FeaturePairs.sums
    paired_row_counts = []

    def spy_sums(self, rows, gradients):
        paired_row_counts.append(len(rows))
        return original_sums(self, rows, gradients)

    monkeypatch.setattr(blocks._FeaturePairs, "sums", spy_sums)
    batch = blocks.RequestBatch.of(
        {0: blocks.PassRequest(SMALL_TREE_PARAMS, 3, (), 0, list(node_masks), ())}
    )
    actual = blocks.Tile(block, {}).measure(batch, bin_counts)
    assert paired_row_counts == [actual.rows[0], actual.rows[2]]
    for histograms, mask in zip(actual.histograms, node_masks.values()):
        for histogram, derivative in zip(histograms, (0.5 - labels, 0.25)):
            weights = derivative * blocks.GRADIENT_SCALE * (mask & (folds != 3))
            assert (
                histogram
                == np.hstack(
                    [np.bincount(feature_codes, weights) for feature_codes in codes]
                )
            ).all()


@pytest.mark.parametrize("dense", [0, 3])
def test_default_bins_of_sparse_features_are_summed_without_scanning_rows(
    monkeypatch, dense
):
    rng, num_rows = np.random.default_rng(2), 8001
    recent_mask, earlier_mask = rng.random((2, num_rows)) < [[0.05], [0.2]]
    feature_specs = (
        [(recent_mask, 1)] * 7
        + [(earlier_mask, 0), (earlier_mask, 9)] * 3
        + [(False, 4)]
    )
    feature_specs += [(True, 0)] * dense
    codes = np.array(
        [
            np.where(mask, rng.integers(16, size=num_rows), default_bin)
            for mask, default_bin in feature_specs
        ]
    )
    codes, labels = rng.permutation(codes).astype(np.uint8), rng.integers(
        2, size=num_rows
    )
    block = blocks.Block.of(
        codes, *map(pa.array, (labels, np.arange(num_rows) % 4, np.arange(num_rows)))
    )
    initial_tile = passes._init_tile((0, *(array.tobytes() for array in block)))
    (tile,) = passes._apply_tree_updates({}, 1, 0, [initial_tile])
    original_singles = blocks._FeaturePairs._singles
    scanned_counts = []

    def spy_singles(self, pairs, rows, gradients):
        scanned_counts.append(len(pairs) * len(rows))
        return original_singles(self, pairs, rows, gradients)

    monkeypatch.setattr(blocks._FeaturePairs, "_singles", spy_singles)
    batch = blocks.RequestBatch.of(
        {0: blocks.PassRequest(SMALL_TREE_PARAMS, 3, (), 0, [()], ())}
    )
    actual = tile.measure(batch, [16] * len(codes))
    assert 0 < sum(scanned_counts) < (1 + (dense + 1) // 2) * actual.rows[0]
    for histogram, derivative in zip(actual.histograms[0], (0.5 - labels, 0.25)):
        weights = derivative * blocks.GRADIENT_SCALE * (block.folds != 3)
        assert (
            histogram
            == np.hstack(
                [np.bincount(feature_codes, weights, 16) for feature_codes in codes]
            )
        ).all()


@pytest.mark.parametrize("dense", [0, 1])
def test_sparse_tile_is_compact_and_matches_dense_tile(dense):
    rng = np.random.default_rng(4)
    num_rows = blocks.BLOCK_ROWS - dense
    codes = rng.integers(16, size=(20, num_rows), dtype=np.uint8)
    codes[dense:9] *= rng.random(num_rows) < 0.05
    codes[9:, rng.random(num_rows) < 0.8] = 5
    columns = (
        rng.integers(2, size=num_rows),
        np.arange(num_rows) % 4,
        np.arange(num_rows),
    )
    block = blocks.Block.of(rng.permutation(codes), *map(pa.array, columns))
    serialized = pickle.dumps(
        passes._init_tile((0, *(array.tobytes() for array in block)))
    )
    assert len(serialized) < 0.45 * len(pickle.dumps(block))

    left_conditions = [
        blocks.encode_condition((feature, 12, feature % 2)) for feature in range(20)
    ]
    trees = [
        blocks.LeafPaths.of([(left,), (left + 1,)], [-300, 700])
        for left in left_conditions
    ]
    paths = [
        (),
        *((left,) for left in left_conditions),
        *((left_conditions[0] + 1, left + 1) for left in left_conditions),
    ]
    batch = blocks.RequestBatch.of(
        {0: blocks.PassRequest(SMALL_TREE_PARAMS, 3, trees, 20, paths, ())}
    )
    tiles = pickle.loads(serialized), blocks.Tile(block, {})
    actual, expected = (tile.measure(batch, [16] * 20) for tile in tiles)
    assert actual.rows.min() < 1000 and (actual.rows == expected.rows).all()
    assert (actual.histograms == expected.histograms).all()


def test_small_node_aggregates_default_bin_rows_into_one_entry(monkeypatch):
    rng, num_rows = np.random.default_rng(5), 8001
    codes = rng.integers(32, size=(12, num_rows), dtype=np.uint8)
    codes[1:, rng.random(num_rows) < 0.95] = 7
    labels = rng.integers(2, size=num_rows)
    block = blocks.Block.of(
        codes, *map(pa.array, (labels, np.arange(num_rows) % 4, np.arange(num_rows)))
    )
    tile = passes._init_tile((0, *(array.tobytes() for array in block)))
    low = blocks.encode_condition((0, 9, False))
    high = blocks.encode_condition((0, 29, False)) + 1
    node_masks = {(low,): codes[0] <= 9, (low, high): False, (high,): codes[0] > 29}
    original_bin_entries = blocks.bin_entries
    entry_counts = []

    def spy_bin_entries(*args):
        for feature, indices, values in original_bin_entries(*args):
            entry_counts.append(len(indices))
            yield feature, indices, values

    monkeypatch.setattr(blocks, "bin_entries", spy_bin_entries)
    batch = blocks.RequestBatch.of(
        {0: blocks.PassRequest(SMALL_TREE_PARAMS, 3, (), 0, list(node_masks), ())}
    )
    actual = tile.measure(batch, [32] * 12)
    assert actual.rows.sum() < sum(entry_counts) < 2 * actual.rows.sum()
    for histograms, mask in zip(actual.histograms, node_masks.values()):
        for histogram, derivative in zip(histograms, (0.5 - labels, 0.25)):
            weights = derivative * blocks.GRADIENT_SCALE * (mask & (block.folds != 3))
            assert (
                histogram
                == np.hstack(
                    [np.bincount(feature_codes, weights, 32) for feature_codes in codes]
                )
            ).all()


def test_nodes_with_identical_rows_share_one_bin_scan(monkeypatch):
    rng = np.random.default_rng(3)
    bin_counts = [8] * 9
    num_rows = 5000
    codes = rng.integers(8, size=(9, num_rows), dtype=np.uint8)
    codes[2:] *= rng.random(num_rows) < 0.1
    columns = (
        rng.integers(2, size=num_rows),
        np.arange(num_rows) % 2,
        np.arange(num_rows),
    )
    block = blocks.Block.of(codes, *map(pa.array, columns))
    margins = dict(enumerate(rng.integers(-9000, 9000, size=(6, num_rows))))
    requests = {
        model_id: blocks.PassRequest(SMALL_TREE_PARAMS, model_id % 2, (), 0, [()], ())
        for model_id in margins
    }
    batches = [
        blocks.RequestBatch.of({model_id: request})
        for model_id, request in requests.items()
    ]
    expected = [
        blocks.Tile(block, margins).measure(batch, bin_counts).histograms
        for batch in batches
    ]
    original_sums = blocks._FeaturePairs.sums
    scan_sizes = []

    def spy_sums(self, rows, gradients):
        scan_sizes.append(len(rows))
        return original_sums(self, rows, gradients)

    monkeypatch.setattr(blocks._FeaturePairs, "sums", spy_sums)
    tile = blocks.Tile(block, margins, find_sparse_bundles(codes))
    actual = tile.measure(blocks.RequestBatch.of(requests), bin_counts)
    assert (
        scan_sizes == [num_rows // 2] * 2
        and (actual.histograms == np.vstack(expected)).all()
    )


@pytest.mark.parametrize("start", [1e-4, 1e-5, 3e-6])
def test_margin_converges_to_very_low_base_rate(start):
    margin = round(np.log(start) * MARGIN_UNITS)
    for _ in range(40):
        negative, positive = (
            compute_root_sums([y], margin).histograms[0, :, 1] for y in (0, 1)
        )
        margin += growth.leaf_value(
            growth.Node(1, (), *(99_999 * negative + positive)), SMALL_TREE_PARAMS
        )
    assert margin_to_probability(margin) == pytest.approx(1e-5, rel=0.005)


def test_model_stays_calibrated_under_extreme_class_imbalance(spark):
    df = spark.range(400_000).selectExpr("id", "id % 2 AS a", "int(id < 4) AS label")
    data = TrainingSet.prepare(df, FeatureColumns(("a",)))
    models = fit_all(data, [Candidate(replace(SMALL_TREE_PARAMS, tree_limit=10))])[
        0
    ].models
    np.testing.assert_allclose(predict_scores(df.limit(2), models), 1e-5, rtol=0.005)


@pytest.mark.parametrize("edge_sample_rows", [20_000, 50])
@pytest.mark.parametrize("flag", ["label", "1 - label"])
def test_learns_rare_binary_feature_in_either_encoding(spark, flag, edge_sample_rows):
    df = spark.range(40_000).selectExpr(
        "id", "int(id % 400 = 0) AS label", f"{flag} AS flag"
    )
    data = TrainingSet.prepare(
        df, FeatureColumns(("flag",)), edge_sample_rows=edge_sample_rows
    )
    models = fit_all(data, [Candidate(replace(SMALL_TREE_PARAMS, tree_limit=2))])[
        0
    ].models
    positive_score, negative_score = predict_scores(df.filter("id < 2"), models)
    assert positive_score > 100 * negative_score


@pytest.mark.parametrize("dominant", [0, 3, 50, 99])
def test_dominant_value_gets_own_bin_and_other_bins_are_balanced(dominant):
    values = np.arange(100.0)
    edges = compute_bin_edges(
        values, np.where(values == dominant, 100_000, 1), max_bins=12
    )
    bins = np.searchsorted(edges, values)
    assert (bins == bins[dominant]).sum() == 1
    assert 10 <= bins.max() < 12 and np.bincount(bins).max() <= 10


def test_passes_use_histogram_subtraction_and_evict_finished_models(data, monkeypatch):
    monkeypatch.setattr(training, "PASSES_PER_STORE", (1, 1))
    original_run = passes.PassExecutor.run
    node_counts = []
    cached_model_ids = []

    def spy_run(self, requests):
        node_counts.append(len(requests[1].paths))
        cached_model_ids.append(
            sorted(self._state.rdd.flatMap(lambda t: t.margins).distinct().collect())
        )
        return original_run(self, requests)

    monkeypatch.setattr(passes.PassExecutor, "run", spy_run)
    full_tree_params = replace(SMALL_TREE_PARAMS, num_leaves=8)
    fit_all(
        data,
        [
            Candidate(replace(full_tree_params, tree_limit=num_trees))
            for num_trees in (1, 2)
        ],
    )
    assert node_counts == [1, 1, 2] * 2 and cached_model_ids == [
        [],
        [0, 1],
        [0, 1],
        [1],
        [1],
        [1],
    ]


@pytest.fixture
def fetched(monkeypatch) -> list[int]:
    """Record the serialized size, in bytes, of every ``RDD.collect`` result."""
    original_collect, sizes = RDD.collect, []

    def spy_collect(self):
        result = original_collect(self)
        sizes.append(len(pickle.dumps(result)))
        return result

    monkeypatch.setattr(RDD, "collect", spy_collect)
    return sizes


def make_noisy_training_set(spark, num_rows: int) -> TrainingSet:
    feature_exprs = [f"pmod(hash(id, '{name}'), 8) AS {name}" for name in "abcde"]
    label_expr = "int(a + b + c + d + e > pmod(hash(id), 35)) AS label"
    df = spark.range(num_rows).selectExpr("id", *feature_exprs, label_expr)
    return TrainingSet.prepare(df, FeatureColumns(tuple("abcde")), F.col("id") % 2)


def test_collected_bytes_do_not_scale_with_row_count(spark, fetched, monkeypatch):
    monkeypatch.setattr(passes, "task_slots", lambda _: 2)
    candidates = [Candidate(replace(SMALL_TREE_PARAMS, tree_limit=15), (0,))]
    collected_bytes = []
    for num_rows in (1000, 50_000):
        fit_all(
            make_noisy_training_set(spark, num_rows),
            candidates,
            EarlyStopping("auc", 50),
            track_training=True,
        )
        collected_bytes.append(sum(fetched) - sum(collected_bytes))
    assert collected_bytes[1] < 1.2 * collected_bytes[0]


def test_collected_bytes_do_not_scale_with_row_shard_count(data, fetched, monkeypatch):
    fits, collected_bytes = [], []
    for row_shards in (2, 12):
        monkeypatch.setattr(
            passes.PartitionLayout,
            "choose",
            lambda *_, n=row_shards: passes.PartitionLayout(1, n, 1),
        )
        fits.append(
            fit_all(data, [Candidate(replace(SMALL_TREE_PARAMS, tree_limit=2))])
        )
        collected_bytes.append(sum(fetched) - sum(collected_bytes))
    assert fits[1] == fits[0] and collected_bytes[1] <= collected_bytes[0]


def test_no_tree_is_completed_after_early_stopping(data, monkeypatch):
    original_run, steps = passes.PassExecutor.run, []

    def spy_run(self, requests):
        steps.append(requests[0].step)
        return original_run(self, requests)

    monkeypatch.setattr(passes.PassExecutor, "run", spy_run)
    params = replace(SMALL_TREE_PARAMS, learning_rate=0.9, tree_limit=200)
    (fit,) = fit_all(data, [Candidate(params, (1,))], EarlyStopping("log_loss", 3))
    assert steps[-2:] == [fit.best_round + 2, fit.best_round + 3]


def test_pass_does_not_block_on_scoring_earlier_trees(data, monkeypatch):
    candidates = [
        Candidate(replace(SMALL_TREE_PARAMS, tree_limit=num_trees), (1,))
        for num_trees in (1, 2)
    ]
    expected = fit_all(data, candidates, EarlyStopping("log_loss", 3))
    original_run = passes.PassExecutor.run
    original_score = passes.PassExecutor.score
    second_tree_started = Event()

    def spy_run(self, requests):
        if requests[1].step:
            second_tree_started.set()
        return original_run(self, requests)

    def delayed_score(self, requests):
        assert second_tree_started.wait(20)
        return original_score(self, requests)

    monkeypatch.setattr(passes.PassExecutor, "run", spy_run)
    monkeypatch.setattr(passes.PassExecutor, "score", delayed_score)
    assert fit_all(data, candidates, EarlyStopping("log_loss", 3)) == expected


def test_pass_checkpoints_margins_without_blocking_on_scoring(data, monkeypatch):
    candidates = [Candidate(replace(SMALL_TREE_PARAMS, tree_limit=2), (1,))]
    expected = fit_all(data, candidates, EarlyStopping("log_loss", 3))
    monkeypatch.setattr(training, "PASSES_PER_STORE", (1, 1))
    original_run = passes.PassExecutor.run
    original_score = passes.PassExecutor.score
    original_count = RDD.count
    first_tree_checkpointed, count_calls = Event(), []

    def spy_run(self, requests):
        results = original_run(self, requests)
        assert self._state.rdd.isCheckpointed()
        if requests[0].step:
            first_tree_checkpointed.set()
        return results

    def delayed_score(self, requests):
        assert first_tree_checkpointed.wait(20)
        return original_score(self, requests)

    monkeypatch.setattr(passes.PassExecutor, "run", spy_run)
    monkeypatch.setattr(passes.PassExecutor, "score", delayed_score)
    monkeypatch.setattr(
        RDD, "count", lambda self: count_calls.append(original_count(self))
    )
    assert fit_all(data, candidates, EarlyStopping("log_loss", 3)) == expected
    assert len(count_calls) == 1


def test_models_round_trip_through_save_and_load(spark, data, tmp_path):
    models = fit_all(data, [Candidate(SMALL_TREE_PARAMS, (0, 1))])[0].models
    save_models(spark, models, str(tmp_path / "models.json"))
    assert load_models(spark, str(tmp_path / "models.json")) == models
    with pytest.raises(FileNotFoundError):
        load_models(spark, str(tmp_path / "other.json"))


def test_kfold_does_not_leak_labels_and_scores_unlabeled_rows(table):
    random_labels_df = table.withColumn("label", F.expr("pmod(hash(id), 2)"))
    result = kfold_score(
        random_labels_df, random_labels_df.drop("label"), 3, SMALL_TREE_PARAMS
    )
    assert result.models[0].features == FEATURES
    held_out = result.out_of_fold.toPandas()
    assert sorted(held_out.id) == list(range(1500))
    assert brute_force_auc(held_out.pred, held_out.label) < 0.57
    assert sorted(result.ranking.toPandas().rank_no) == list(range(1, 1501))
    assert result.ranking.columns[:6] == random_labels_df.drop("label").columns


def test_single_class_and_empty_folds_yield_null_auc(table):
    single_class_df = table.filter("label = 0").limit(2)
    result = grid_cv(
        single_class_df,
        3,
        grid={"max_depth": (1, 2)},
        params=replace(SMALL_TREE_PARAMS, tree_limit=2),
    )
    assert collect_rows(result.scores.select("auc_mean", "is_best")) == [
        (None, True),
        (None, False),
    ]


def test_rejects_invalid_input(table):
    with pytest.raises(ValueError, match="name"):
        build_kfold_set(table.withColumn("name", F.lit("text")), 3)
    with pytest.raises(ValueError, match="labelled"):
        TrainingSet.prepare(table.withColumn("label", F.col("fold")), FEATURES)
    with pytest.raises(ValueError, match="num_leaves=1"):
        TreeParams(num_leaves=1)
