"""Tests comparing nearest-neighbour search with a brute-force reference."""

import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from riskloom.operators.neighbors import compare, search
from riskloom.operators.neighbors.cells import Cells, fit_kd_tree
from riskloom.operators.neighbors.classify import (
    cross_validate_k,
    classify,
    classify_out_of_fold,
)
from riskloom.plans import neighbors, neighbors_sql
from riskloom.sources.tables import create_local_df
from tests.support import (
    assert_all_match_sql,
    assert_matches_sql,
    collect_rows,
    run_sql,
    count_shuffled_rows,
)

JOBS = {
    neighbors.knn_classify: neighbors_sql.KNN_CLASSIFY,
    neighbors.knn_accuracy_by_k: neighbors_sql.KNN_ACCURACY_BY_K,
    neighbors.knn_tune_then_classify: neighbors_sql.KNN_TUNE_THEN_CLASSIFY,
    neighbors.knn_multiclass_oof: neighbors_sql.KNN_MULTICLASS_OOF,
}
POINT_SCHEMA = "id BIGINT, label INT, fold INT, vector ARRAY<DOUBLE>"


@pytest.fixture(scope="module")
def true_accuracy(supplied):
    return (
        run_sql(neighbors_sql.KNN_ACCURACY_BY_K, supplied)
        .to_pandas()
        .set_index("k")
        .accuracy
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
@pytest.mark.usefixtures("as_if_large")
def test_job_matches_sql_on_edge_case_tables(spark, awkward, job):
    assert_matches_sql(job(spark, awkward), JOBS[job], awkward)


def test_jobs_match_sql_on_supplied_tables(spark, supplied):
    assert_all_match_sql(spark, JOBS, supplied)


def test_kd_tree_is_balanced_and_radius_query_prunes_without_missing_points(
    spark, monkeypatch
):
    monkeypatch.setattr("riskloom.operators.neighbors.cells.LEVELS_PER_SAMPLE", 3)
    points = np.random.default_rng(0).normal(size=(4000, 20)) * 0.4 ** np.arange(20)
    df = create_local_df(
        spark, enumerate(points.tolist()), "id BIGINT, vector ARRAY<DOUBLE>"
    )
    tree = fit_kd_tree(df, *points.shape, depth=7)
    queries = points[-200:]
    cell_sizes = np.bincount(tree.containing(points))
    assert (
        len(cell_sizes) == 128
        and 0 < cell_sizes.min()
        and cell_sizes.max() < 2 * cell_sizes.mean()
    )

    distances = np.linalg.norm(queries[:, None] - points, axis=2)
    radii = np.sort(distances)[:, 10]
    query_idx, neighbor_idx = np.nonzero(distances <= radii[:, None])
    for max_ranges in (1, 3, len(tree)):
        ranges = tree.within(queries, radii, max_ranges)
        visited = {
            (query, cell)
            for query, first, last in zip(*ranges)
            for cell in range(first, last + 1)
        }
        assert np.bincount(ranges[0]).max() <= max_ranges
        assert set(zip(query_idx, tree.containing(points)[neighbor_idx])) <= visited
    assert len(visited) < 0.05 * len(queries) * len(tree)


def test_task_memory_does_not_grow_with_cell_count_even_without_pruning():
    rng, peaks = np.random.default_rng(0), []
    vectors = pa.array(rng.normal(size=(512, 16)).tolist())
    block = pa.table(
        {name: range(512) for name in ("id", "label", "fold", "block")}
        | {"vector": vectors}
    )
    for num_cells in (1024, 65_536):
        splits = (
            np.log2(np.arange(num_cells).clip(1)).astype(np.int8),
            rng.normal(0, 0.1, num_cells),
        )
        tracemalloc.start()
        search._search_home(
            Cells(np.zeros(16), np.eye(16), *splits), 5, 0.0, block, block
        )
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.1 * peaks[0] < 30 * 2**20


@pytest.fixture(scope="module")
def isotropic(spark):
    vectors = np.random.default_rng(4).normal(size=(1500, 24))
    rows = [(n, 0, n % 3, vector) for n, vector in enumerate(vectors.tolist())]
    return vectors, create_local_df(spark, rows, POINT_SCHEMA)


def test_region_search_is_exact_for_queries_spanning_most_cells(isotropic, monkeypatch):
    vectors, df = isotropic
    for name, value in {"CELL_ROWS": 20, "BLOCK_ROWS": 50, "REGION_ROWS": 300}.items():
        monkeypatch.setattr(search, name, value)
    original_meet, visit_counts = search._meet, []
    monkeypatch.setattr(
        search,
        "_meet",
        lambda visits_df, *args: visit_counts.append(visits_df.count())
        or original_meet(visits_df, *args),
    )
    actual = (
        search.nearest_neighbors(df, df, 2)
        .toPandas()
        .sort_values(["id", "neighbor_no"])
    )
    distances = np.array(
        [np.linalg.norm(vectors - vector, axis=1) for vector in vectors]
    )
    distances[np.arange(1500)[:, None] % 3 == np.arange(1500) % 3] = np.inf
    assert list(actual.neighbor_id) == list(distances.argsort()[:, :2].ravel())
    # Each query searches its own block, then all eight regions instead of the 32 individual cells.
    assert visit_counts == [1500, 0, 8 * 1500]


@pytest.mark.parametrize(("precision", "groups"), [("double", 5), ("float", 3)])
def test_self_search_shuffles_each_row_once_per_other_group(
    isotropic, monkeypatch, precision, groups
):
    vectors, df = isotropic
    vectors = vectors.astype(
        {"double": np.float64, "float": np.float32}[precision]
    ).astype(float)
    rounded_vector = df.vector.cast(f"array<{precision}>").cast("array<double>")
    for name, value in {
        "CELL_ROWS": 20,
        "REGION_ROWS": 400,
        "TASK_QUERIES": 200,
    }.items():
        monkeypatch.setattr(search, name, value)
    predictions_df = classify_out_of_fold(df.withColumn("vector", rounded_vector), 2)
    actual = [row.neighbor_ids for row in sorted(predictions_df.collect())]
    distances = np.array(
        [np.linalg.norm(vectors - vector, axis=1) for vector in vectors]
    )
    distances[np.arange(1500)[:, None] % 3 == np.arange(1500) % 3] = np.inf
    assert actual == distances.argsort()[:, :2].tolist()
    assert count_shuffled_rows(predictions_df, "vector") == (groups - 1) * 1500


@pytest.mark.parametrize("folds", [1, 3])
def test_group_search_matches_region_search_with_duplicates_and_nulls(
    spark, monkeypatch, folds
):
    for name, value in {
        "CELL_ROWS": 20,
        "REGION_ROWS": 400,
        "TASK_QUERIES": 200,
    }.items():
        monkeypatch.setattr(search, name, value)
    vectors = np.random.default_rng(5).normal(size=(1000, 24))
    vectors[::5] = vectors[0]
    rows = [
        (n, n % 4 or None, n % folds, vector)
        for n, vector in enumerate(vectors.tolist())
    ]
    df = create_local_df(spark, rows + rows[:40], POINT_SCHEMA)
    self_search_df, two_table_df = (
        search.nearest_neighbors(df, other_df, 3) for other_df in (None, df)
    )
    assert Counter(collect_rows(self_search_df)) == Counter(collect_rows(two_table_df))


def make_vector_block(vectors: np.ndarray) -> pa.Table:
    ids = np.arange(len(vectors))
    return pa.table(
        {"id": ids, "label": ids, "fold": ids % 3, "vector": vectors.tolist()}
    )


@pytest.mark.parametrize("scale", [1e-30, 1.0, 1e30])
@pytest.mark.parametrize("oddity", [None, "outlier", "near copies"])
def test_rounding_error_does_not_drop_neighbors_at_distance_bound(scale, oddity):
    vectors = np.random.default_rng(6).normal(size=(5000, 7))
    if oddity == "outlier":
        vectors[9] *= 1e4
    if oddity == "near copies":
        vectors[1::2] = vectors[1] + 1e-5 * vectors[1::2]
    vectors, folds = scale * vectors, np.arange(5000) % 3
    distances = np.array(
        [np.linalg.norm(vectors - vector, axis=1) for vector in vectors[:300]]
    )
    distances[folds[:300, None] == folds] = np.inf
    query_folds = pa.table({"fold": folds[:300]})
    block = make_vector_block(vectors)
    for bound_rank in (5, 50, 500):
        bounds = np.sort(distances)[:, bound_rank - 1] * (1 + 1e-15)
        actual, _ = compare.find_nearest_in_block(
            vectors[:300], query_folds, bounds, block, 5
        )
        assert actual.values.field("neighbor_id").tolist() == list(
            distances.argsort()[:, :5].flat
        )


def test_block_search_peak_memory_is_proportional_to_block_size():
    vectors = np.random.default_rng(7).normal(size=(16_384, 16))
    block = make_vector_block(vectors)
    tracemalloc.start()
    compare.find_nearest_in_block(
        vectors[:512], block.select(["fold"])[:512], np.full(512, 4.0), block, 5
    )
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10 * vectors.nbytes


def test_approx_neighbors_do_not_depend_on_default_parallelism(isotropic, monkeypatch):
    _, df = isotropic
    expected = sorted(collect_rows(search.nearest_neighbors(df, df, 2, slack=20)))
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4000)
    assert (
        sorted(collect_rows(search.nearest_neighbors(df, df, 2, slack=20))) == expected
    )


@pytest.mark.parametrize("slack", [0.0, 1.0])
def test_splitting_skewed_cells_preserves_results(spark, monkeypatch, slack):
    monkeypatch.setattr(search, "BLOCK_ROWS", 30)
    monkeypatch.setattr(search, "TASK_QUERIES", 100)
    rng = np.random.default_rng(3)
    # A coarse grid far from the origin produces many ties, and a third of the rows share one vector.
    vectors = 1e7 + rng.integers(9, size=(900, 4)) * (rng.random((900, 1)) > 1 / 3)
    folds = rng.integers(3, size=900)
    df = create_local_df(
        spark,
        zip(range(900), [0] * 900, folds.tolist(), vectors.tolist()),
        POINT_SCHEMA,
    )
    actual = search.nearest_neighbors(df, df, 7, slack).toPandas()
    actual = actual.sort_values(["id", "neighbor_no"])

    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    distances[folds[:, None] == folds] = np.inf
    assert (actual.distance <= (1 + slack) * np.sort(distances)[:, :7].ravel()).all()
    if slack == 0:
        assert list(actual.neighbor_id) == list(
            distances.argsort(kind="stable")[:, :7].ravel()
        )


@pytest.fixture
def plane(spark):
    vectors = np.random.default_rng(8).random((2000, 2)).tolist()
    return create_local_df(
        spark, [(n, n % 2, n % 5, v) for n, v in enumerate(vectors)], POINT_SCHEMA
    )


def test_cross_validation_shuffles_distances_only_for_cross_block_candidates(plane):
    accuracy_df = cross_validate_k(plane, folds=5, max_k=6)
    assert [row.n_rows for row in accuracy_df.collect()] == [2000] * 6
    num_candidate_lists = count_shuffled_rows(accuracy_df, "distance")
    assert 0 < num_candidate_lists < 1000
    # Candidate lists are shuffled as query rows without a vector, so they add to this count.
    assert count_shuffled_rows(accuracy_df, "vector") == 2000 + num_candidate_lists


def test_duplicate_pruning_ranks_only_heavily_duplicated_vectors(plane):
    df = plane.withColumn("vector", F.expr("IF(id < 100, array(0.5D, 0.5D), vector)"))
    pruned_df, duplicates_df, stats = search._prune_duplicate_vectors(df, 3)
    assert sorted(row.id for row in pruned_df.collect()) == [
        *range(15),
        *range(100, 2000),
    ]
    assert (duplicates_df.count(), stats["rows"]) == (100, 1915)


def test_region_search_is_skipped_when_few_queries_span_most_cells(
    isotropic, monkeypatch
):
    vectors, df = isotropic
    for name, value in {"CELL_ROWS": 20, "BLOCK_ROWS": 40, "REGION_ROWS": 300}.items():
        monkeypatch.setattr(search, name, value)
    original_meet, calls = search._meet, []
    monkeypatch.setattr(
        search, "_meet", lambda *args: calls.append(args) or original_meet(*args)
    )
    predictions_df = classify(df.filter("id >= 5"), df.filter("id < 5"), 2)
    expected_ids = (
        np.linalg.norm(vectors[:5, None] - vectors[5:], axis=2).argsort()[:, :2] + 5
    )
    assert [
        row.neighbor_ids for row in sorted(predictions_df.collect())
    ] == expected_ids.tolist()
    assert len(calls) == 2


@pytest.mark.parametrize(
    ("repeated_ids", "slack"), [(False, 0.0), (True, 0.0), (False, 1.0)]
)
def test_self_search_matches_two_table_search_on_skewed_data_with_nulls(
    spark, monkeypatch, repeated_ids, slack
):
    monkeypatch.setattr(search, "BLOCK_ROWS", 30)
    monkeypatch.setattr(search, "TASK_QUERIES", 100)
    rng = np.random.default_rng(9)
    vectors = (
        rng.integers(9, size=(600, 3)) * (rng.random((600, 1)) > 1 / 3) / 2
    ).tolist()
    ids = [n % 550 if repeated_ids else n for n in range(600)]
    rows = [(n, n % 3 or None, n % 4, vector) for n, vector in zip(ids, vectors)]
    df = create_local_df(spark, [*rows, (None, 1, 0, [99.0] * 3)], POINT_SCHEMA)
    self_search_df, two_table_df = (
        search.nearest_neighbors(df, other_df, 7, slack) for other_df in (None, df)
    )
    assert self_search_df.dtypes == two_table_df.dtypes
    assert Counter(collect_rows(self_search_df)) == Counter(collect_rows(two_table_df))


def test_single_fold_yields_no_neighbors(plane):
    predictions_df = classify_out_of_fold(plane.filter("fold = 0"), 5).select(
        "predicted", "votes"
    )
    assert collect_rows(predictions_df) == [(None, 0)] * 400


def test_rows_with_fewer_than_k_neighbors(spark):
    df = create_local_df(
        spark, [(1, 1, 1, [0.0]), (2, 0, 1, [1.0]), (3, 1, 2, [5.0])], POINT_SCHEMA
    )
    predictions_df = classify_out_of_fold(df, 5).select(
        "id", "predicted", "votes", "neighbor_ids"
    )
    assert sorted(collect_rows(predictions_df)) == [
        (1, 1, 1, [3]),
        (2, 1, 1, [3]),
        (3, 0, 1, [2, 1]),
    ]
    no_neighbors_df = classify(df.limit(0), df.limit(1), 5).select(
        "predicted", "votes", "neighbor_ids"
    )
    assert collect_rows(no_neighbors_df) == [(None, 0, [])]
    expected = [(k, 3, 0.5, 0.0, None, 0.25, k == 1) for k in (1, 2, 3)]
    assert sorted(collect_rows(cross_validate_k(df, folds=3, max_k=3))) == expected


def test_supports_string_ids_and_labels(spark):
    rows = [("b", "cat", [0.0]), ("a", "dog", [2.0]), ("q", None, [1.0])]
    df = create_local_df(spark, rows, "id STRING, label STRING, vector ARRAY<DOUBLE>")
    prediction = classify(df.dropna(), df.filter("id = 'q'"), 2).first()
    assert (prediction.neighbor_ids, prediction.predicted) == (["a", "b"], "cat")


def test_approx_neighbors_have_high_recall(spark, supplied):
    measurements = pd.read_parquet(f"{supplied}/measurements.parquet").set_index("id")
    exact = run_sql(neighbors_sql.KNN_CLASSIFY, supplied).to_pandas().set_index("id")
    predictions = neighbors.knn_classify_approx(spark, supplied).collect()
    hits = []
    assert sorted(row.id for row in predictions) == sorted(exact.index)
    for row in predictions:
        neighbor_rows = measurements.loc[row.neighbor_ids]
        distances = np.linalg.norm(
            np.stack(neighbor_rows.features) - measurements.features[row.id], axis=1
        )
        assert len(set(neighbor_rows.index)) == 5 and (np.diff(distances) >= 0).all()
        assert row.predicted == (neighbor_rows.label.mean() > 0.5)
        hits.extend(distances <= exact.last_distance[row.id] + 1e-9)
    assert np.mean(hits) >= 0.9


def test_approx_accuracy_is_close_to_exact_for_every_k(spark, supplied, true_accuracy):
    actual = neighbors.knn_accuracy_by_k_approx(spark, supplied).toPandas()
    actual = actual.set_index("k").sort_index()
    assert ((actual.accuracy - true_accuracy).abs() <= 0.005 + 3 / actual.n_rows).all()
    assert list(actual.index[actual.is_best]) == [actual.accuracy.idxmax()]


def test_hyperparameter_search_reports_exact_accuracy_for_each_k(
    spark, supplied, true_accuracy
):
    trials = neighbors.knn_search(spark, supplied).toPandas()
    assert list(trials.trial_no) == list(range(1, 21))
    np.testing.assert_allclose(trials.accuracy, true_accuracy[trials.k])
    assert list(trials.index[trials.is_best]) == [trials.accuracy.round(12).idxmax()]


def test_knn_and_boosted_trees_on_same_folds(spark, supplied):
    comparison = neighbors.knn_versus_boosted(spark, supplied).toArrow()
    assert_matches_sql(
        comparison.select(range(4)), neighbors_sql.MEASUREMENT_OOF_VOTES, supplied
    )
    predictions = comparison.to_pandas()
    assert (predictions.boosted_predicted == (predictions.boosted_pred > 0.5)).all()
    assert (predictions.boosted_predicted == predictions.label).mean() >= 0.75
