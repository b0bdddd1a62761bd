"""Distributed search for each query's k nearest reference rows by Euclidean distance.

Reference rows are partitioned into blocks of bounded size: one per cell, or several for a skewed
cell. A query first searches its home block, one block of its own cell, which gives an upper bound
on the distance to its k-th neighbour. It then probes only the blocks of cells within that bound.
Each task searches one block for a bounded number of queries and emits at most k candidates for each.

In a self-join, a block's rows are also its queries. If k is large, the long candidate list from the
home block is not shuffled; the few candidates from other blocks are sent to the home block instead.

When the bound prunes little, as with unstructured vectors, exact search has to compare most pairs.
Such wide queries do not list individual cells. They are batched and routed to regions, which are
large blocks of adjacent cells, so that comparisons run as matrix products and few rows are shuffled.
If most queries in a self-join are wide, the rows are hash-partitioned into groups instead. Each pair
of groups is compared once, with a single copy of each row acting as both query and reference row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.vectors import to_list_array, to_matrix
from riskloom.operators.joins import join_lookup
from riskloom.operators.neighbors.cells import Cells, fit_kd_tree
from riskloom.operators.neighbors.compare import (
    drop_excess_duplicates,
    find_nearest_in_block,
    merge_neighbor_lists,
    batch_slices,
)
from riskloom.session import get_shuffle_partitions
from riskloom.sources.folders import materialize, materialize_with_metrics

# Target cell size. Smaller cells mean fewer comparisons but more cells to probe.
CELL_ROWS = 512
CELL_ROWS_PER_NEIGHBOR = 20
# Row counts above which a cell, or the set of queries routed to a block, is split by salting.
BLOCK_ROWS = 4096
TASK_QUERIES = 8192
# Approximate minimum number of cells, even for a small table.
MIN_CELLS = 8
# A query that reaches over MAX_PROBES cells, or over half of all cells, probes regions of about
# REGION_ROWS rows instead.
MAX_PROBES = 128
REGION_ROWS = 16_384
# Each pair of groups gets its own task, up to this many tasks.
MAX_BLOCK_PAIR_TASKS = 100_000

_POINT_COLUMNS = "id", "label", "fold", "vector"
_SALT_EXPR = "pmod(xxhash64(id), nvl(parts, 1))"
_PROBES_CELL_RANGE_EXPR = "visits[0].first < visits[0].last"
_HOME_SEARCH_SCHEMA = """vector ARRAY<DOUBLE>, home BIGINT, bound DOUBLE,
                 visits ARRAY<STRUCT<first: BIGINT, last: BIGINT>>"""


def nearest_neighbors(
    queries: DataFrame, reference_df: DataFrame | None, k: int, slack: float = 0.0
) -> DataFrame:
    """Find and rank up to ``k`` nearest reference rows for each query, excluding its own fold.

    Both inputs have the columns ``id``, ``label``, ``fold`` and ``vector``, an ``ARRAY<DOUBLE>``
    of finite numbers. Returns the query's ``id``, ``label`` and ``fold`` with ``neighbor_no``,
    ``distance``, ``neighbor_id`` and ``neighbor_label``. Ties are broken by the lowest id. A query
    with no candidates gets a single row in which the last three columns are null.

    :param reference_df: ``None`` self-joins the queries, which is cheaper than passing them twice
    :param slack: 0 runs an exact search. Larger values probe fewer cells, and the n-th neighbour
        returned may be up to ``1 + slack`` times as far away as the true n-th neighbour.
    """
    if k < 1 or slack < 0:
        raise ValueError("k must be at least 1, and the slack must not be negative")
    is_self_join = reference_df is None
    reference_df, duplicates_df, stats = _prune_duplicate_vectors(
        queries if is_self_join else reference_df, k
    )
    id_type, label_type = (
        reference_df.schema[name].dataType.simpleString() for name in ("id", "label")
    )
    candidate_type = f"STRUCT<distance: DOUBLE, neighbor_id: {id_type}, neighbor_label: {label_type}>"
    no_candidates_df = queries.selectExpr(
        "id", "label", "fold", f"CAST(NULL AS ARRAY<{candidate_type}>) AS found"
    )
    if not stats["rows"]:
        return _merged(no_candidates_df, k)
    cells = fit_kd_tree(
        reference_df,
        stats["rows"],
        stats["dimensions"],
        _choose_tree_depth(stats["rows"], k),
    )
    search_inputs = (
        (duplicates_df, reference_df)
        if is_self_join
        else (queries, reference_df.drop("asks"))
    )
    return _search_neighbors(
        *search_inputs,
        stats["rows"],
        cells,
        k,
        slack,
        no_candidates_df.schema.toNullable(),
    )


def _prune_duplicate_vectors(
    rows: DataFrame, k: int
) -> tuple[DataFrame, DataFrame, dict]:
    """Return the pruned reference rows, the heavily duplicated rows, and the pruned rows' stats.

    Ties are broken by id, so only the ``k`` lowest ids per (vector, fold) can be neighbours.
    Hashes are counted first so that only vectors with more than ``k`` duplicates are shuffled. All
    other rows are flagged as ``asks``; together with the heavily duplicated rows, they make up the
    full input.
    """
    rows, stats = materialize_with_metrics(
        rows.select(*_POINT_COLUMNS), dimensions=F.max(F.size("vector"))
    )
    hashed_df = rows.withColumn("block", F.xxhash64("vector", "fold"))
    skewed_df, num_skewed = _find_skewed_blocks(hashed_df, k)
    if not num_skewed:
        return rows.withColumn("asks", F.lit(True)), rows.limit(0), stats
    joined_df = join_lookup(
        hashed_df, skewed_df, ["block"], "left", lookup_rows=num_skewed
    )
    flagged_df, flagged_metrics = materialize_with_metrics(
        joined_df.selectExpr(*_POINT_COLUMNS, "parts IS NULL AS asks"),
        rare=F.count_if("asks"),
    )
    duplicates_df = flagged_df.filter("NOT asks")
    duplicate_window = Window.partitionBy(F.xxhash64("vector"), "fold", "vector")
    numbered_df = duplicates_df.withColumn(
        "copy_no", F.row_number().over(duplicate_window.orderBy("id"))
    )
    first_k_df, first_k_metrics = materialize_with_metrics(
        numbered_df.filter(F.col("copy_no") <= k).drop("copy_no")
    )
    pruned_df = flagged_df.filter("asks").unionByName(first_k_df)
    return (
        pruned_df,
        duplicates_df.drop("asks"),
        stats | {"rows": flagged_metrics["rare"] + first_k_metrics["rows"]},
    )


def _merged(found: DataFrame, k: int) -> DataFrame:
    """Merge each query's candidate lists and return its ``k`` nearest, one row per neighbour."""
    distance_window = Window.partitionBy("id").orderBy(
        F.asc_nulls_last("distance"), "neighbor_id"
    )
    return (
        found.repartition("id")
        .selectExpr("id", "label", "fold", "inline_outer(found)")
        .withColumn("neighbor_no", F.row_number().over(distance_window))
        .filter(f"neighbor_no <= {k} AND (neighbor_no = 1 OR distance IS NOT NULL)")
    )


def _explode_ranked_neighbors(found: DataFrame) -> DataFrame:
    """Explode each query's final list into one row per neighbour, without shuffling unused fields."""
    neighbor_fields = "distance", "neighbor_id", "neighbor_label"
    return (
        found.select(
            "id", "label", "fold", *(f"found.{name}" for name in neighbor_fields)
        )
        .repartition(get_shuffle_partitions(found.sparkSession), "id")
        .select("*", F.posexplode_outer("neighbor_label").alias("place", "vote"))
        .withColumns({name: F.get(name, "place") for name in neighbor_fields})
        .withColumn("neighbor_no", F.expr("nvl(place, 0) + 1"))
        .drop("place", "vote")
    )


def _choose_tree_depth(size: int, k: int) -> int:
    """Choose a tree depth that leaves well over ``k`` reference rows in each cell."""
    target_cell_rows = max(CELL_ROWS, CELL_ROWS_PER_NEIGHBOR * k)
    cell_rows = max(target_cell_rows / 8, min(target_cell_rows, size / MIN_CELLS))
    return max(1, int(math.log2(size / cell_rows)))


@dataclass(frozen=True)
class _BlockIndex:
    """Reference rows partitioned into blocks.

    An area is a cell or a region. With n areas, area a has blocks a, a + n, a + 2n and so on.
    """

    rows: DataFrame
    areas: int
    with_parts: Callable[[DataFrame], DataFrame]

    @classmethod
    def of(cls, df: DataFrame, num_areas: int, max_rows: int) -> _BlockIndex:
        """Build the index, salting areas over ``max_rows``. The input ``block`` is the area id."""
        skewed_df, num_skewed = _find_skewed_blocks(df, max_rows)

        def add_part_counts(rows: DataFrame) -> DataFrame:
            if not num_skewed:
                return rows.withColumn("parts", F.lit(1))
            return join_lookup(
                rows, skewed_df, ["block"], "left", lookup_rows=num_skewed
            )

        salted_df = add_part_counts(df).withColumn(
            "block", F.expr(f"block + {num_areas} * {_SALT_EXPR}")
        )
        return cls(salted_df.drop("parts"), num_areas, add_part_counts)

    def visited_by(self, queries: DataFrame) -> DataFrame:
        """Replicate each query once per block of the areas in its ``visits`` ranges."""
        block_ids_expr = (
            f"sequence(block, block + {self.areas} * (nvl(parts, 1) - 1), {self.areas})"
        )
        area_probes_df = (
            queries.withColumn("visits", F.explode("visits"))
            .withColumn("block", F.expr("explode(sequence(visits.first, visits.last))"))
            .drop("visits")
        )
        block_probes_df = self.with_parts(area_probes_df).withColumn(
            "block", F.explode(F.expr(block_ids_expr))
        )
        return block_probes_df.drop("parts")


def _search_neighbors(
    queries: DataFrame,
    reference_df: DataFrame,
    size: int,
    cells: Cells,
    k: int,
    slack: float,
    schema: StructType,
) -> DataFrame:
    """Return ranked neighbours for the queries and for any reference rows flagged as ``asks``."""
    is_self_join = "asks" in reference_df.columns
    with_cell_df = reference_df.withColumn("block", cells.column("vector"))
    blocks = _BlockIndex.of(with_cell_df, len(cells), BLOCK_ROWS)
    home_queries_df, block_rows_df = (
        queries.withColumn("block", cells.column("vector")),
        blocks.rows,
    )
    if is_self_join:
        # A query starts in the first block of its cell, so reroute queries from the other blocks.
        rerouted_df = blocks.with_parts(with_cell_df).filter(
            f"asks AND parts > 1 AND {_SALT_EXPR} > 0"
        )
        home_queries_df = home_queries_df.union(
            rerouted_df.select(*home_queries_df.columns)
        )
        block_rows_df = block_rows_df.withColumn(
            "asks", F.expr(f"asks AND block < {len(cells)}")
        )
    # Alias the columns to avoid ambiguous references when both sides come from the same table.
    home_queries_df = home_queries_df.select(
        *[F.col(name).alias(name) for name in home_queries_df.columns]
    )
    # Shuffling a distance and an id per neighbour can cost more than shuffling the vector again.
    merge_in_home_block = (
        is_self_join
        and 2 * k > cells.dimensions
        and _has_unique_ids(queries, reference_df)
    )

    output_fields = [
        field for field in schema if not (merge_in_home_block and field.name == "found")
    ]
    home_schema = StructType(
        output_fields + StructType.fromDDL(_HOME_SEARCH_SCHEMA).fields
    )
    home_results_df, metrics = materialize_with_metrics(
        _meet(
            home_queries_df,
            block_rows_df,
            partial(_search_home, cells, k, slack),
            home_schema,
        ),
        roaming=F.count_if(F.expr(_PROBES_CELL_RANGE_EXPR)),
    )
    if is_self_join and not slack and 2 * metrics["roaming"] > metrics["rows"]:
        return _merged(
            _search_block_pairs(
                home_results_df, metrics["rows"], cells.dimensions, k, schema
            ),
            k,
        )

    probe = partial(
        _probe_cells,
        home_results_df.drop("found"),
        metrics["roaming"],
        blocks,
        size,
        cells,
        k,
    )
    if not merge_in_home_block:
        return _merged(home_results_df.select(*schema.names).union(probe(schema)), k)
    candidates_df = materialize(
        probe(StructType([schema["id"], home_schema["home"], schema["found"]]))
    )
    merge_input_df = home_queries_df.unionByName(
        candidates_df.withColumnRenamed("home", "block"), allowMissingColumns=True
    )
    return _explode_ranked_neighbors(
        _meet(
            merge_input_df,
            block_rows_df,
            partial(_merge_candidates, cells.dimensions, k),
            schema,
        )
    )


def _has_unique_ids(queries: DataFrame, reference_df: DataFrame) -> bool:
    """Check that query ids are unique.

    Queries that share an id are ranked together, which is not possible across separate home blocks.
    """
    ids_df = queries.select("id").union(reference_df.filter("asks").select("id"))
    return ids_df.groupBy("id").count().filter("count > 1").isEmpty()


def _probe_cells(
    queries: DataFrame,
    roaming: int,
    blocks: _BlockIndex,
    size: int,
    cells: Cells,
    k: int,
    schema: StructType,
) -> DataFrame:
    """Probe the cells in each query's ``visits`` and return the candidate lists as ``found``.

    :param roaming: number of wide queries, which probe cell ranges rather than individual cells
    """
    block_rows_df = blocks.rows.drop("asks").withColumn("home", F.col("block"))
    search_block = partial(_search_probed_block, cells.dimensions, k)
    region_depth = min(
        len(cells).bit_length() - 1, max(1, math.ceil(math.log2(size / REGION_ROWS)))
    )
    cells_per_region = len(cells) >> region_depth

    def map_probe_ranges(rows: DataFrame, first_expr: str, last_expr: str) -> DataFrame:
        ranges_expr = f"transform(visits, v -> named_struct('first', {first_expr}, 'last', {last_expr}))"
        return rows.withColumn("visits", F.expr(f"array_distinct({ranges_expr})"))

    cell_queries_df = queries.filter(~F.expr(_PROBES_CELL_RANGE_EXPR))
    wide_queries_df = map_probe_ranges(
        queries.filter(_PROBES_CELL_RANGE_EXPR),
        f"v.first DIV {cells_per_region}",
        f"v.last DIV {cells_per_region}",
    )
    # Replicating a few wide queries to every cell in their regions is cheaper than building regions.
    needs_regions = roaming * len(cells) > size
    if roaming and not needs_regions:
        expanded_df = map_probe_ranges(
            wide_queries_df,
            f"v.first * {cells_per_region}",
            f"(v.last + 1) * {cells_per_region} - 1",
        )
        cell_queries_df = cell_queries_df.union(expanded_df)
    probes_df = blocks.visited_by(cell_queries_df).filter("block <> home")
    candidates_df = _meet(probes_df, block_rows_df, search_block, schema)
    if not needs_regions:
        return candidates_df

    with_region_df = block_rows_df.withColumn(
        "block", F.expr(f"home % {len(cells)} DIV {cells_per_region}")
    )
    regions = _BlockIndex.of(with_region_df, 2**region_depth, 2 * REGION_ROWS)
    return candidates_df.union(
        _meet(regions.visited_by(wide_queries_df), regions.rows, search_block, schema)
    )


def _find_skewed_blocks(rows: DataFrame, max_rows: int) -> tuple[DataFrame, int]:
    """Return the blocks over ``max_rows`` with their number of ``parts``, and the block count."""
    num_parts = F.ceil(F.count("*") / max_rows).alias("parts")
    skewed_df, metrics = materialize_with_metrics(
        rows.groupBy("block").agg(num_parts).filter("parts > 1")
    )
    return skewed_df, metrics["rows"]


def _meet(
    visitors: DataFrame,
    placed: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Cogroup queries (``visitors``) and reference rows (``placed``) by block and apply ``search``.

    To handle skew, a block with too many queries is replicated across tasks and its queries are
    salted. Reference rows flagged as ``asks`` also act as queries, without being shuffled twice.
    """
    is_self_join = "asks" in placed.columns
    skewed_df, num_skewed = _find_skewed_blocks(
        visitors, TASK_QUERIES // 2 if is_self_join else TASK_QUERIES
    )
    salted_queries = visitors.withColumn("part", F.lit(0))
    replicated_blocks = placed.withColumn("part", F.lit(0))
    if num_skewed:
        add_part_counts = partial(
            join_lookup,
            lookup=skewed_df,
            keys=["block"],
            how="left",
            lookup_rows=num_skewed,
        )
        salted_queries = add_part_counts(visitors).withColumn(
            "part", F.expr(_SALT_EXPR)
        )
        replicated_blocks = add_part_counts(placed).withColumn(
            "part", F.expr("explode(sequence(0L, nvl(parts, 1) - 1))")
        )
        if is_self_join:
            replicated_blocks = replicated_blocks.withColumn(
                "asks", F.expr(f"asks AND part = {_SALT_EXPR}")
            )
    arrow_schema = to_arrow_schema(schema)

    def search_cogroup(queries: pa.Table, block: pa.Table) -> pa.Table:
        if is_self_join:
            block_queries = block.filter(block["asks"])
            queries = pa.concat_tables(
                [queries, block_queries], promote_options="permissive"
            )
        if len(queries) == 0:
            return arrow_schema.empty_table()
        return search(queries, block).select(schema.names).cast(arrow_schema)

    num_partitions = get_shuffle_partitions(visitors.sparkSession)
    salted_queries, replicated_blocks = (
        df.drop("parts")
        .repartition(num_partitions, "block", "part")
        .groupBy("block", "part")
        for df in (salted_queries, replicated_blocks)
    )
    return salted_queries.cogroup(replicated_blocks).applyInArrow(
        search_cogroup, schema
    )


def _search_block_pairs(
    rows: DataFrame, size: int, dimensions: int, k: int, schema: StructType
) -> DataFrame:
    """Self-join ``size`` rows one pair of groups at a time, searching within each row's ``bound``."""
    rows_per_group = (REGION_ROWS + TASK_QUERIES) // 2
    # If the cast to float32 is lossless, as for most embeddings, twice as many rows fit in a task.
    float32_vector = F.col("vector").cast("array<float>")
    if rows.filter(float32_vector != F.col("vector")).isEmpty():
        rows = rows.withColumn("vector", float32_vector)
        rows_per_group = 2 * rows_per_group
    num_groups = max(2, math.ceil(size / rows_per_group))
    min_group = F.least("own", "other")
    max_group = F.greatest("own", "other")
    replicated_df = (
        rows.select("id", "label", "fold", "vector", "bound")
        .withColumn("own", F.expr(f"pmod(xxhash64(id), {num_groups})"))
        .withColumn(
            "other",
            F.expr(f"explode(array_remove(sequence(0L, {num_groups - 1}), own))"),
        )
        .withColumn("meeting", F.shiftright(max_group * (max_group - 1), 1) + min_group)
    )
    arrow_schema = to_arrow_schema(schema)

    def search_group_pair(pair_rows: pa.Table) -> pa.Table:
        groups = {
            group_id: pair_rows.filter(pc.equal(pair_rows["own"], group_id))
            for group_id in pair_rows["own"].unique().tolist()
        }
        results = [arrow_schema.empty_table()]
        for group_id, group_rows in groups.items():
            block = drop_excess_duplicates(group_rows, dimensions, k)
            other_group_id = group_rows["other"][0].as_py()
            # Search a group against itself only once, when it is paired with the next group.
            for query_group_id in (
                groups
                if other_group_id == (group_id + 1) % num_groups
                else groups.keys() - {group_id}
            ):
                for batch in batch_slices(len(groups[query_group_id]), TASK_QUERIES):
                    candidates = _search_probed_block(
                        dimensions, k, groups[query_group_id][batch], block, ["fold"]
                    )
                    results.append(candidates.select(schema.names).cast(arrow_schema))
        return pa.concat_tables(results)

    num_partitions = min(math.comb(num_groups, 2), MAX_BLOCK_PAIR_TASKS)
    with_task_df = replicated_df.withColumn(
        "task", F.expr(f"int(meeting % {num_partitions})")
    )
    by_group_pair = with_task_df.repartitionById(num_partitions, "task").groupBy(
        "task", "meeting"
    )
    # Only rows with an infinite bound can have no neighbours, and they must still be in the output.
    unbounded_df = rows.filter(F.col("bound") == math.inf).select("id", "label", "fold")
    return by_group_pair.applyInArrow(search_group_pair, schema).unionByName(
        unbounded_df, allowMissingColumns=True
    )


def _search_home(
    cells: Cells, k: int, slack: float, queries: pa.Table, block: pa.Table
) -> pa.Table:
    """Add each query's home block candidates, the resulting ``bound``, and the cells to probe."""
    vectors = to_matrix(queries["vector"], cells.dimensions)
    infinite_bounds = np.full(len(queries), np.inf)
    candidates, bounds = find_nearest_in_block(
        vectors, queries.select(["fold"]), infinite_bounds, block, k
    )
    probe_ranges = []
    max_ranges = min(MAX_PROBES, max(MIN_CELLS, len(cells) // 2))
    for batch in batch_slices(len(queries)):
        query_idx, *endpoints = cells.within(
            vectors[batch], bounds[batch] / (1 + slack), max_ranges
        )
        ranges = pa.StructArray.from_arrays(endpoints, ["first", "last"])
        probe_ranges.append(to_list_array(ranges, np.bincount(query_idx)))
    new_columns = {
        "found": candidates,
        "bound": bounds,
        "visits": pa.chunked_array(probe_ranges),
    }
    home_queries = queries.rename_columns({"block": "home"})
    return pa.table(
        dict(zip(home_queries.column_names, home_queries.columns)) | new_columns
    )


def _search_probed_block(
    dimensions: int,
    k: int,
    queries: pa.Table,
    block: pa.Table,
    apart: Sequence[str] = ("fold", "home"),
) -> pa.Table:
    """Add the block's new candidates within each query's bound, dropping queries that have none."""
    vectors = to_matrix(queries["vector"], dimensions)
    bounds = queries["bound"].to_numpy()
    candidates, _ = find_nearest_in_block(
        vectors, queries.select(apart), bounds, block, k
    )
    return queries.append_column("found", candidates).filter(
        candidates.value_lengths().to_numpy() > 0
    )


def _merge_candidates(
    dimensions: int, k: int, rows: pa.Table, block: pa.Table
) -> pa.Table:
    """Merge home block and probed candidates into each query's final neighbour list.

    ``rows`` contains both the queries and the candidate lists (``found``) from other blocks.
    """
    is_candidate_list = rows["found"].is_valid().to_numpy()
    probe_results = rows.filter(is_candidate_list)
    queries = rows.filter(~is_candidate_list).drop_columns("found")
    vectors = to_matrix(queries["vector"], dimensions)
    infinite_bounds = np.full(len(queries), np.inf)
    home_candidates, _ = find_nearest_in_block(
        vectors, queries.select(["fold"]), infinite_bounds, block, k
    )
    query_idx = np.append(
        np.arange(len(queries)), pc.index_in(probe_results["id"], queries["id"])
    )
    candidates = pa.concat_arrays(
        [home_candidates, *probe_results["found"].cast(home_candidates.type).chunks]
    )
    return queries.append_column(
        "found", merge_neighbor_lists(candidates, query_idx, len(queries), k)
    )
