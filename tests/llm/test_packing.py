"""Tests that sequence packing round-trips the reference tokenizer's token IDs exactly."""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm import jobs, packing
from riskloom.llm.tokens import Encoder
from tests.llm.corpora import (
    assert_same_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import get_physical_plan, collect_rows

FRAGMENTS = [*"aZ7.'s \n\t\r\x00é日  \x1c", "'ll", "  ", " the", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizers(request):
    definition = Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8")
    return Encoder(definition), Tokenizer.from_str(definition)


def reference_split_documents(rows, capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer())
    pieces = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), capacity):
            pieces[
                doc_id, start, len(ids), ids[start : start + capacity].tobytes()
            ] += 1
    return pieces


def assert_contiguous(packed: pd.DataFrame, capacity: int) -> None:
    ordered = packed.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id").length.cumsum()
    assert (ends == ordered.offset + ordered.length).all() and ends.max() <= capacity


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4)
)
def test_per_word_encoding_matches_reference_tokenizer(tokenizers, texts):
    encoder, reference = tokenizers
    ids, offsets = encoder.encode(pa.array(texts, pa.binary()))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == expected


@given(st.lists(st.integers(1, 20), max_size=70))
def test_tournament_tree_matches_naive_first_fit(lengths):
    bin_sizes, expected = [0] * len(lengths), []
    for length in lengths:
        first_bin = next(
            index for index, size in enumerate(bin_sizes) if size + length <= 20
        )
        expected.append((first_bin, bin_sizes[first_bin]))
        bin_sizes[first_bin] += length
    assert list(zip(*packing.first_fit(lengths, 20))) == expected


def test_job_packs_every_token_once_with_little_padding(spark, supplied):
    packed = jobs.packing_plan(spark, supplied).toPandas()
    docs = pd.read_parquet(f"{supplied}/documents.parquet")
    pieces = reference_split_documents(zip(docs.doc_id, docs.text), 2048)
    expected = [
        (n, start, len(ids) // 4, zlib.crc32(ids), size)
        for n, start, size, ids in pieces
    ]
    assert sorted(packed.iloc[:, :5].itertuples(index=False)) == sorted(expected)
    assert_contiguous(packed, 2048)
    assert packed.length.sum() > 0.995 * 2048 * packed.sequence_id.nunique()


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    rows = make_edge_case_rows(5000)
    packed = packing.pack_pieces(
        packing.tokenize_and_split(
            make_documents_df(spark, rows), jobs.default_tokenizer(), 100
        ),
        3,
        100,
    )
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed, 100).collect()
    }
    packed, actual = packed.toArrow(), Counter()
    for piece in packed.to_pylist():
        ids = sequences[piece["sequence_id"]].ids[4 * piece["offset"] :][
            : 4 * piece["length"]
        ]
        actual[piece["doc_id"], piece["start"], piece["doc_tokens"], ids] += 1
    assert actual == reference_split_documents(rows, 100)
    assert_contiguous(packed.to_pandas(), 100)


def test_sequence_is_padded_unless_length_is_power_of_two(spark):
    pieces = spark.range(3, 5).selectExpr(
        "id AS sequence_id",
        "0L AS offset",
        "id AS length",
        "binary(repeat('word', id)) AS ids",
    )
    padded = packing.assemble_sequences(pieces, 5, pad_id=7).select("n_tokens", "ids")
    assert_same_rows(padded, [(3, b"word" * 3 + b"\x07\0\0\0" * 2), (4, b"word" * 4)])


def test_grouping_is_independent_of_partitioning_and_balances_duplicate_rows(spark):
    def pack_rows(rows, num_partitions):
        docs = make_documents_df(spark, rows, num_partitions)
        return packing.pack_pieces(
            packing.tokenize_and_split(docs, jobs.default_tokenizer()), 4
        )

    rows = [(n, generate_prose(n, 5 * n)) for n in range(80)]
    assert_same_rows(pack_rows(rows, 1), collect_rows(pack_rows(rows[::-1], 3)))
    groups = (
        pack_rows([(1, "again")] * 400, 2).toPandas().sequence_id
        // packing.GROUP_STRIDE
    )
    assert groups.value_counts().between(70, 130).all()


@pytest.mark.parametrize(("groups", "tasks"), [(3, 3), (100, 8), (384, 12)])
def test_tasks_pack_multiple_groups_up_to_limit(spark, groups, tasks):
    pieces = spark.range(1000).selectExpr("id", "id % 9 + 1 AS length", "id AS draw")
    packed = packing.pack_pieces(pieces, groups, capacity=10)
    assert get_physical_plan(packed).count("Exchange") == 1
    actual = packed.selectExpr("*", "spark_partition_id() AS task").toPandas()
    group_ids = actual.sequence_id // packing.GROUP_STRIDE
    assert (
        sorted(actual.id) == list(range(1000))
        and (group_ids == actual.id % groups).all()
    )
    groups_per_task = group_ids.groupby(actual.task).nunique()
    assert (
        len(groups_per_task) == tasks
        and groups_per_task.max() <= packing.GROUPS_PER_TASK
    )
    assert_contiguous(actual, 10)


def test_handles_empty_input(spark):
    assert jobs.build_packed_pieces(
        make_documents_df(spark, []), jobs.default_tokenizer(), True
    ).isEmpty()
