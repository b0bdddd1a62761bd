"""Tests that contamination search kernels match reference formulas and need few lookups."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.functions.randomness import splitmix64
from riskloom.llm import latent
from riskloom.llm.arrays import sizes_to_offsets
from riskloom.llm.panels import add_gram_product, from_panels, to_panels
from riskloom.llm.passages import Passages
from riskloom.llm.texts import Words, hash_spans
from riskloom.llm.word_runs import NGramIndex
from tests.llm.corpora import generate_prose


@pytest.mark.parametrize(
    "rows, n_terms, columns",
    [(1, 9, 1), (30, 5000, 41), (3000, 900, 266), (60_000, 200, 3)],
)
def test_panel_gram_product_matches_dense_product(rows, n_terms, columns):
    rng = np.random.default_rng(0)
    terms = np.minimum(1.3 * n_terms * rng.random((rows, 8)) ** 2, n_terms).astype(
        np.int16
    )
    weights = rng.random(rows, np.float32)
    matrix = rng.random((n_terms, columns), np.float32)
    total = to_panels(np.ones_like(matrix))
    add_gram_product(total, terms, weights, to_panels(matrix))
    counts = np.array(
        [np.bincount(row, minlength=n_terms)[:n_terms] for row in terms], float
    )
    expected = 1 + counts.T @ (weights[:, None] * (counts @ matrix))
    np.testing.assert_allclose(from_panels(total, columns), expected, rtol=1e-5)


@pytest.mark.parametrize("chosen", [slice(None), slice(1), slice(3, 12)])
def test_passage_vector_is_sum_of_term_vectors(chosen):
    texts = [generate_prose(size, size).encode() for size in (1, 0, 32, 33, 64, 700)]
    passages = Passages.of(Words.of(pa.array(texts)))
    vectors = np.random.default_rng(0).random((latent.NUM_TERMS + 1, 7), np.float32)
    vectors[-1] = 0
    expected = vectors[passages.terms(chosen)].sum(axis=1)
    np.testing.assert_allclose(passages.vectors(vectors, chosen), expected, rtol=1e-5)


@given(st.lists(st.lists(st.integers(0, 0xFFFF), min_size=1, max_size=30), max_size=8))
def test_span_hash_covers_all_code_units(spans):
    expected = []
    for span in spans:
        chunks = [
            ([0] * 3 + span[pos : pos + 4])[-4:] for pos in range(0, len(span), 4)
        ]
        chunk_hashes = splitmix64(np.array(chunks, "<u2").view("<u8").ravel())
        weighted = chunk_hashes * np.arange(1, 2 * len(chunk_hashes), 2, np.uint64)
        expected += splitmix64(weighted.sum(keepdims=True)).tolist()
    units = np.array([unit for span in spans for unit in span], np.uint16)
    offsets = sizes_to_offsets([len(span) for span in spans])
    assert hash_spans(units, offsets[:-1], offsets[1:]).tolist() == expected


def test_ngram_index_finds_all_matches_with_few_lookups(monkeypatch):
    words = splitmix64(np.arange(1, 50_001, dtype=np.uint64))
    items = [words[100:106], words[102:106], words[-2:], words[200:240][::-1]]
    index = NGramIndex.of(
        np.concatenate(items), sizes_to_offsets([len(item) for item in items]), 4
    )
    searchsorted, lookup_counts = np.searchsorted, []

    def spy_searchsorted(sorted_values, queries, *args):
        lookup_counts.append(np.size(queries))
        return searchsorted(sorted_values, queries, *args)

    monkeypatch.setattr(np, "searchsorted", spy_searchsorted)
    hits = sorted(
        hit
        for positions, item_indices in index.hits(words)
        for hit in zip(positions, item_indices)
    )
    assert hits == [(100, 0), (101, 0), (102, 0), (102, 1), (49_998, 2)]
    assert sum(lookup_counts) < len(words) / 5
