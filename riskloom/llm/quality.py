"""Score document quality with a similarity-weighted k-nearest-neighbours (kNN) classifier."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.randomness import splitmix64
from riskloom.llm import latent
from riskloom.llm.arrays import segment_ids_and_positions
from riskloom.llm.examples import sample_labelled_texts
from riskloom.llm.texts import Words, code_points, hash_spans, map_texts
from riskloom.sources.folders import materialize_with_metrics

# The first columns are reserved for layout features, so word hashes cannot collide with them.
_LAYOUT_TERMS = 2048
_GAP_CHARACTERS = 4
_COSINE_BATCH_SIZE = 1 << 21


@cache
def _build_character_class_table() -> np.ndarray:
    """Classify each Basic Multilingual Plane character: 1 for uppercase, 2 for digit, else 0."""
    return np.array(
        [c.isupper() + 2 * c.isdigit() for c in map(chr, range(1 << 16))], np.uint8
    )


def build_term_rows(texts: pa.Array) -> pa.RecordBatch:
    """Convert each text to a ``TERM_ROW_SCHEMA`` row with square-root-scaled term counts.

    Each word produces three terms: the word itself, the separator that follows it, and its shape.
    The shape encodes case, length, and whether it repeats the previous word or an earlier bigram.
    """
    codepoints, text_offsets = code_points(texts)
    words = Words.among(codepoints, text_offsets)
    text_idx, word_idx = segment_ids_and_positions(np.diff(words.offsets))
    starts = words.places
    ends = words.places + words.ends - words.starts
    gap_ends = np.minimum(
        np.append(starts[1:], len(codepoints)), text_offsets[text_idx + 1]
    )
    gap_ends = np.clip(gap_ends, ends + 1, ends + _GAP_CHARACTERS)
    gap_hashes = hash_spans(codepoints.astype(np.uint16), ends, gap_ends)

    prev_hashes = np.where(word_idx > 0, np.roll(words.hashes, 1), 0)
    bigram_seen = np.ones(len(text_idx), bool)
    bigram_seen[
        np.unique(
            splitmix64(prev_hashes + text_idx.view(np.uint64)) + words.hashes, True
        )[1]
    ] = False
    first_class, last_class = (
        _build_character_class_table().take(codepoints[i], mode="clip")
        for i in (starts, ends - 1)
    )
    features = (
        first_class,
        last_class,
        np.minimum((ends - starts) // 4, 3),
        prev_hashes == words.hashes,
        bigram_seen,
    )
    shape_hashes = splitmix64(
        np.ravel_multi_index(features, (4, 4, 4, 2, 2)).view(np.uint64)
    )

    word_terms = _LAYOUT_TERMS + words.hashes % (latent.NUM_TERMS - _LAYOUT_TERMS)
    terms = np.stack(
        [gap_hashes % _LAYOUT_TERMS, shape_hashes % _LAYOUT_TERMS, word_terms]
    ).view(np.int64)
    return latent.count_terms(text_idx, terms, len(texts), power=0.5)


def _embed(term_rows: pa.RecordBatch, term_vectors: np.ndarray) -> np.ndarray:
    vectors = [
        counts @ term_vectors[terms] for terms, counts in latent.sparse_rows(term_rows)
    ]
    return latent.l2_normalize(np.array(vectors))


def knn_vote(
    similarities: np.ndarray, labels: np.ndarray, neighbours: int, sharpness: float
) -> np.ndarray:
    """Return the mean label of each row's nearest neighbours, weighted by ``cosine ** sharpness``.

    All neighbours tied for the k-th position are included. Rows with no positive similarity fall
    back to the Laplace-smoothed fraction of positive labels.
    """
    scores = np.full(len(similarities), (labels.sum() + 1) / (len(labels) + 2))
    if len(labels):
        kth = len(labels) - min(neighbours, len(labels))
        threshold = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth, None], np.float32(1e-6)
        )
        row, column = np.divmod(np.flatnonzero(similarities >= threshold), len(labels))
        weights = similarities[row, column].astype(np.float64) ** sharpness
        total_weight = np.bincount(row, weights, len(scores))
        positive_weight = np.bincount(row, weights * labels[column], len(scores))
        np.divide(positive_weight, total_weight, out=scores, where=total_weight > 0)
    return scores


@dataclass(frozen=True)
class QualityModel:
    """A latent semantic space with the normalised embeddings and labels of the training examples."""

    term_vectors: Broadcast
    examples: Broadcast
    neighbours: int
    sharpness: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 16_384,
        rank: int = 64,
        neighbours: int = 15,
        sharpness: float = 8.0,
    ) -> QualityModel:
        """Fit the model on the full text of the documents in ``labels`` (``doc_id``, ``label``).

        Null or conflicting labels are ignored, and examples are deduplicated by id.

        :param max_examples: the training sample size; ``rank`` floats are broadcast per example,
            4 MB in total by default
        :param sharpness: the exponent applied to a neighbour's cosine similarity to weight its vote
        """
        term_row_col = map_texts(
            lambda t: build_term_rows(t).to_struct_array(),
            "text",
            latent.TERM_ROW_SCHEMA,
        )
        term_rows_df, metrics = materialize_with_metrics(
            sample_labelled_texts(docs, labels, max_examples)
            .select(
                "doc_id",
                "label",
                F.xxhash64("text").alias("tie"),
                term_row_col.alias("row"),
            )
            .groupBy("doc_id", "label")
            .agg(F.min_by("row", "tie").alias("row"))
            .select("doc_id", "label", "row.*", F.lit(1.0).alias("weight"))
        )
        doc_terms_df = term_rows_df.select(
            F.explode("terms").alias("term"), F.lit(1).alias("n")
        )
        idf = latent.inverse_frequencies(doc_terms_df, metrics["rows"])
        basis = latent.randomised_svd(term_rows_df, metrics["rows"], idf, rank)
        sc = docs.sparkSession.sparkContext
        term_vectors_bc = sc.broadcast(idf[:, None] * basis)

        def embed_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = [
                    vector.tobytes() for vector in _embed(batch, term_vectors_bc.value)
                ]
                yield batch.select(["doc_id", "label"]).append_column(
                    "vector", pa.array(vectors)
                )

        embeddings_df = term_rows_df.mapInArrow(
            embed_batches, "doc_id BIGINT, label INT, vector BINARY"
        )
        examples = embeddings_df.toArrow().sort_by("doc_id")
        vectors = np.frombuffer(b"".join(examples["vector"].to_pylist()), np.float32)
        examples_bc = sc.broadcast(
            (vectors.reshape(-1, rank), examples["label"].to_numpy())
        )
        return cls(term_vectors_bc, examples_bc, neighbours, sharpness)

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return the L2-normalised embedding of each text."""
        return _embed(build_term_rows(texts), self.term_vectors.value)

    def _scores(self, texts: pa.Array) -> np.ndarray:
        examples, labels = self.examples.value
        term_rows = build_term_rows(texts)
        vectors = _embed(term_rows, self.term_vectors.value)
        batch_size = max(1, _COSINE_BATCH_SIZE // max(1, len(labels)))
        batches = (
            vectors[i : i + batch_size] @ examples.T
            for i in range(0, len(vectors), batch_size)
        )
        scores = [
            knn_vote(similarities, labels, self.neighbours, self.sharpness)
            for similarities in batches
        ]
        return np.concatenate(scores) * (
            term_rows["terms"].value_lengths().to_numpy() > 0
        )

    def score(self, text: Column | str = "text") -> Column:
        """Score the full text from 0 to 1 as the weighted mean label of its exact nearest neighbours.

        A text with no words, including a null or empty one, scores 0. If there are no training
        examples, all other texts score 0.5. All neighbours tied for the k-th position are included.
        """
        return map_texts(self._scores, text, "DOUBLE")
