"""Detect toxic passages as the maximal scoring segments of a text's word log-odds.

Clean examples are used to fit the null distribution of segment scores for a given text length. It
determines which passages are significant and combines a text's passages into one evidence score.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.randomness import splitmix64
from riskloom.llm.arrays import groups, sizes_to_offsets, segment_ids_and_positions
from riskloom.llm.examples import sample_labelled_texts
from riskloom.llm.lexicon import Lexicon, TokenSignificanceTest
from riskloom.llm.segments import ExtremeValueDistribution, find_maximal_segments
from riskloom.llm.texts import Words, map_texts, slice_batches
from riskloom.sources.folders import materialize, materialize_with_metrics

_PASSAGE_SCHEMA = (
    "STRUCT<start: BIGINT, stop: BIGINT, log_odds: DOUBLE, expected: DOUBLE>"
)
# Two examples are near duplicates if at least this fraction of their MinHash values match.
NEAR_DUPLICATE_THRESHOLD = 0.8
NUM_MINHASHES = 64


def _compute_minhash_signatures(texts: pa.Array) -> list[bytes]:
    """Compute each text's MinHash signature over word trigrams: ``NUM_MINHASHES`` 32-bit values."""
    words = Words.of(texts)
    lengths = np.diff(words.offsets)
    # Texts with fewer than three words are zero-padded to one trigram.
    trigram_counts = np.maximum(lengths - 2, 1)
    padded_offsets = sizes_to_offsets(trigram_counts + 2)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    text_indices, positions = segment_ids_and_positions(lengths)
    padded[padded_offsets[text_indices] + positions] = words.hashes
    text_indices, positions = segment_ids_and_positions(trigram_counts)
    starts = padded_offsets[text_indices] + positions
    trigram_offsets = sizes_to_offsets(trigram_counts)[:-1]
    trigrams = splitmix64(
        splitmix64(splitmix64(padded[starts]) + padded[starts + 1]) + padded[starts + 2]
    )
    factors = splitmix64(np.arange(NUM_MINHASHES, dtype=np.uint64)) | np.uint64(1)
    minhashes = np.stack(
        [np.minimum.reduceat(trigrams * factor, trigram_offsets) for factor in factors],
        axis=1,
    )
    return [
        signature.tobytes() for signature in splitmix64(minhashes).astype(np.uint32)
    ]


def _flag_near_duplicates(signatures: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Flag near duplicates of an earlier retained row with the same label and first MinHash."""
    is_duplicate = np.zeros(len(signatures), bool)
    for _, rows in groups(2 * signatures[:, 0].astype(np.int64) + labels):
        while len(rows) > 1:
            representative, rows = rows[0], rows[1:]
            is_duplicate[rows] = (signatures[rows] == signatures[representative]).mean(
                axis=1
            ) >= NEAR_DUPLICATE_THRESHOLD
            rows = rows[~is_duplicate[rows]]
    return is_duplicate


def _deduplicate_examples(examples_df: DataFrame) -> DataFrame:
    """Keep one ``text`` and ``label`` per group of near duplicates in a bounded sample.

    Texts are not collected to the driver, only their MinHash signatures (256 bytes per example).
    """
    signatures_df = materialize(
        examples_df.withColumn(
            "sketch", map_texts(_compute_minhash_signatures, "text", "BINARY")
        )
        .groupBy("sketch", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("key", F.xxhash64("sketch", "label"))
    )
    collected = signatures_df.select("key", "sketch", "label").toArrow().sort_by("key")
    signatures = np.frombuffer(b"".join(collected["sketch"].to_pylist()), np.uint32)
    is_duplicate = _flag_near_duplicates(
        signatures.reshape(-1, NUM_MINHASHES), collected["label"].to_numpy()
    )
    duplicates_df = examples_df.sparkSession.createDataFrame(
        collected.select(["key"]).filter(is_duplicate)
    )
    return signatures_df.join(F.broadcast(duplicates_df), "key", "left_anti").select(
        "text", "label"
    )


def _score_leave_one_out(examples_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each example's word count ``n`` and leave-one-out segment ``scores``."""
    scorers = examples_df.sparkSession.sparkContext.broadcast(
        [lexicon.scorer(y) for y in (0, 1)]
    )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for label, scorer in enumerate(scorers.value):
                subset = batch.filter(batch["label"].to_numpy() == label)
                words = Words.of(subset["text"])
                scores_by_text = np.split(scorer(words), words.offsets[1:])[:-1]
                segment_scores = [
                    [segment.score for segment in find_maximal_segments(x)]
                    for x in scores_by_text
                ]
                lengths = np.diff(words.offsets)
                scores = pa.array(segment_scores, pa.list_(pa.float64()))
                yield pa.record_batch(
                    {"label": subset["label"], "n": lengths, "scores": scores}
                )

    return examples_df.mapInArrow(
        score_partition, "label INT, n BIGINT, scores ARRAY<DOUBLE>"
    )


def _sigmoid(margins: np.ndarray | float) -> np.ndarray | float:
    return np.exp(-np.logaddexp(0, -margins))


def _fit_logistic(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit intercept and slope by Platt scaling.

    The smoothed targets keep the coefficients finite on separable data.
    """
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    design = np.stack([np.ones(len(values)), values], axis=1)
    weights = np.zeros(2)
    for _ in range(200):
        fitted = _sigmoid(design @ weights)
        hessian = (design.T * (fitted * (1 - fitted))) @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - fitted))
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    if weights[1] <= 0:
        # The evidence is uninformative, so fall back to the base rate, smoothed towards 0.1.
        return math.log((num_positive + 1) / (num_negative + 9)), 0.0
    return weights[0], weights[1]


@dataclass(frozen=True)
class ToxicityModel:
    """Broadcast word scores, the null distribution of segment scores, and a Platt calibration."""

    word_scores: Broadcast
    chance: ExtremeValueDistribution
    max_expected: float
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 40_000,
        max_expected: float = 0.05,
        test: TokenSignificanceTest = TokenSignificanceTest(),
    ) -> ToxicityModel:
        """Train on the full texts of the documents in ``labels`` (``doc_id``, ``label``).

        Null and conflicting labels are ignored. Exact and near duplicates count once, so that a
        heavily duplicated text cannot make its ordinary words score as toxic.

        :param max_examples: the size of the training sample
        :param max_expected: the E-value threshold; a passage is significant if a clean text of the
            same length is expected to contain at most this many passages scoring at least as high
        """
        examples_df = _deduplicate_examples(
            sample_labelled_texts(docs, labels, max_examples)
        )
        lexicon = Lexicon.count(examples_df, test)

        def sum_over_clean(expression: str) -> Column:
            return F.expr(f"coalesce(sum(IF(label = 0, {expression}, 0)), 0)")

        scored_df, clean_metrics = materialize_with_metrics(
            _score_leave_one_out(examples_df, lexicon),
            elements=sum_over_clean("n"),
            segments=sum_over_clean("size(scores)"),
            total=sum_over_clean("aggregate(scores, 0D, (sum, s) -> sum + s)"),
            squares=sum_over_clean("aggregate(scores, 0D, (sum, s) -> sum + s * s)"),
        )
        del clean_metrics["rows"]
        null_distribution = ExtremeValueDistribution.fit(**clean_metrics)

        def compute_evidence(scores: pa.Array, lengths: pa.Array) -> pa.Array:
            pairs = zip(scores.to_pylist(), lengths.to_pylist())
            return pa.array(
                [null_distribution.evidence(*pair, max_expected) for pair in pairs],
                pa.float64(),
            )

        evidence_df = scored_df.select(
            F.log1p(F.arrow_udf(compute_evidence, "DOUBLE")("scores", "n")), "label"
        )
        coefficients = _fit_logistic(
            *(column.to_numpy() for column in evidence_df.toArrow().columns)
        )
        word_scores = docs.sparkSession.sparkContext.broadcast(lexicon.scorer())
        return cls(word_scores, null_distribution, max_expected, *coefficients)

    def _assess(self, texts: pa.Array) -> list[tuple]:
        words = Words.of(texts)
        scores = self.word_scores.value(words)
        results = []
        for text_start, text_end in zip(
            words.offsets[:-1].tolist(), words.offsets[1:].tolist()
        ):
            segments, length = (
                find_maximal_segments(scores[text_start:text_end]),
                text_end - text_start,
            )
            evidence = self.chance.evidence(
                [s.score for s in segments], length, self.max_expected
            )
            passages = [
                (
                    words.starts[text_start + start],
                    words.ends[text_start + stop - 1],
                    score,
                    math.exp(-neg_log_evalue),
                )
                for start, stop, score in segments
                if (neg_log_evalue := self.chance.surprise(score, length))
                >= -math.log(self.max_expected)
            ]
            margin = self.intercept + self.slope * math.log1p(evidence)
            results.append((_sigmoid(margin), passages))
        return results

    def assess(self, text: Column | str = "text") -> Column:
        """Return a text's ``score`` (the probability of label 1) and its significant ``passages``.

        Each passage has zero-based ``start`` and ``stop`` character offsets, its ``log_odds``, and
        its E-value, ``expected``. Among overlapping passages with equal scores, the shortest is
        reported. Null and empty texts get no passages and the minimum score. If the model learned
        nothing, the same applies to every text and the score is 0.1.
        """
        return map_texts(
            self._assess, text, f"score DOUBLE, passages ARRAY<{_PASSAGE_SCHEMA}>"
        )
