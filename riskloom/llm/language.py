"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.texts import SLICE_BYTES, code_points, map_texts, slice_batches, utf8
from riskloom.session import ship_package

UNDETERMINED = "und"
# Maximum number of cells in the log-probability matrix (128 MB).
MAX_CELLS = 1 << 25
_LETTER = regex.compile(r"\p{L}")
# Odd multiplier close to 2**32 divided by the golden ratio, as in Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NGramHasher:
    """Hashes character n-grams of length 1 to ``longest`` into ``2**bits`` feature columns."""

    longest: int = 4
    bits: int = 17

    @property
    def columns(self) -> int:
        return 1 << self.bits

    def sparse_rows(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield binary compressed sparse row (CSR) matrices that sum to the n-gram counts.

        Each is a (text slice, row offsets, column indices) tuple of bounded size. N-grams that
        cross a text boundary map to the sentinel column ``self.columns``.
        """
        codepoints, offsets = code_points(texts)
        codepoints = np.concatenate([codepoints, np.zeros(self.longest, np.uint32)])
        for start in range(0, offsets[-1], SLICE_BYTES):
            stop = min(start + SLICE_BYTES, offsets[-1])
            rows = slice(
                offsets.searchsorted(start, "right") - 1, offsets.searchsorted(stop)
            )
            row_starts = np.maximum(offsets[rows] - start, 0)
            row_ends = offsets[1:][rows] - start
            hashes = np.zeros(stop - start, np.uint32)
            for shift in range(self.longest):
                hashes ^= hashes >> np.uint32(15)
                hashes = (
                    hashes + codepoints[start + shift : stop + shift]
                ) * _HASH_MULTIPLIER
                columns = (hashes >> np.uint32(32 - self.bits)).astype(np.intp)
                boundary_idx = (row_ends[:, None] - 1 - np.arange(shift)).ravel()
                columns[
                    boundary_idx[(boundary_idx >= 0) & (boundary_idx < len(columns))]
                ] = self.columns
                yield rows, row_starts, columns


def _lower_case(texts: pa.Array) -> pa.Array:
    lowercased = [text.decode(errors="replace").lower() for text in texts.to_pylist()]
    return pa.array(lowercased, pa.large_binary())


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier: sorted languages, log priors and broadcast n-gram log-probabilities."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: Broadcast
    ngrams: NGramHasher

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        hasher: NGramHasher = NGramHasher(),
        smoothing: float = 0.01,
    ) -> LanguageModel:
        """Fit on the full ``text`` of every row with a non-null ``lang`` and non-empty text.

        Duplicate rows are counted separately. Counts are aggregated map-side, so each task emits
        at most one languages-by-features matrix.

        :param smoothing: fraction of each language's probability mass spread evenly over all columns
        """
        spark = docs.sparkSession
        train_df = docs.select(F.col("lang").cast("string"), utf8().alias("text"))
        train_df = train_df.filter("lang IS NOT NULL AND length(text) > 0")
        max_langs = MAX_CELLS // hasher.columns
        langs_df = (
            docs.select(F.col("lang").cast("string"))
            .dropna()
            .distinct()
            .limit(max_langs + 1)
        )
        all_langs = sorted(row.lang for row in langs_df.collect())
        if len(all_langs) > max_langs:
            raise ValueError(f"over {max_langs} languages need n-grams of fewer bits")

        def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((len(all_langs), hasher.columns + 1), np.int64)
            for batch in slice_batches(batches, 8 * SLICE_BYTES):
                for lang in batch["lang"].unique():
                    texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                    lang_counts = counts[all_langs.index(lang.as_py())]
                    for _, _, columns in hasher.sparse_rows(_lower_case(texts)):
                        lang_counts[:-1] += np.bincount(
                            columns, minlength=len(lang_counts)
                        )[:-1]
                    # Reuse the sentinel column to store the document count.
                    lang_counts[-1] += len(texts)
            nonzero_idx = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": nonzero_idx, "n": counts.ravel()[nonzero_idx]}
            )

        ship_package(spark)
        partial_counts_df = train_df.mapInArrow(count_ngrams, "cell BIGINT, n BIGINT")
        totals = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros((len(all_langs), hasher.columns + 1))
        counts.ravel()[totals["cell"].to_numpy()] = totals["n"].to_numpy()
        observed_idx = np.flatnonzero(counts[:, -1])
        counts, n_docs = counts[observed_idx, :-1], counts[observed_idx, -1]
        frequencies = counts / counts.sum(axis=1, keepdims=True)
        log_probs = np.zeros((hasher.columns + 1, len(observed_idx)), np.float32)
        log_probs[:-1] = np.log(
            (1 - smoothing) * frequencies + smoothing / hasher.columns
        ).T
        languages = tuple(all_langs[i] for i in observed_idx)
        log_priors = np.log(n_docs / max(n_docs.sum(), 1))
        return cls(
            languages, log_priors, spark.sparkContext.broadcast(log_probs), hasher
        )

    def log_joint(self, texts: pa.Array) -> np.ndarray:
        """Return the joint log-probability of each (text, language) pair."""
        log_probs = self.log_probabilities.value
        joint = np.tile(self.log_priors, (len(texts), 1))
        for rows, row_starts, columns in self.ngrams.sparse_rows(_lower_case(texts)):
            for start in range(0, len(self.languages), 16):
                lang_slice = slice(start, start + 16)
                joint[rows, lang_slice] += np.add.reduceat(
                    log_probs[:, lang_slice].take(columns, 0), row_starts
                )
        return joint

    def _predict(self, texts: pa.Array) -> list[tuple[str, float]]:
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        joint = self.log_joint(texts)
        posterior = 1 / np.exp(joint - joint.max(axis=1, keepdims=True)).sum(axis=1)
        letter_matches = (
            _LETTER.search(text.decode(errors="replace")) for text in texts.to_pylist()
        )
        return [
            (self.languages[best_idx], score) if has_letter else (UNDETERMINED, 0.0)
            for best_idx, score, has_letter in zip(
                joint.argmax(axis=1), posterior, letter_matches
            )
        ]

    def predict(self, text: Column | str = "text") -> Column:
        """Predict the ``lang`` of the full text, with its posterior probability as ``score``.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model had no
        training data. Ties resolve to the first language in sort order.
        """
        return map_texts(self._predict, text, "STRUCT<lang: STRING, score: DOUBLE>")
