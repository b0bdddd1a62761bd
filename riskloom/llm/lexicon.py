"""Token log-odds between toxic and clean documents, with Dirichlet priors.

Each word produces two tokens, the word and its stem, so rare inflections share statistics with
related forms. Each distinct word is counted once per example. Tokens that are not significantly
toxic are pooled and share a slightly negative score.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.texts import Words, slice_batches
from riskloom.sources.folders import materialize_with_metrics

STEM_CHARACTERS = 5
# Maximum lexicon size (24 MB). The most significant tokens are kept.
MAX_TOKENS = 1_000_000


def get_token_hashes(words: Words) -> np.ndarray:
    """Return one (word hash, stem hash) row per word."""
    return np.stack([words.hashes, words.stems(STEM_CHARACTERS)], axis=1).view(np.int64)


@dataclass(frozen=True)
class TokenSignificanceTest:
    """Criteria for classifying a token as toxic.

    :param prior: Dirichlet pseudo-count per token, split between classes in proportion to size
    :param min_z: minimum square root of the likelihood-ratio statistic
    :param min_log_odds: minimum score; excludes common words only weakly associated with toxicity
    """

    prior: float = 4.0
    min_z: float = 3.5
    min_log_odds: float = 1.5


class WordScorer:
    """Scores each word as the maximum of its word and stem token scores."""

    def __init__(
        self, tokens: np.ndarray, scores: np.ndarray, pooled_score: float
    ) -> None:
        self._tokens = tokens
        self._scores = scores
        self._pooled = pooled_score
        # Prefilter on the top 16 hash bits so that most unknown tokens skip the binary search.
        self._maybe = np.zeros(1 << 16, bool)
        self._maybe[tokens >> 48] = True

    def __call__(self, words: Words) -> np.ndarray:
        tokens = get_token_hashes(words).ravel()
        scores = np.full(len(tokens), self._pooled)
        candidate_idx = np.flatnonzero(self._maybe[tokens >> 48])
        lexicon_idx = np.minimum(
            np.searchsorted(self._tokens, tokens[candidate_idx]), len(self._tokens) - 1
        )
        is_match = self._tokens[lexicon_idx] == tokens[candidate_idx]
        scores[candidate_idx[is_match]] = self._scores[lexicon_idx[is_match]]
        return np.maximum(scores[::2], scores[1::2])


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 1 << 21):
        words = Words.of(batch["text"])
        doc_hashes = np.split(get_token_hashes(words), words.offsets[1:-1])
        doc_tokens = [
            hashes[np.unique(hashes[:, 0], return_index=True)[1]].ravel()
            for hashes in doc_hashes
        ]
        labels = np.repeat(batch["label"].to_numpy(), list(map(len, doc_tokens)))
        tokens, token_idx = np.unique(np.concatenate(doc_tokens), return_inverse=True)
        clean, toxic = (
            np.bincount(token_idx[labels == y], minlength=len(tokens)) for y in (0, 1)
        )
        yield pa.record_batch({"token": tokens, "toxic": toxic, "clean": clean})


@dataclass(frozen=True)
class Lexicon:
    """Sorted tokens with their toxic and clean counts, plus per-class totals over all tokens."""

    tokens: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    toxic_uses: int
    clean_uses: int
    test: TokenSignificanceTest

    @classmethod
    def count(cls, examples: DataFrame, test: TokenSignificanceTest) -> Lexicon:
        """Collect the tokens that pass ``test``, or would pass with one fewer clean example."""
        counts_df, metrics = materialize_with_metrics(
            examples.mapInArrow(
                _count_tokens, "token BIGINT, toxic BIGINT, clean BIGINT"
            )
            .groupBy("token")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
            toxic=F.sum("toxic"),
            clean=F.sum("clean"),
        )
        class_totals = [1 + (metrics[name] or 0) for name in ("toxic", "clean")]
        base_rate = class_totals[0] / sum(class_totals)
        toxic = F.col("toxic")
        clean = F.greatest(F.col("clean") - 1, F.lit(1e-9))
        total = toxic + clean
        deviance = toxic * F.log(toxic / total / base_rate) + clean * F.log(
            clean / total / (1 - base_rate)
        )
        candidates_df = counts_df.filter(
            (toxic > total * base_rate) & (2 * deviance >= test.min_z**2)
        )
        table = (
            candidates_df.orderBy(deviance.desc(), "token").limit(MAX_TOKENS).toArrow()
        )
        return cls(
            *(column.to_numpy() for column in table.sort_by("token").columns),
            *class_totals,
            test,
        )

    def _log_odds(self, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        """Return the log-odds for the given counts, or NaN where the significance test fails."""
        base_rate = self.toxic_uses / (self.toxic_uses + self.clean_uses)
        toxic, clean = np.maximum(toxic, 0), np.maximum(clean, 0)
        log_odds = np.log(
            (toxic / base_rate + self.test.prior)
            / (clean / (1 - base_rate) + self.test.prior)
        )
        deviance = sum(
            count
            * np.log(np.maximum(count, 1) / np.maximum(toxic + clean, 1) / expected)
            for count, expected in ((toxic, base_rate), (clean, 1 - base_rate))
        )
        is_significant = (2 * deviance >= self.test.min_z**2) & (
            log_odds >= self.test.min_log_odds
        )
        return np.where(is_significant, log_odds, np.nan)

    def scorer(self, leave_out_label: int | None = None) -> WordScorer:
        """Build a word scorer.

        :param leave_out_label: subtract one from each token's count for this label, for
            leave-one-out scoring of the training examples with that label
        """
        is_significant = ~np.isnan(self._log_odds(self.toxic, self.clean))
        pooled_toxic_rate = 1 - self.toxic[is_significant].sum() / self.toxic_uses
        pooled_clean_rate = 1 - self.clean[is_significant].sum() / self.clean_uses
        pooled_score = min(math.log(pooled_toxic_rate / pooled_clean_rate), -0.01)
        log_odds = self._log_odds(
            self.toxic - (leave_out_label == 1), self.clean - (leave_out_label == 0)
        )
        return WordScorer(
            self.tokens, np.nan_to_num(log_odds, nan=pooled_score), pooled_score
        )
