"""Detect benchmark items that leaked into a corpus, verbatim or paraphrased.

Texts and items are split into overlapping TF-IDF-weighted passages and projected into a latent
semantic space. Every text passage is compared with the item passages by cosine similarity, block by
block, in the task that reads it. Similar pairs are candidates, which :class:`OverlapRule` verifies.
Items with low-weight words are poorly represented in the space, so a passage that shares a word
n-gram with an item is a candidate regardless of similarity. Case, punctuation and whitespace are
ignored.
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

from riskloom.llm import latent
from riskloom.llm.arrays import (
    groups,
    sizes_to_offsets,
    segment_ids_and_positions,
    iter_chunk_ranges,
)
from riskloom.llm.item_blocks import ItemBlock, read_block, write_blocks
from riskloom.llm.latent import NUM_TERMS
from riskloom.llm.overlap import Match, OverlapRule, find_occurrences, hash_symbols
from riskloom.llm.passages import TILE_WORDS, Passages, hashes_to_terms
from riskloom.llm.texts import (
    Words,
    map_texts,
    slice_batches,
    split_bytes,
    iter_text_slices,
    utf8,
)
from riskloom.session import ship_package
from riskloom.sources.folders import materialize_with_metrics

# The SVD rank scales with benchmark size within these bounds, for a broadcast of 17 to 67 MB.
MIN_RANK, MAX_RANK = 256, 1024
# Approximate passages per item block (about 20 MB); blocks hold fewer at a higher rank.
BLOCK_PASSAGES = 16_384
# A passage that shares this many consecutive words with an item is always verified.
NGRAM_WORDS = 4
# Maximum bytes of text compared with one block before the next block is read.
SEARCH_BYTES = 1 << 26
LEAK_SCHEMA = "STRUCT<item_id: BIGINT, lcs_ratio: DOUBLE, answer_found: BOOLEAN, start: BIGINT, stop: BIGINT>"
_COSINE_BATCH_SIZE = 1 << 20
_WORD_BATCH_SIZE = 1 << 18


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the background tiles containing each term; term ``NUM_TERMS`` holds the tile total."""
    counts = np.zeros(NUM_TERMS + 1, np.int64)
    for batch in filter(len, batches):
        terms = latent.get_bag_terms(batch)
        copies = batch["copies"].to_numpy().repeat(terms.shape[1])
        counts[:NUM_TERMS] += np.bincount(terms.ravel(), copies, NUM_TERMS)[
            :NUM_TERMS
        ].astype(np.int64)
        counts[NUM_TERMS] += batch["tiles"].to_numpy().sum()
    yield pa.record_batch({"term": np.flatnonzero(counts), "n": counts[counts > 0]})


def _build_passage_term_rows(texts: DataFrame) -> DataFrame:
    """Return the term counts of every passage of every text."""

    def count_passage_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            terms = Passages.of(Words.of(batch["text"])).terms()
            row, column = np.nonzero(terms < NUM_TERMS)
            yield latent.count_terms(row, terms[row, column], len(terms))

    return texts.select("text").mapInArrow(count_passage_terms, latent.TERM_ROW_SCHEMA)


def build_background_passages(texts: DataFrame) -> DataFrame:
    """Split each full text into non-overlapping passages, as rows for :class:`latent.TermBags`.

    Splitting happens map-side, so no text is shuffled. Identical passages are aggregated into one
    row, which counts their ``copies`` and ``tiles``.
    """

    def split_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            terms, tiles = Passages.of(Words.of(batch["text"])).end_to_end()
            packed = terms.astype(np.int16).view(np.uint8)
            bags = split_bytes(
                packed.ravel(), np.arange(len(packed) + 1) * packed.shape[1]
            )
            yield pa.record_batch({"terms": bags.cast(pa.binary()), "tiles": tiles})

    passages = texts.select("text").mapInArrow(
        split_passages, "terms BINARY, tiles BIGINT"
    )
    return passages.groupBy("terms").agg(
        F.expr("count(*) copies"), F.expr("sum(tiles) tiles")
    )


def _fit_term_vectors(
    texts: DataFrame, items: DataFrame, rank: int, background: int
) -> np.ndarray:
    """Fit an IDF-weighted latent vector for each term from all items and the full corpus."""
    passages, corpus_metrics = materialize_with_metrics(
        build_background_passages(texts)
    )
    idf = latent.inverse_frequencies(
        passages.mapInArrow(_count_document_frequencies, "term BIGINT, n BIGINT")
    )
    item_terms = _build_passage_term_rows(items).withColumn("weight", F.lit(1.0))
    term_rows, item_metrics = materialize_with_metrics(
        item_terms.repartition(F.xxhash64("terms"))
    )
    # Downweight the corpus so the items dominate the space and it adds only very common patterns.
    weight = 0.2 * math.sqrt(min(1, background / max(1, corpus_metrics["rows"])))
    bags = latent.TermBags(passages.select("terms"), corpus_metrics["rows"], weight)
    basis = latent.randomised_svd(term_rows, item_metrics["rows"], idf, rank, bags=bags)
    return np.pad(idf[:, None] * basis, ((0, 1), (0, 0)))


def _append_answers_to_short_questions(items: DataFrame, min_words: int) -> DataFrame:
    """Append the answer to each ``text`` shorter than ``min_words``, dropping items without words.

    ``n_words`` is the word count of the resulting text, and ``question_words`` that of the
    question. If there is no question, an answer of at least ``min_words`` words replaces it; a bare
    "yes" is dropped.
    """

    def count_words(column: str) -> Column:
        return map_texts(
            lambda texts: np.diff(Words.of(texts).offsets), column, "BIGINT"
        )

    question_words = F.col("question_words")
    text_with_answer = F.concat("text", F.lit(b" "), "answer")
    is_short = question_words < max(1, min_words)
    # Compute both counts in one projection. A second would give each task a second Python worker,
    # which the executor keeps alive and which then loads its own copy of every later model.
    return (
        items.withColumns(
            {
                "question_words": count_words("text"),
                "answer_words": count_words("answer"),
            }
        )
        .withColumn("text", F.when(is_short, text_with_answer).otherwise(F.col("text")))
        .withColumn(
            "n_words",
            question_words + F.when(is_short, F.col("answer_words")).otherwise(0),
        )
        .drop("answer_words")
        .filter((question_words > 0) | (F.col("n_words") >= max(1, min_words)))
        .withColumn(
            "question_words",
            F.when(question_words > 0, question_words).otherwise(F.col("n_words")),
        )
    )


@dataclass(frozen=True)
class ContaminationDetector:
    """Detects benchmark leaks using a size-bounded term vector broadcast and item block files."""

    term_vectors: Broadcast
    blocks: tuple[str, ...]
    min_likeness: float
    rule: OverlapRule

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        benchmark: DataFrame,
        *,
        rank: int | None = None,
        background: int = 4096,
        min_likeness: float = 0.3,
        rule: OverlapRule = OverlapRule(),
    ) -> ContaminationDetector:
        """Fit a detector on ``docs`` and benchmark items (``item_id``, ``text``, optional ``answer``).

        Term frequencies are counted over all documents. The SVD uses every passage of every item
        and the full text of every document.

        A question shorter than ``rule.min_words`` words is concatenated with its answer. If the
        result is still too short, a text must contain its words consecutively, with the same
        symbols between the question's words: "1 + 2" does not match "1 2".

        :param rank: the SVD rank. By default it scales with benchmark size to limit false-positive
            candidates
        :param background: caps the total weight of the corpus at that of this many passages, so
            that the corpus does not dominate the items in the latent space
        :param min_likeness: a candidate's minimum cosine similarity, as a fraction of what it would
            score if it contained the item's passage verbatim, so that short items are also found
        """
        spark = docs.sparkSession
        ship_package(spark)
        answer = utf8("answer") if "answer" in benchmark.columns else F.lit(b"")
        items = (
            benchmark.select(F.col("item_id").cast("long"), utf8(), answer)
            .toDF("item_id", "text", "answer")
            .distinct()
        )
        items, metrics = materialize_with_metrics(
            _append_answers_to_short_questions(items, rule.min_words),
            passages=F.sum(F.ceil(F.col("n_words") / TILE_WORDS)),
        )
        n_passages = metrics["passages"] or 0
        rank = rank or min(MAX_RANK, max(MIN_RANK, 4 * math.isqrt(n_passages)))
        term_vectors = _fit_term_vectors(
            docs.select(utf8().alias("text")), items, rank, background
        )
        broadcast_vectors = spark.sparkContext.broadcast(term_vectors)
        n_blocks = math.ceil(n_passages * max(1, rank / MIN_RANK) / BLOCK_PASSAGES)
        return cls(
            broadcast_vectors,
            write_blocks(items, broadcast_vectors, n_blocks),
            min_likeness,
            rule,
        )

    def _close_pairs(self, block: ItemBlock, passages: Passages) -> np.ndarray:
        """Return similar (item, passage) pairs, encoded as ``item * n_passages + passage``."""
        hits = [np.empty(0, np.int64)]
        width = len(block.item_of)
        batch_size = min(4096, max(1, _COSINE_BATCH_SIZE // width))
        for start in range(0, len(passages.text), batch_size):
            vectors = passages.vectors(
                self.term_vectors.value, slice(start, start + batch_size)
            )
            # Each dot product is the cosine similarity times the norm of the text's vector.
            dot_products = vectors @ block.directions.T
            batch_hits = np.flatnonzero(
                dot_products >= self.min_likeness * block.lengths
            )
            hits.append(start * width + batch_hits)
        passage, column = np.divmod(np.concatenate(hits), width)
        return block.item_of[column] * len(passages.text) + passage

    def _run_pairs(
        self, block: ItemBlock, words: Words, passages: Passages
    ) -> np.ndarray:
        """Return (item, passage) pairs that share an n-gram, encoded as in ``_close_pairs``."""
        pairs = [np.empty(0, np.int64)]
        starts = passages.starts(words)
        for position, item in block.runs(NGRAM_WORDS).hits(words.hashes):
            passage = np.searchsorted(starts, position, "right") - 1
            pairs.append(np.unique(item * len(starts) + passage))
        return np.concatenate(pairs)

    def _candidates(self, block: ItemBlock, words: Words) -> np.ndarray:
        """Return candidate (text, item, low, high) rows, where the bounds index into ``words``."""
        passages = Passages.of(words)
        ngram_pairs = self._run_pairs(block, words, passages)
        pairs = np.concatenate([ngram_pairs, self._close_pairs(block, passages)])
        if not len(pairs):
            return np.empty((0, 4), np.int64)
        order = np.argsort(pairs)
        item, passage = np.divmod(pairs[order], len(passages.text))
        text = passages.text[passage]
        start = passages.starts(words)[passage]
        sizes = np.diff(block.word_offsets)
        margin = (
            sizes + np.maximum(np.diff(block.answer_offsets), self.rule.closing_words)
        )[item]
        low = np.maximum(words.offsets[text], start - margin)
        high = np.minimum(words.offsets[text + 1], start + 2 * TILE_WORDS + margin)

        # Merge overlapping or adjacent ranges for the same text and item.
        is_boundary = (
            (np.diff(item) != 0) | (np.diff(text) != 0) | (low[1:] > high[:-1])
        )
        group_starts = np.flatnonzero(np.append(True, is_boundary))
        text = text[group_starts]
        item = item[group_starts]
        low = low[group_starts]
        high = np.maximum.reduceat(high, group_starts)
        has_ngram = np.logical_or.reduceat(order < len(ngram_pairs), group_starts)
        has_min_overlap = _count_shared_terms(
            block, words, item, low, high
        ) >= self.rule.least_words(sizes[item])
        return np.stack([text, item, low, high], axis=1)[has_ngram | has_min_overlap]

    def _matches(
        self,
        block: ItemBlock,
        item_index: int,
        text: str,
        words: Words,
        low: int,
        high: int,
    ) -> Iterator[Match]:
        """Yield the matches of one block item within a text's word range ``[low, high)``."""
        item = block.item(item_index, self.rule.closing_words)
        region = words.hashes[low:high].tolist()
        if len(item.words) < self.rule.min_words:
            for offset in find_occurrences(item.words, region):
                first = low + offset
                last = low + offset + block.question_words[item_index] - 1
                question = text[words.starts[first] : words.ends[last]]
                if hash_symbols(question) == block.symbols[item_index]:
                    yield Match(
                        1.0, bool(item.answer), offset, offset + len(item.words)
                    )
        elif match := self.rule.best_match(item, region):
            yield match

    def _verified(
        self, block: ItemBlock, texts: pa.Array
    ) -> Iterator[tuple[int, tuple]]:
        """Yield the text index and a ``LEAK_SCHEMA`` tuple for each verified candidate."""
        words = Words.of(texts)
        candidates = self._candidates(block, words)
        for text_index, text_rows in groups(candidates[:, 0]):
            decoded = texts[text_index].as_py().decode(errors="replace")
            for item_index, item_rows in groups(candidates[text_rows, 1]):
                matches = []
                for low, high in candidates[text_rows[item_rows], 2:].tolist():
                    for match in self._matches(
                        block, item_index, decoded, words, low, high
                    ):
                        span = (
                            words.starts[low + match.start],
                            words.ends[low + match.stop - 1],
                        )
                        matches.append((match.lcs_ratio, match.answer_found, *span))
                if matches:
                    yield text_index, (
                        block.item(item_index, self.rule.closing_words).item_id,
                        *max(matches),
                    )

    def _leaks(self, texts: pa.Array) -> list[list[tuple]]:
        leaks = [[] for _ in range(len(texts))]
        for block in map(read_block, self.blocks):
            for text_slice in iter_text_slices(texts):
                for text_index, leak in self._verified(block, texts[text_slice]):
                    leaks[text_slice.start + text_index].append(leak)
        return leaks

    def leaks(self, text: Column | str = "text") -> Column:
        """Return the items found anywhere in a text, as a ``LEAK_SCHEMA`` array sorted by item.

        ``start`` and ``stop`` are zero-based character offsets enclosing the best window's shared
        words; ties go to the last window. ``lcs_ratio`` is relative to the whole item, so it can be
        small for an excerpt.

        The array is empty for a null or empty text, or if the benchmark is empty. An item without
        words matches nothing, a null item id is reported as null, and duplicate items count once.
        Duplicate texts get the same result.
        """
        return F.array_sort(
            map_texts(self._leaks, text, f"ARRAY<{LEAK_SCHEMA}>", SEARCH_BYTES)
        )


def _count_shared_terms(
    block: ItemBlock, words: Words, item: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Count the terms each item shares with its word range, an upper bound on the LCS length."""
    n_words = len(words.hashes)
    postings = np.sort(hashes_to_terms(words.hashes) * n_words + np.arange(n_words))
    postings = np.append(postings, NUM_TERMS * n_words)
    terms, repeats = block.terms
    sizes = np.diff(block.word_offsets)[item]
    shared_counts = np.empty(len(item))
    for start, stop in iter_chunk_ranges(sizes_to_offsets(sizes), _WORD_BATCH_SIZE):
        row, position = segment_ids_and_positions(sizes[start:stop])
        word_index = block.word_offsets[item[start:stop]][row] + position
        term_base = terms[word_index] * n_words
        # An item's nth occurrence of a term counts only if the range has at least n occurrences.
        posting_index = (
            np.searchsorted(postings, term_base + low[start:stop][row])
            + repeats[word_index]
        )
        in_range = (
            postings.take(posting_index, mode="clip")
            < term_base + high[start:stop][row]
        )
        shared_counts[start:stop] = np.bincount(row, in_range)
    return shared_counts
