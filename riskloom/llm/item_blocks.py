"""A benchmark's items with their latent vectors, as blocks on shared storage.

Tasks embed and write the blocks, and tasks read them back a few at a time. No machine has to hold
the benchmark, however large it is.
"""

from __future__ import annotations

import io
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import files, latent
from riskloom.llm.arrays import run_offsets, segment_ids_and_positions
from riskloom.llm.overlap import BenchmarkItem, hash_symbols
from riskloom.llm.passages import Passages, hashes_to_terms
from riskloom.llm.texts import Words
from riskloom.llm.word_runs import NGramIndex
from riskloom.sources import folders

# A worker keeps this many blocks in memory between batches.
MAX_CACHED_BLOCKS = 4


@dataclass(frozen=True)
class ItemBlock:
    """Some items, and for each of their passages its item, its unit vector and its length."""

    ids: np.ndarray
    has_id: np.ndarray
    words: np.ndarray
    word_offsets: np.ndarray
    answers: np.ndarray
    answer_offsets: np.ndarray
    # How many of each item's words are its question, and a hash of the symbols between those.
    question_words: np.ndarray
    symbols: np.ndarray
    item_of: np.ndarray
    directions: np.ndarray
    lengths: np.ndarray
    _unpacked: dict[tuple[int, int], BenchmarkItem] = field(default_factory=dict)
    _runs: dict[int, NGramIndex] = field(default_factory=dict)

    def __len__(self) -> int:
        return len(self.ids)

    @cached_property
    def terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Each item's terms, sorted, and for each how often it came before in that item."""
        item, _ = segment_ids_and_positions(np.diff(self.word_offsets))
        cells = np.sort(item * latent.NUM_TERMS + hashes_to_terms(self.words))
        return (
            cells % latent.NUM_TERMS,
            segment_ids_and_positions(np.diff(run_offsets(cells)))[1],
        )

    def runs(self, run_words: int) -> NGramIndex:
        """The index of the items' runs of so many words."""
        if run_words not in self._runs:
            self._runs[run_words] = NGramIndex.of(
                self.words, self.word_offsets, run_words
            )
        return self._runs[run_words]

    def item(self, number: int, closing_words: int) -> BenchmarkItem:
        """One of the items. If it came without an answer, its ``closing_words`` are the answer."""
        if (number, closing_words) not in self._unpacked:
            words = self.words[slice(*self.word_offsets[number : number + 2])].tolist()
            answer = self.answers[
                slice(*self.answer_offsets[number : number + 2])
            ].tolist()
            answer = answer or words[max(0, len(words) - closing_words) :]
            item_id = int(self.ids[number]) if self.has_id[number] else None
            self._unpacked[number, closing_words] = BenchmarkItem(
                item_id, tuple(words), tuple(answer)
            )
        return self._unpacked[number, closing_words]


def _serialize_block(items: pa.Table, term_vectors: np.ndarray) -> bytes:
    texts, answers = (
        Words.of(items[name].combine_chunks()) for name in ("text", "answer")
    )
    passages = Passages.of(texts)
    vectors = passages.vectors(term_vectors)
    asked = items["question_words"].to_numpy()
    first = texts.offsets[:-1]
    spans = zip(
        items["text"].to_pylist(), texts.starts[first], texts.ends[first + asked - 1]
    )
    symbols = [
        hash_symbols(text.decode(errors="replace")[start:stop])
        for text, start, stop in spans
    ]
    content = io.BytesIO()
    np.savez(
        content,
        ids=items["item_id"].fill_null(0).to_numpy(),
        has_id=items["item_id"].is_valid().to_numpy(),
        words=texts.hashes,
        word_offsets=texts.offsets,
        answers=answers.hashes,
        answer_offsets=answers.offsets,
        question_words=asked,
        symbols=symbols,
        item_of=passages.text,
        directions=latent.l2_normalize(vectors),
        lengths=np.linalg.norm(vectors, axis=1),
    )
    return content.getvalue()


def write_blocks(
    items: DataFrame, term_vectors: Broadcast, blocks: int
) -> tuple[str, ...]:
    """Deal items (``item_id``, ``text``, ``answer``) into blocks, and return the files written.

    Every text must begin with its ``question_words``, one at least. A block that gets no item is
    not written.
    """
    if not blocks:
        return ()
    folder = folders.create_work_folder(items.sparkSession, "benchmark")

    def write(own: pa.Table) -> pa.Table:
        uri = folders.join(folder, f"{own['block'][0]}.npz")
        files.publish(uri, _serialize_block(own, term_vectors.value))
        return pa.table({"uri": [uri]})

    written = (
        items.withColumn(
            "block", F.pmod(F.xxhash64(*items.columns), F.lit(blocks)).cast("int")
        )
        .repartitionById(blocks, "block")
        .groupBy("block")
        .applyInArrow(write, "uri STRING")
    )
    return tuple(sorted(written.toArrow()["uri"].to_pylist()))


@lru_cache(MAX_CACHED_BLOCKS)
def read_block(uri: str) -> ItemBlock:
    """One of the blocks that :func:`write_blocks` wrote."""
    with files.open_file(uri) as file:
        return ItemBlock(**np.load(io.BytesIO(file.read())))
