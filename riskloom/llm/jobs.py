"""Batch jobs that run each corpus operator over its full standard input table.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``quality``,
``toxic``), ``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import packing, warc
from riskloom.llm.decontamination import ContaminationDetector
from riskloom.llm.exact_dedup import mark_exact_duplicates
from riskloom.llm.language import LanguageModel
from riskloom.llm.line_dedup import LineIndex, remove_common_lines
from riskloom.llm.quality import QualityModel
from riskloom.llm.simhash import assign_near_duplicate_groups
from riskloom.llm.suffix_dedup import remove_repeated_passages
from riskloom.llm.toxicity import ToxicityModel
from riskloom.sources.folders import create_work_folder
from riskloom.sources.tables import read_table

SEQUENCE_TOKENS = 2048
# Classifiers predict label 1 for scores at or above this threshold.
THRESHOLD = 0.3


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(folds: int, fold: int) -> Column:
    """Flag rows in ``fold``, by the CRC-32 of ``doc_id`` as a string. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _load_training_labels(
    spark: SparkSession, data_dir: str, name: str, unseen: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~unseen)
    return labels.select("doc_id", F.col(name).alias("label"))


def _classify_documents(docs: DataFrame, unseen: Column, score: Column) -> DataFrame:
    scored_df = docs.select("doc_id", unseen, score.alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def archive_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to seekable WARC bundles, read them back and return per-record metadata."""
    folder = folder or create_work_folder(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), folder)
    records_df = warc.read_archive(spark, folder).select(
        "record_id",
        "refers_to_record",
        "record_type",
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    return warc.resolve_revisits(
        records_df, "page_id", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        F.coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "original.payload_digest").alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the document to keep."""
    marked_df = mark_exact_duplicates(read_table(spark, data_dir, "documents"))
    return marked_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 75% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(
        docs, _load_training_labels(spark, data_dir, "toxic", held_out(4, 2))
    )
    return _classify_documents(docs, held_out(4, 2), model.assess()["score"])


def common_lines(
    spark: SparkSession, data_dir: str, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Return each document's count of dropped boilerplate lines and the remaining text's digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduped_df = remove_common_lines(docs, LineIndex.build(docs, min_chars, min_docs))
    text_digest = F.sha2("row.text", 256).alias("kept_sha256")
    return deduped_df.select("row.doc_id", "n_lines", "n_dropped", text_digest)


def build_packed_pieces(
    docs: DataFrame, tokenizer_file: str, with_ids: bool
) -> DataFrame:
    """Tokenise and pack ``docs``, returning each piece's token id checksum and sequence position."""
    pieces = packing.tokenize_and_split(docs, tokenizer_file, SEQUENCE_TOKENS)
    token_id_cols = ["ids"] if with_ids else []
    metadata_cols = "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        *metadata_cols, "draw", *token_id_cols
    )
    num_groups = packing.estimate_group_count(docs, SEQUENCE_TOKENS)
    packed_df = packing.pack_pieces(pieces, num_groups, SEQUENCE_TOKENS)
    return packed_df.select(*metadata_cols, "sequence_id", "offset", *token_id_cols)


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the position of each tokenised document piece in the packed 2,048-token sequences."""
    docs = read_table(spark, data_dir, "documents")
    return build_packed_pieces(
        docs, tokenizer_file or default_tokenizer(), with_ids=False
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 100
) -> DataFrame:
    """Return each document's count of bytes that repeat earlier text and the remainder's digest."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_bytes
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, matched items and highest LCS ratio."""
    docs = read_table(spark, data_dir, "documents")
    detector = ContaminationDetector.fit(docs, read_table(spark, data_dir, "benchmark"))
    return docs.select("doc_id", detector.leaks().alias("leaks")).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.coalesce(F.array_max("leaks.lcs_ratio"), F.lit(0.0)).alias("lcs_ratio"),
        F.array_contains("leaks.answer_found", True).alias("answer_found"),
        F.col("leaks.item_id").alias("item_ids"),
    )


def quality_model(spark: SparkSession, data_dir: str, unseen: Column) -> QualityModel:
    """Fit the quality classifier on the standard tables, holding out labels matching ``unseen``."""
    labels = _load_training_labels(spark, data_dir, "quality", unseen)
    return QualityModel.fit(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 80% of the labels."""
    model = quality_model(spark, data_dir, held_out(5, 0))
    return _classify_documents(
        read_table(spark, data_dir, "documents"), held_out(5, 0), model.score()
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = LanguageModel.fit(docs.filter(~held_out(4, 2)))
    predictions_df = docs.select(
        "doc_id", held_out(4, 2), model.predict().alias("found")
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def near_copies(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups_df = assign_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
