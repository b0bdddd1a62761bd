"""Five-stage checkpointed pipeline from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the standard
tables, and processes the full output of the previous stage. All but the last preserve the input
columns, whatever their names. Every stage handles texts of any length without truncation and
returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import jobs
from riskloom.llm.decontamination import ContaminationDetector
from riskloom.llm.line_dedup import LineIndex, remove_common_lines
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.sources import folders
from riskloom.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose quality score is at or above the threshold.

    The classifier is trained on the labelled documents in ``sf_dir``. Null texts and texts without
    words are dropped. The score depends only on the text, so duplicate rows get the same result.
    """
    model = jobs.quality_model(spark, sf_dir, jobs.held_out(5, 0))
    return docs.filter(model.score() >= jobs.THRESHOLD)


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five rows, keeping them in the largest ``doc_id``'s rows.

    No rows are dropped, and ``n_chars`` is recomputed. A null text becomes empty, and null ids have
    the lowest priority.
    """
    stripped_df = remove_common_lines(docs, LineIndex.build(docs)).select("row.*")
    if "n_chars" not in docs.columns:
        return stripped_df
    return stripped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` from each SimHash near-duplicate cluster.

    Null and blank texts form one cluster, as do duplicate rows. Null ids have the lowest priority.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that copy or paraphrase an item of the benchmark in ``sf_dir``.

    Null and empty texts are kept. Detection depends only on the text, so duplicate rows get the
    same result.
    """
    detector = ContaminationDetector.fit(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.filter(F.size(detector.leaks()) == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and its position in a sequence.

    A null or empty text yields only the end token. Rows with null or duplicate ids are all packed.
    """
    return jobs.build_packed_pieces(docs, jobs.default_tokenizer(), with_ids=True)


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", strip_common_lines),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, workdir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each output as Parquet for the next stage.

    :param workdir: the checkpoint directory. Rerun with the same one to resume after an
        interruption; completed stages are skipped.
    """
    workdir = workdir or folders.create_work_folder(spark, "corpus")
    folders.record_or_verify_settings(
        spark, folders.join(workdir, "pipeline.json"), {"tables": str(sf_dir)}
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = folders.join(workdir, name)
        attempt_paths = [
            folders.join(stage_dir, entry)
            for entry in folders.list_folder(spark, stage_dir)
        ]
        output_path = next(
            (path for path in attempt_paths if folders.is_write_complete(spark, path)),
            None,
        )
        if output_path is None:
            output_path = folders.join(stage_dir, f"attempt-{len(attempt_paths)}")
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
