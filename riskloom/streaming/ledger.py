"""Streaming event ingestion: exactly-once appends and upserts of each customer's latest record."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskloom.session import run_concurrently
from riskloom.sources import folders
from riskloom.sources.datasets import KeyedTable, get_latest_records
from riskloom.sources.replay import Replay
from riskloom.streaming.deduplicate import deduplicate_stream

HAS_REQUIRED_FIELDS = "cust_id IS NOT NULL AND event_tm IS NOT NULL"
# Each file holds one date's rows for a range of 2^20 IDs, which limits both file count and size.
ID_RUN_BITS = 20


def _append_deduplicated(
    events: DataFrame, id_col: str, path: str, *partition_by: str
) -> DataStreamWriter:
    """Return a writer that deduplicates events by ``id_col`` and appends them as Parquet.

    Spark's file sink logs the files each micro-batch wrote, so readers never see a batch twice.
    """
    deduplicated_df = deduplicate_stream(events, [id_col]).withColumn(
        "event_dt", F.expr("date(event_tm)")
    )
    repartitioned_df = deduplicated_df.repartition(
        *partition_by, F.shiftright(id_col, ID_RUN_BITS)
    )
    return (
        repartitioned_df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )


def land(events: DataFrame, id_col: str, path: str) -> DataStreamWriter:
    """Append deduplicated events that have a customer and timestamp to a date-partitioned table."""
    return _append_deduplicated(
        events.filter(HAS_REQUIRED_FIELDS), id_col, path, "event_dt"
    )


def quarantine(events: DataFrame, id_col: str, path: str) -> DataStreamWriter:
    """Append deduplicated invalid events, with a ``status`` column identifying the missing field."""
    status = F.expr("IF(cust_id IS NULL, 'no_customer', 'no_time') AS status")
    return _append_deduplicated(
        events.filter(f"NOT ({HAS_REQUIRED_FIELDS})").select("*", status), id_col, path
    )


def upsert_latest_records(events: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert the latest record for each key in every micro-batch.

    Records are ordered by the table's ``newest`` columns, so a late-arriving older record never
    overwrites a newer one.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(get_latest_records(batch_df, table.keys, table.newest), batch_id)

    return events.writeStream.foreachBatch(upsert_batch)


def stream_txn_landing(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    state_partitions: int = 0,
) -> DataFrame:
    """Ingest each transaction exactly once, quarantining those missing a customer or timestamp.

    Returns the stored rows aggregated by status and date.
    """
    workdir = workdir or folders.create_work_folder(spark, "stream-landing")
    source = Replay(spark, data_dir, "txn_events", workdir, state_partitions)

    def run_and_read(build_writer, name: str) -> DataFrame:
        path = folders.join(workdir, name)
        source.run(partial(build_writer, id_col="txn_id", path=path), name)
        return spark.read.schema(
            f"{source.schema}, status STRING, event_dt DATE"
        ).parquet(path)

    stream_jobs = [
        partial(run_and_read, land, "events"),
        partial(run_and_read, quarantine, "quarantine"),
    ]
    landed_df, quarantined_df = run_concurrently(spark, stream_jobs)
    return (
        landed_df.withColumn("status", F.lit("landed"))
        .unionByName(quarantined_df)
        .groupBy("status", "event_dt")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("cust_id").alias("n_customers"),
            F.sum("txt_amt").alias("sum_txt_amt"),
        )
    )


def stream_latest_balance(
    spark: SparkSession, data_dir: str, workdir: str | None = None
) -> DataFrame:
    """Maintain each borrower's latest principal balance from out-of-order loan events."""
    workdir = workdir or folders.create_work_folder(spark, "stream-balances")
    path = folders.join(workdir, "balances")
    table = KeyedTable(spark, path, ["cust_id"], newest=["event_tm", "event_id"])

    def build_writer(events: DataFrame) -> DataStreamWriter:
        balances_df = events.select(
            "cust_id", "event_id", "loan_id", "event_tm", "prncp_bal"
        )
        return upsert_latest_records(
            balances_df.dropna(subset=["cust_id", "event_tm"]), table
        )

    Replay(spark, data_dir, "loan_events", workdir).run(build_writer)
    return table.read()
