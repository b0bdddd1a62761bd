"""Helpers for reading the standard input tables and creating small local DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.sources import folders

# Streaming sources need explicit schemas, as there may be no files to infer them from yet.
STREAM_SCHEMAS = {
    "txn_events": """
        txn_id BIGINT, cust_id BIGINT, event_tm TIMESTAMP_NTZ, txt_amt DECIMAL(18,4),
        txn_type STRING, memo STRING, posted_tm TIMESTAMP_NTZ""",
    "loan_events": """
        event_id BIGINT, cust_id BIGINT, loan_id BIGINT, event_tm DATE,
        shld_prncp DECIMAL(18,4), real_prncp DECIMAL(18,4),
        shld_intrst DECIMAL(18,4), real_intrst DECIMAL(18,4),
        shld_pent_intrst DECIMAL(18,4), real_pent_intrst DECIMAL(18,4),
        real_total DECIMAL(18,4), prncp_bal DECIMAL(18,4), posted_tm TIMESTAMP_NTZ""",
    "model_test": """
        id BIGINT, branch STRING, age INT, tenure_months INT, income DOUBLE, loan_amt DOUBLE,
        debt_ratio DOUBLE, utilization DOUBLE, avg_balance DOUBLE, late_count INT, idle_days INT,
        has_mortgage INT, form_version INT, ext_score_a DOUBLE, ext_score_b DOUBLE,
        ext_score_c DOUBLE, label INT""",
    "bills": """
        bill_id BIGINT, total_bill DOUBLE, tip DOUBLE, sex STRING, smoker STRING,
        bill_day STRING, meal_time STRING, n_guests INT""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, ``<name>.parquet``, which may be a file or a folder."""
    return folders.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table. The schema is inferred because optional columns may be absent."""
    return spark.read.parquet(table_path(data_dir, name))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows as a local relation, so Spark knows its size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
