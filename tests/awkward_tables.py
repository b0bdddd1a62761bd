"""Small synthetic input tables for testing edge cases.

The data covers nulls, NaN, infinities, ties and events on window boundaries. Most tables are also
skewed: one hot key or one duplicated row accounts for a third of the rows.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import data_dir

NAN, INF = float("nan"), float("inf")
TODAY = datetime(2024, 6, 30)
BOUNDARY_AGES_DAYS = (
    -1,
    0,
    1,
    2,
    7,
    8,
    30,
    31,
    60,
    61,
    90,
    91,
    92,
    180,
    181,
    365,
    366,
    500,
)
SKEWED_CUSTOMER_ID = 6_000_000_001


class _EdgeCaseRowGenerator(random.Random):
    def maybe(self, value, *edge_cases):
        """Return ``value``, or with 12% probability either null or one of ``edge_cases``."""
        return self.choice([None, *edge_cases]) if self.random() < 0.12 else value

    def customer(self) -> int:
        return SKEWED_CUSTOMER_ID + (
            0 if self.random() < 1 / 3 else self.randrange(1, 50)
        )

    def moment(self) -> datetime:
        age_days = (
            self.choice(BOUNDARY_AGES_DAYS)
            if self.random() < 0.6
            else self.randrange(-20, 420)
        )
        offset_us = self.choice([0, 0, 1, -1, 12 * 3600 * 10**6])
        return TODAY - timedelta(days=age_days) + timedelta(microseconds=offset_us)

    def posted(self) -> datetime:
        return TODAY + timedelta(hours=self.choice([-900, -5, -5, -1, 6, 6, 6, 7]))

    def amount(self, scale: int = 4) -> Decimal | None:
        unscaled = self.choice([0, 1000, 1000, -1000, 2000, self.randrange(10**9)])
        return self.maybe(Decimal(unscaled).scaleb(-scale))

    def reading(self, value: float) -> float | None:
        return self.maybe(value, NAN, INF, -INF, -0.0)

    def with_copies(self, rows: list, heavy: bool = False) -> list:
        rows = (
            rows
            + self.choices(rows, k=len(rows) // 10)
            + [rows[0]] * (heavy * len(rows) // 2)
        )
        self.shuffle(rows)
        return rows

    def txn_events(self) -> list:
        rows = [
            (
                0,
                SKEWED_CUSTOMER_ID + 3,
                TODAY,
                Decimal("1234567.8901"),
                "fee",
                None,
                TODAY,
            )
        ]
        for txn_id in range(1, 500):
            txn_type = self.maybe(self.choice(["payment", "fee"]), "FEE", "fee ")
            memo = self.choice([None, "", "línea\n二"])
            cust_id = self.maybe(self.customer())
            event_time = self.maybe(self.moment())
            rows.append(
                (
                    txn_id,
                    cust_id,
                    event_time,
                    self.amount(),
                    txn_type,
                    memo,
                    self.posted(),
                )
            )
        return self.with_copies(rows, heavy=True)

    def loan_events(self) -> list:
        rows = []
        for event_id in range(500):
            cust_id = self.maybe(self.customer())
            loan_id = self.maybe(self.randrange(60))
            amounts = [self.amount() for _ in range(8)]
            event_date = self.maybe(self.moment().date())
            rows.append(
                (event_id, cust_id, loan_id, event_date, *amounts, self.posted())
            )
        return self.with_copies(rows)

    def legacy_repayments(self) -> list:
        rows = []
        for _ in range(300):
            day = self.moment().date().isoformat()
            # Deliberately malformed dates; only the space-padded one can be parsed.
            malformed = [
                f" {day}  ",
                f"{day}\n",
                f"\t{day}",
                f"{day} 00:00",
                "2024-6-3",
                "2024-02-30",
            ]
            raw_date = (
                self.choice([*malformed, "", None, "20240630"])
                if self.random() < 0.3
                else day
            )
            loan_id = self.maybe(self.choice(["HP-1", "HP-2", "HP-3"]), "hp-1", "HP-1 ")
            amounts = [self.amount(2) for _ in range(4)]
            rows.append((self.maybe(self.customer()), loan_id, raw_date, *amounts))
        return self.with_copies(rows)

    def cohort(self) -> list:
        cust_ids = [SKEWED_CUSTOMER_ID + n for n in range(55) if n % 5 != 4]
        return self.with_copies(
            [(cust_id, TODAY.date()) for cust_id in cust_ids], heavy=True
        )

    def sample_runs(self) -> list:
        june, march = date(2024, 6, 30), date(2024, 3, 31)
        run_configs = [(june, 366), (june, 60), (march, 6), *[(march, 90)] * 6]
        return [(run_id, day, limit) for run_id, (day, limit) in enumerate(run_configs)]

    def sample_members(self) -> list:
        june, march = "2024-06-30", "2024-03-31"
        dates_by_run = {
            0: [june],
            1: [june],
            2: [march],
            3: [march],
            4: [march, june],
            5: [june],
        }
        dates_by_run |= {6: [None], 7: [march, None], 99: [june]}
        return [
            (self.customer(), dates[n % len(dates)], run_id)
            for run_id, dates in dates_by_run.items()
            for n in range(30)
        ]

    def outcomes(self) -> list:
        dates = [date(2023, 12, 31), date(2024, 3, 31), date(2024, 6, 30)]
        return [
            (
                self.customer() + self.choice([0, 9]),
                self.choice(dates),
                self.maybe(n % 3 // 2, 2),
            )
            for n in range(300)
        ]

    def applications(self, num_rows: int) -> list:
        rows = []
        for row_id in self.sample(range(10**6), num_rows):
            risk = self.random()
            branch = self.maybe(
                self.choice(["north", "north", "south"]), "NORTH", f"{row_id % 9}"
            )
            int_values = [
                self.maybe(self.randrange(limit)) for limit in (80, 99, 5, 700, 2)
            ]
            amounts = [
                self.reading(1e9 + self.gauss(0, 1)),
                self.reading(self.expovariate(1e-4)),
            ]
            amounts += [
                self.reading(risk),
                None,
                self.reading(self.choice([0.0, 0.0, 0.0, -5.0])),
            ]
            scores = [self.reading(round(risk, decimals)) for decimals in (3, 1, 0)]
            label = self.maybe(int(self.random() < risk), 2)
            form_version = self.maybe(3)
            rows.append(
                (
                    row_id,
                    branch,
                    *int_values[:2],
                    *amounts,
                    *int_values[2:],
                    form_version,
                    *scores,
                    label,
                )
            )
        return rows

    def model_train(self) -> list:
        return self.applications(900)

    def model_test(self) -> list:
        return self.applications(450)

    def vectors(self, dim: int, num_classes: int) -> list:
        rows = []
        for row_id in self.sample(range(10**6), 330):
            label = self.randrange(num_classes)
            # Integer coordinates produce many exact distance ties.
            vector = [float(self.randrange(4) + 2 * label) for _ in range(3)] + [
                1.0
            ] * (dim - 3)
            if self.random() < 1 / 3:
                vector = [2.0] * 3 + [1.0] * (dim - 3)
            invalid_vectors = [
                [],
                vector[1:],
                [*vector, 0.0],
                *([x, *vector[1:]] for x in (None, NAN, -INF)),
            ]
            rows.append(
                (
                    row_id,
                    self.maybe(vector, *invalid_vectors),
                    self.maybe(label, None, None, 7),
                )
            )
        return rows

    def measurements(self) -> list:
        return self.vectors(30, 2)

    def embeddings(self) -> list:
        return self.vectors(64, 4)

    def bills(self) -> list:
        rows = [(2, 20.0, 3.0, "f", "no", "sun", "dinner", 2)]
        for bill_id in [0, 1, *range(3, 500)]:
            total = self.choice([10.0, 20.0, 20.0, self.randrange(-20, 200) / 2])
            total = self.reading(total if bill_id % 40 else 900.0)
            tip = self.reading(self.randrange(40) / 4)
            sex = self.maybe("f", "m", "F")
            smoker = self.maybe("no", "yes", "yes", "no ")
            meal = self.maybe("café", "cafe\N{COMBINING ACUTE ACCENT}")
            rows.append(
                (
                    bill_id,
                    total,
                    tip,
                    sex,
                    smoker,
                    self.maybe("sun"),
                    meal,
                    self.maybe(2),
                )
            )
        rows.append((500, 7.0, 1.0, "m", "once", "mon", "lunch", 1))
        return self.with_copies(rows, heavy=True)


TABLES = (
    "txn_events loan_events legacy_repayments cohort sample_runs sample_members outcomes "
    "model_train model_test measurements embeddings bills"
).split()


def write_table(folder: Path, name: str, rows: list[tuple], files: int = 1) -> None:
    """Write rows as Parquet, using the schema of the supplied table with the same name."""
    schema = pq.read_schema(f"{data_dir('sf0.001')}/{name}.parquet").remove_metadata()
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir()
    for part in range(files):
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows[part::files]
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_dir / f"part-{part}.parquet"
        )


def write_edge_case_tables(folder: Path) -> None:
    for name in TABLES:
        write_table(folder, name, getattr(_EdgeCaseRowGenerator(name), name)(), files=3)
