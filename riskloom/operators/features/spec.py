"""Feature table specifications, with presets for repayments and transactions."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

# Lookback window lengths in days, and the default maximum length.
WINDOWS = (7, 30, 60, 90, 180, 365)
MAX_WINDOW = 366

STATISTICS = ("min", "max", "sum", "avg", "stddev", "count")
# Added to a ratio's denominator, so that 0 / 0 is 0.
RATIO_EPSILON = 1e-10
# The recency score of an event on the observation date.
RECENCY_SCALE = 366
RECENCY_FEATURE = "event_tm_last_interval_transform"

AS_OF_COL = "prt_dt"
WINDOW_COL = "window_days"


class Difference(NamedTuple):
    """An amount derived for each event: ``due - paid``."""

    name: str
    due: str
    paid: str


class Ratio(NamedTuple):
    """The quotient of two window statistics, such as ``sum_a`` and ``sum_b``."""

    name: str
    numerator: str
    denominator: str


def period_name(window: int | None) -> str:
    """Return the column suffix for a period, such as ``30Days``, or ``AllDays`` for all history."""
    return "AllDays" if window is None else f"{window}Days"


@dataclass(frozen=True)
class FeatureSpec:
    """Specification of the features computed from one event table.

    A window of ``w`` days runs from ``w`` days before the observation date up to 00:00 on that
    date, inclusive at both ends.

    :param prefix: the prefix of every feature name, as in ``loan_min_real_prncp_7Days``
    :param amounts: source or derived columns aggregated with each of the ``statistics`` per window
    :param distinct: columns whose distinct values are counted per window
    :param latest: columns whose value on the latest event is used as a feature, even if null
    :param entity: the ID column of the entity that features are computed for
    :param segments: additional grouping columns; null is treated as its own segment
    :param tiebreak: the column that breaks timestamp ties when selecting the latest event; if
        unset, ties are broken by the values themselves
    :param date_partition: the event date partition column, used for partition pruning
    :param whole_day: also include events after 00:00 on the observation date
    :param recency: ``elapsed`` scores ``366 / (1 + days since the latest event)``. ``signed``
        counts those days as negative, so it is undefined for the day before the observation date.
    :param fill: the fill value for missing and undefined features; ``None`` leaves them null
    :param keep_decimals: keep minima, maxima and sums in window blocks as decimals, at a few
        times the cost
    """

    prefix: str
    amounts: tuple[str, ...] = ()
    statistics: tuple[str, ...] = ()
    differences: tuple[Difference, ...] = ()
    distinct: tuple[str, ...] = ()
    ratios: tuple[Ratio, ...] = ()
    latest: tuple[str, ...] = ()
    entity: str = "cust_id"
    segments: tuple[str, ...] = ()
    time: str = "event_tm"
    tiebreak: str | None = None
    date_partition: str | None = "event_dt"
    windows: tuple[int, ...] = WINDOWS
    whole_day: bool = False
    recency: Literal["signed", "elapsed"] = "signed"
    fill: float | None = 0.0
    keep_decimals: bool = False

    def __post_init__(self) -> None:
        if unknown := set(self.statistics) - set(STATISTICS):
            raise ValueError(
                f"unknown statistics {sorted(unknown)}; choose from {STATISTICS}"
            )
        if (
            list(self.windows) != sorted(set(self.windows))
            or min(self.windows, default=0) < 0
        ):
            raise ValueError("windows must be rising numbers of days")
        if self.recency not in ("signed", "elapsed"):
            raise ValueError("recency must be 'signed' or 'elapsed'")

    def resolve(
        self, columns: Iterable[str], max_window: int | None = None
    ) -> FeatureSpec:
        """Return a spec limited to features ``columns`` supports and windows up to ``max_window``."""
        source_cols = set(columns)
        if missing := [
            name for name in (*self.keys, self.time) if name not in source_cols
        ]:
            raise ValueError(f"the events lack the columns {missing}")
        differences = tuple(
            d for d in self.differences if {d.due, d.paid} <= source_cols
        )
        available_cols = source_cols | {difference.name for difference in differences}
        amounts = tuple(name for name in self.amounts if name in available_cols)
        stat_names = {
            f"{statistic}_{amount}"
            for amount in amounts
            for statistic in self.statistics
        }
        return replace(
            self,
            amounts=amounts,
            differences=differences,
            distinct=tuple(
                name for name in self.distinct if name in source_cols - set(self.keys)
            ),
            ratios=tuple(
                r for r in self.ratios if {r.numerator, r.denominator} <= stat_names
            ),
            latest=tuple(name for name in self.latest if name in available_cols),
            tiebreak=self.tiebreak if self.tiebreak in source_cols else None,
            date_partition=(
                self.date_partition if self.date_partition in source_cols else None
            ),
            windows=tuple(
                w for w in self.windows if max_window is None or w <= max_window
            ),
        )

    @property
    def keys(self) -> list[str]:
        return [self.entity, *self.segments]

    @property
    def input_columns(self) -> list[str]:
        """The source and derived columns that the features are computed from."""
        ordering_cols = self.time, self.tiebreak, self.date_partition
        columns = (
            *self.keys,
            *ordering_cols,
            *self.amounts,
            *self.distinct,
            *self.latest,
        )
        return list(dict.fromkeys(filter(None, columns)))

    @property
    def longest_window(self) -> int:
        return max(self.windows, default=0)

    @property
    def amount_statistics(self) -> dict[str, tuple[str, str]]:
        """A mapping from names such as ``min_real_prncp`` to ``(statistic, amount)`` pairs."""
        return {
            f"{s}_{amount}": (s, amount)
            for amount in self.amounts
            for s in self.statistics
        }

    @property
    def distinct_counts(self) -> list[str]:
        return [f"unique_{name}" for name in self.distinct]

    @property
    def window_statistics(self) -> list[str]:
        """The names of the statistics computed for every window, in output order."""
        return [
            *self.amount_statistics,
            *self.distinct_counts,
            *(r.name for r in self.ratios),
        ]

    @property
    def count_statistics(self) -> list[str]:
        """The names of the integer-valued window statistics; all others are doubles."""
        counts = [
            name for name, (s, _) in self.amount_statistics.items() if s == "count"
        ]
        return counts + self.distinct_counts

    @property
    def history_statistics(self) -> list[str]:
        """The names of the statistics derived from the latest event, regardless of its age."""
        return [*(f"last_{name}" for name in self.latest), RECENCY_FEATURE]

    def feature_name(self, statistic: str, window: int | None) -> str:
        return f"{self.prefix}_{statistic}_{period_name(window)}"

    @property
    def feature_names(self) -> list[str]:
        """The wide table's feature columns, ordered by window with all-history features last."""
        window_cols = [
            self.feature_name(s, w)
            for w in self.windows
            for s in self.window_statistics
        ]
        return window_cols + [
            self.feature_name(s, None) for s in self.history_statistics
        ]


# Ledger columns: shld = due, real = paid, unpay = shortfall, prncp = principal,
# intrst = interest, pent = penalty, bal = balance.
LOAN_SPEC = FeatureSpec(
    prefix="loan",
    amounts=(
        "real_prncp",
        "real_intrst",
        "real_pent_intrst",
        "real_total",
        "shld_prncp",
        "shld_intrst",
        "shld_pent_intrst",
        "unpay_prncp",
        "unpay_intrst",
        "unpay_pent_intrst",
        "prncp_bal",
    ),
    statistics=("min", "max", "sum"),
    differences=(
        Difference("unpay_prncp", "shld_prncp", "real_prncp"),
        Difference("unpay_intrst", "shld_intrst", "real_intrst"),
        Difference("unpay_pent_intrst", "shld_pent_intrst", "real_pent_intrst"),
    ),
    distinct=("loan_id",),
    ratios=(
        Ratio("prncp_bal_ratio", "min_prncp_bal", "max_prncp_bal"),
        Ratio("intrst_total_ratio", "sum_real_intrst", "sum_real_total"),
    ),
    latest=("prncp_bal",),
    tiebreak="event_id",
)

TRANSACTION_SPEC = FeatureSpec(
    prefix="txn",
    amounts=("txt_amt",),
    statistics=("max", "min", "sum", "avg", "stddev", "count"),
    latest=("txt_amt",),
    tiebreak="txn_id",
)
