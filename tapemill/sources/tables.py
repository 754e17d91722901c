"""Store table definitions: schema, primary key, partition layout and TTL."""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapemill import schemas
from tapemill.functions.clock import MINUTE, MINUTES_PER_DAY, period_index

_EPOCH = date(1970, 1, 1)

# The number of trailing minutes in a write that a stream's next trigger is likely to update.
_OPEN_MINUTES = 2


@dataclass(frozen=True)
class TimeLayout:
    """Partitioning by UTC date, subpartitioned into slices so that an upsert need not rewrite a full day.

    A row's *position* (see :meth:`place`) is its minute since the epoch. A slice is named after its
    starting minute of the day and extends to the next slice, so rows can be located from directory names
    alone. A write creates slices of at most ``minutes`` and splits them at the bounds of the updated range.
    This isolates a stream's open minutes in their own slices, regardless of how much other data is stored.
    """

    column: str
    minutes: int
    partition_columns: ClassVar[tuple[str, ...]] = ("bucket_date", "slice")

    def __post_init__(self) -> None:
        if not 1 <= self.minutes <= MINUTES_PER_DAY:
            raise ValueError(
                f"a slice lasts from 1 to {MINUTES_PER_DAY} minutes, not {self.minutes}"
            )

    def place(self) -> Column:
        return period_index(self.column, MINUTE)

    def locate(self, pos: int) -> tuple[str, int]:
        """Return the date partition directory for a position and its minute offset within that date."""
        day, minute = divmod(pos, MINUTES_PER_DAY)
        return f"bucket_date={_EPOCH + timedelta(days=day)}", minute

    def holder(self, pos: int, starts: Sequence[int]) -> int | None:
        """Return the start of the slice that covers ``pos``, or ``None``. ``starts`` must be sorted."""
        index = bisect_right(starts, pos) - 1
        return (
            starts[index]
            if index >= 0 and starts[index] // MINUTES_PER_DAY == pos // MINUTES_PER_DAY
            else None
        )

    def wanted_start(self, pos: int, updated_range: range) -> int:
        """Return the preferred slice start for ``pos`` after a write to the positions in ``updated_range``."""
        bounds = (
            updated_range.start,
            updated_range[-_OPEN_MINUTES:].start,
            updated_range.stop,
        )
        return max(
            [
                pos - pos % MINUTES_PER_DAY % self.minutes,
                *(bound for bound in bounds if bound <= pos),
            ]
        )


@dataclass(frozen=True)
class HashLayout:
    """Hash partitioning into a fixed number of slices, for tables with no date. A row's position is its slice."""

    column: str
    slices: int
    partition_columns: ClassVar[tuple[str, ...]] = ("slice",)

    def place(self) -> Column:
        return F.pmod(F.xxhash64(self.column), F.lit(self.slices))

    def locate(self, pos: int) -> tuple[str, int]:
        return "", pos

    def holder(self, pos: int, starts: Sequence[int]) -> int | None:
        return pos if pos in starts else None

    def wanted_start(self, pos: int, updated_range: range) -> int:
        return pos


def assign_slice_starts(
    layout: TimeLayout | HashLayout,
    positions: Iterable[int],
    covering_starts: Sequence[int],
    updated_range: range,
) -> dict[int, int]:
    """Map each position to its target slice start. Covering slices keep their first rows, so none becomes empty."""
    starts, prev_pos = {}, None
    for pos in sorted(positions):
        current_start = layout.holder(pos, covering_starts)
        preferred_start = layout.wanted_start(pos, updated_range)
        if current_start is not None and (prev_pos is None or prev_pos < current_start):
            starts[pos] = current_start
        else:
            starts[pos] = (
                starts[prev_pos]
                if prev_pos is not None and preferred_start <= prev_pos
                else preferred_start
            )
        prev_pos = pos
    return starts


@dataclass(frozen=True)
class TableSpec:
    """The definition of a store table."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    layout: TimeLayout | HashLayout
    time_to_live: timedelta | None = None


_BAR_KEY = ("symbol", "window_start")
_MINUTE_LAYOUT = TimeLayout("window_start", 240)

TRADES_RAW = TableSpec(
    "trades_raw",
    schemas.RAW_TRADE,
    ("symbol", "event_time", "key"),
    TimeLayout("event_time", 30),
    timedelta(days=1),
)
BARS_1S = TableSpec(
    "bars_1s", schemas.BAR, _BAR_KEY, TimeLayout("window_start", 30), timedelta(days=7)
)
BARS_1M = TableSpec(
    "bars_1m", schemas.MINUTE_BAR, _BAR_KEY, _MINUTE_LAYOUT, timedelta(days=30)
)
INDICATORS_1M = TableSpec(
    "indicators_1m", schemas.INDICATOR, _BAR_KEY, _MINUTE_LAYOUT, timedelta(days=30)
)
SIGNALS = TableSpec(
    "signals", schemas.SIGNAL, ("symbol", "ts"), TimeLayout("ts", MINUTES_PER_DAY)
)
SLIDING_VWAP = TableSpec(
    "sliding_vwap", schemas.SLIDING_WINDOW, _BAR_KEY, _MINUTE_LAYOUT, timedelta(days=30)
)
LAST_TRADES = TableSpec(
    "last_trades", schemas.LAST_TRADE, ("symbol",), HashLayout("symbol", 8)
)

TABLES = {
    spec.name: spec
    for spec in (
        TRADES_RAW,
        BARS_1S,
        BARS_1M,
        INDICATORS_1M,
        SIGNALS,
        SLIDING_VWAP,
        LAST_TRADES,
    )
}
