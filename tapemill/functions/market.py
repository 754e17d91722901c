"""Market formulas shared by bars, indicators, signals and reports."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapemill.functions.numbers import shortest_text

# Valid ticker symbol format.
SYMBOL_PATTERN = r"\A[A-Z.\-]{1,20}\z"

_PARKINSON_SCALE = math.sqrt(4 * math.log(2))


def is_symbol(text: Column) -> Column:
    """Check whether the string is a valid ticker symbol."""
    return text.rlike(SYMBOL_PATTERN)


def trade_key() -> Column:
    """Build the composite key that identifies a trade: ``symbol|event_ts|price|volume``."""
    price = shortest_text(F.col("price"))
    volume = shortest_text(F.col("volume"))
    return F.concat_ws("|", "symbol", F.col("event_ts").cast("string"), price, volume)


def relative_change(start: Column, end: Column) -> Column:
    """Return the change from ``start`` to ``end`` as a fraction of ``start``; null if ``start`` is 0."""
    return F.try_divide(end - start, start)


def vwap(notional: Column, volume: Column) -> Column:
    """Compute the volume-weighted average price from total notional and volume; null unless volume is positive."""
    return F.when(volume > 0, notional / volume)


def priced_volume() -> Column:
    """Return a bar's volume for VWAP rollups; null unless the bar has a VWAP and positive volume."""
    return F.when(F.col("vwap").isNotNull() & (F.col("volume") > 0), F.col("volume"))


def priced_notional() -> Column:
    """Return a bar's notional for VWAP rollups; null unless the bar has a VWAP and positive volume."""
    return F.col("vwap") * priced_volume()


def parkinson_volatility() -> Column:
    """Compute a bar's range-based volatility (Parkinson, 1980); null unless ``high / low`` is positive."""
    return F.abs(F.ln(F.try_divide("high", "low"))) / _PARKINSON_SCALE


def has_positive_range() -> Column:
    """Check whether a bar's high and low are both positive."""
    return (F.col("high") > 0) & (F.col("low") > 0)


def parkinson_variance() -> Column:
    """Compute a bar's Parkinson variance, which is additive across bars; null unless high and low are positive."""
    volatility = parkinson_volatility()
    return F.when(has_positive_range(), volatility * volatility)
