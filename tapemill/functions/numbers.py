"""Numeric validation, parsing, formatting and bit masks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's cast, which also accepts "1d", "0x1p3" and "NaN".
_DECIMAL_PATTERN = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN (which Spark orders above infinity). Supports Parquet pushdown."""
    return (number > float("-inf")) & (number < float("inf"))


def bit(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double; null if invalid."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def normalize_negative_zero(number: Column) -> Column:
    """Normalize -0.0 to 0.0, since streaming state treats them as distinct."""
    return number + 0.0


def shortest_text(number: Column) -> Column:
    """Format a finite double in its shortest form: ``7.0``, ``12000000.0``, ``0.0001``, ``5e-05``, ``1e+16``.

    Spark's string cast matches this from 0.001 up to ten million, which covers nearly every price and volume.
    Outside that range, output such as ``1.2E7`` is converted to fixed-point notation or given a two-digit exponent.
    """
    magnitude = F.abs(number)
    text = number.cast("string")
    fixed_point = F.regexp_replace(
        text.cast("decimal(38,21)").cast("string"), r"(?<=[0-9])0+\z", ""
    )
    return (
        F.when((magnitude == 0) | ((magnitude >= 1e-3) & (magnitude < 1e7)), text)
        .when((magnitude >= 1e-4) & (magnitude < 1e16), fixed_point)
        .otherwise(_format_scientific(number))
    )


def _format_scientific(number: Column) -> Column:
    """Format ``number`` with the fewest digits that round-trip; Java 17 prints too many for very large doubles."""
    candidates = [
        F.format_string(f"%.{decimals}e", number) for decimals in (14, 15, 16)
    ]
    shortest = F.coalesce(
        *[F.when(text.try_cast("double") == number, text) for text in candidates]
    )
    return F.regexp_replace(shortest, r"\.?0*e", "e")
