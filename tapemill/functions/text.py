"""String helpers that handle Unicode whitespace, whereas ``trim`` only removes plain spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# U+3000 is the highest whitespace code point in Unicode.
_WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def is_empty(text: Column) -> Column:
    """Check whether the string is null or empty."""
    return text.isNull() | (text == "")
