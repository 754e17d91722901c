"""JSON parsing that accepts exactly one well-formed document, and parses it once.

Spark's parsers stop at the end of the first value, so they accept ``{"a": 1} junk``. This module parses the
input as the array ``[text, sentinel]``, whose second and last element is the sentinel only if the input is one
complete document. The sentinel contains a hash of the input, so input that closes the array cannot forge it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"


def unquoted_number(value: Column) -> Column:
    """Convert a variant to a double; null unless it is a JSON number. Using ``to_json`` is faster than a direct cast."""
    return F.to_json(value).try_cast("double")


@dataclass(frozen=True)
class JsonType:
    """A JSON type, defined by its matching variant types and a converter to a Spark value."""

    variant_types: tuple[str, ...]
    convert: Callable[[Column], Column]

    def matches(self, value: Column) -> Column:
        """Check whether a variant is of this type."""
        return F.substring_index(F.schema_of_variant(value), "(", 1).isin(
            *self.variant_types
        )

    def read(self, value: Column) -> Column:
        """Return the variant's value, or null on a type mismatch. A plain cast would coerce other types."""
        return F.when(self.matches(value), self.convert(value))


STRING = JsonType(("STRING",), lambda value: value.try_cast("string"))
NUMBER = JsonType(("BIGINT", "DOUBLE", "DECIMAL"), unquoted_number)
STRING_ARRAY = JsonType(
    ("ARRAY<STRING>", "ARRAY<VOID>"), lambda value: value.try_cast("array<string>")
)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so Catalyst cannot inline it into downstream filters.

    A generator also starts a new method in generated code, which keeps methods small enough to be compiled.
    """
    return F.explode(F.array(expr))


def decode_utf8(raw_bytes: Column) -> Column:
    """Decode bytes to a string; null if they are not valid UTF-8."""
    return F.try_validate_utf8(raw_bytes.cast("string"))


def with_json_struct(
    df: DataFrame, output_col: str, text: Column, schema: StructType
) -> DataFrame:
    """Parse ``text`` into a struct column; null unless it is a JSON object. Fields with a type mismatch are null."""
    wrapped_schema = ArrayType(
        StructType([*schema, StructField(_SENTINEL_FIELD, LongType())])
    )
    elements = F.from_json(
        _wrap_with_sentinel(text), wrapped_schema, _STRICT_JSON_OPTIONS
    )
    parsed_df = _with_parsed_json(
        df, output_col, text, elements, lambda element: element[_SENTINEL_FIELD]
    )
    # A syntax error inside a field value looks like a type mismatch, so revalidate records with null fields.
    has_all_fields = reduce(
        and_, [F.col(output_col)[field].isNotNull() for field in schema.names]
    )
    validated_df = parsed_df.withColumn(
        "is_json", evaluate_once(has_all_fields | F.try_parse_json(text).isNotNull())
    )
    return validated_df.withColumn(
        output_col,
        F.when(F.col("is_json"), F.col(output_col).dropFields(_SENTINEL_FIELD)),
    ).drop("is_json")


def with_json_variant(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Parse ``text`` into a variant column, preserving each value's JSON type; null if it is not valid JSON."""
    elements = F.try_parse_json(_wrap_with_sentinel(text)).try_cast("array<variant>")
    return _with_parsed_json(
        df,
        output_col,
        text,
        elements,
        lambda element: F.try_variant_get(element, f"$.{_SENTINEL_FIELD}", "long"),
    )


def to_json(*fields: Column | str) -> Column:
    """Serialize the fields as a JSON object, with timestamps in UTC and null fields omitted."""
    return F.to_json(F.struct(*fields), {"timeZone": "UTC", "ignoreNullFields": "true"})


def _wrap_with_sentinel(text: Column) -> Column:
    return F.concat(
        F.lit("["),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD}":'),
        F.xxhash64(text).cast("string"),
        F.lit("}]"),
    )


def _with_parsed_json(
    df: DataFrame,
    output_col: str,
    text: Column,
    elements: Column,
    get_sentinel: Callable[[Column], Column],
) -> DataFrame:
    parsed_df = df.withColumn(output_col, evaluate_once(elements))
    has_valid_sentinel = (F.size(output_col) == 2) & (
        get_sentinel(F.get(output_col, 1)) == F.xxhash64(text)
    )
    return parsed_df.withColumn(
        output_col, F.when(has_valid_sentinel, F.get(output_col, 0))
    )
