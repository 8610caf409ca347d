"""Strict string parsers. Malformed input yields null and never fails a job.

Spark's casts alone are too permissive for an audit trail: they accept ``1d`` as a number and
``2024-1-5T9`` as a timestamp. Each parser therefore validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear on long runs of digits.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+ *+\z"
)
# yyyy-MM-dd HH:mm:ss, the export's timestamp format. Year 0000 is rejected as invalid.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def parse_whole(text: Column, integer_type: str = "int") -> Column:
    """Parse an optionally signed integer within the range of ``integer_type``."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(integer_type))


def is_number(text: Column) -> Column:
    """Check for digits with an optional sign, decimal point and exponent, ignoring outer spaces."""
    return text.rlike(_NUMBER_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse a string as a double if it passes ``is_number``."""
    return F.when(is_number(text), text.try_cast("double"))


def parse_number_or_nan(text: Column) -> Column:
    """Parse like ``parse_number``, but preserve ``NaN``, which exports use for missing numbers."""
    return F.when(text == "NaN", float("nan")).otherwise(parse_number(text))


def parse_quantity(text: Column) -> Column:
    """Parse a number and truncate toward zero (``2.7`` becomes 2); null on 32-bit overflow."""
    return parse_number(text).try_cast("int")


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``timestamp_ntz`` formatted exactly as ``yyyy-MM-dd HH:mm:ss``."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
