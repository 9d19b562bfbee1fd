"""Conversions from JSON text to typed values.

*Safe* conversions turn text that does not convert into NULL; *strict* ones fail the
job. Spark's own casts are more permissive than the feeds' contract (they read ``1.5d``
as a double, ``yes`` and ``1`` as booleans, ``2026`` or ``10:00:00`` as timestamps), so
every conversion first checks the text's shape and only then casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal-number text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Integer text: optional sign and digits.
INTEGER_NUMBER = r"^[+-]?[0-9]+\z"
# ISO date, optionally with a time to the second (fraction allowed) and an offset.
ISO_TIMESTAMP = (
    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    r"([Tt ][0-9]{1,2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
)
_HAS_TIME = r"[Tt ][0-9]{1,2}:"
_HAS_OFFSET = r"([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)\z"


def to_double(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def to_bigint(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_NUMBER), text.try_cast("bigint"))


def to_boolean(text: Column) -> Column:
    lowered = F.lower(text)
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def to_timestamp(text: Column) -> Column:
    """ISO text to an instant; text without an offset is UTC whatever the session zone."""
    with_time = F.when(text.rlike(_HAS_TIME), text).otherwise(F.concat(text, F.lit("T00:00:00")))
    with_zone = F.when(text.rlike(_HAS_OFFSET), with_time).otherwise(F.concat(with_time, F.lit("Z")))
    return F.when(text.rlike(ISO_TIMESTAMP), with_zone.try_cast("timestamp"))


CONVERTERS = {
    "double": to_double,
    "bigint": to_bigint,
    "boolean": to_boolean,
    "timestamp": to_timestamp,
}


def safe_cast(text: Column, kind: str) -> Column:
    """Convert, giving NULL where the text does not convert."""
    return CONVERTERS[kind](text)


def strict_cast(text: Column, kind: str, name: str) -> Column:
    """Convert, failing the job when non-NULL text does not convert."""
    value = CONVERTERS[kind](text)
    message = F.concat(F.lit(f"cannot convert {name} to {kind}: "), text)
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(message)).otherwise(value)


def violates(text: Column, kind: str) -> Column:
    """True when non-NULL text would fail a strict conversion."""
    return text.isNotNull() & CONVERTERS[kind](text).isNull()
