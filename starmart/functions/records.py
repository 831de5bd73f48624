"""Convert column values so they can be serialized as strict JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from starmart.functions.dates import format_iso_timestamp
from starmart.functions.numbers import is_finite


def _to_json_value(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return F.when(is_finite(value), value)
    if isinstance(field.dataType, (TimestampNTZType, TimestampType)):
        return format_iso_timestamp(value)
    return value


def to_json_compatible(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null and format timestamps as ISO strings."""
    return df.select(*[_to_json_value(field).alias(field.name) for field in df.schema])
