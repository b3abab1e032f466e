"""Encode keys of any groupable type as strings that match Spark's grouping equality.

Tasks compare keys bytewise. That is incorrect for floats, where -0.0 equals 0.0 and all NaNs are
equal, and impossible for structs, arrays and maps. The encoding length-prefixes each component, so
it is reversible and, unlike a hash, collision-free.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    UserDefinedType,
    VariantType,
)

# Column that preserves the original key while ``key`` holds the encoded value.
ORIGINAL_KEY = "_own_key"

_BYTE_COMPARABLE_TYPES = (IntegralType, BinaryType, DateType, BooleanType)


def with_encoded_key(trace_df: DataFrame) -> DataFrame:
    """Encode ``key`` if it is not byte-comparable, keeping the original in ``ORIGINAL_KEY``."""
    key_type = trace_df.schema["key"].dataType
    if isinstance(key_type, _BYTE_COMPARABLE_TYPES) or key_type == StringType():
        return trace_df
    return trace_df.withColumns(
        {ORIGINAL_KEY: F.col("key"), "key": encode_key(F.col("key"), key_type)}
    )


def restore_original_key(df: DataFrame) -> DataFrame:
    """Undo :func:`with_encoded_key`."""
    if ORIGINAL_KEY not in df.columns:
        return df
    return df.withColumn("key", F.col(ORIGINAL_KEY)).drop(ORIGINAL_KEY)


def encode_key(value: Column, data_type: DataType) -> Column:
    """Encode a value as a string, preserving null. A nested null equals only another null.

    Raises:
        TypeError: The type contains collated strings or values that Spark cannot group by.
    """
    if isinstance(data_type, StructType):
        # Rename fields by position to handle duplicate field names.
        fields = [
            StructField(f"f{i}", field.dataType) for i, field in enumerate(data_type)
        ]
        parts = [
            _encode_length_prefixed(value.cast(StructType(fields))[f.name], f.dataType)
            for f in fields
        ]
        return F.when(value.isNotNull(), F.concat(F.lit(""), *parts))
    if isinstance(data_type, ArrayType):
        return F.array_join(
            F.transform(
                value, lambda x: _encode_length_prefixed(x, data_type.elementType)
            ),
            "",
        )
    if isinstance(data_type, MapType):
        entries = F.transform(
            F.map_entries(value),
            lambda entry: F.concat(
                _encode_length_prefixed(entry["key"], data_type.keyType),
                _encode_length_prefixed(entry["value"], data_type.valueType),
            ),
        )
        return F.array_join(F.sort_array(entries), "")
    if isinstance(data_type, (FloatType, DoubleType)):
        return F.when(value == 0, "0").otherwise(value.cast("string"))
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, TimestampType):
        # Formatted timestamps are ambiguous in the repeated hour when daylight saving time ends.
        return F.unix_micros(value).cast("string")
    has_collation = isinstance(data_type, StringType) and data_type != StringType()
    if has_collation or isinstance(data_type, (VariantType, UserDefinedType)):
        raise TypeError(
            f"a key cannot hold {data_type.simpleString()}; cast it to a plain type first"
        )
    return value.cast("string")


def _encode_length_prefixed(value: Column, data_type: DataType) -> Column:
    def add_length_prefix(encoded: Column) -> Column:
        return F.concat(F.octet_length(encoded).cast("string"), F.lit(":"), encoded)

    encoded = encode_key(value, data_type)
    if isinstance(data_type, AtomicType):
        return F.coalesce(add_length_prefix(encoded), F.lit("-"))
    # Bind the encoded value to a lambda variable to avoid computing it twice per nesting level.
    return F.coalesce(F.transform(F.array(encoded), add_length_prefix)[0], F.lit("-"))
