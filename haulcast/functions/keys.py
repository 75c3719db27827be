"""Natural keys, which identify documents in the ledger across runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    lower,
    regexp_replace,
    sha2,
    unhex,
    when,
)

# Convert Spark's formatting of very small, very large and non-finite doubles to Python's.
_FLOAT_FORMAT_REPLACEMENTS = (
    (r"(\.0)?E(?=\d)", "e+"),
    (r"(\.0)?E-(?=\d\z)", "e-0"),
    (r"(\.0)?E", "e"),
    ("Infinity", "inf"),
    ("NaN", "nan"),
)


def natural_key(*parts: Column) -> Column:
    """Return the hex SHA-256 of the parts joined by '|', treating nulls as empty strings."""
    # Make the key non-nullable, or a join on it would push down a null check that rehashes it.
    return coalesce(hash_key_string(build_key_string(*parts)), lit(""))


def build_key_string(*parts: Column) -> Column:
    """Build the string that `natural_key` hashes."""
    return concat_ws("|", *(coalesce(part, lit("")) for part in parts))


def hash_key_string(key_string: Column) -> Column:
    """Hash the output of `build_key_string` into a natural key. Null input returns null."""
    return sha2(key_string, 256)


def pack_keys(rows: DataFrame) -> DataFrame:
    """Encode `natural_key` as binary to halve its size, since shuffles do not compress hex.

    The encoding is lossless: a prefix byte distinguishes lowercase hex keys from other strings,
    which are stored in full.
    """
    key = col("natural_key")
    packed = when(lower(F.hex(unhex(key))) == key, pack_hex_key(key))
    return rows.withColumn(
        "natural_key", packed.otherwise(expr("X'01' || binary(natural_key)"))
    )


def pack_hex_key(key: Column) -> Column:
    """Encode a key known to be lowercase hex in the `pack_keys` format."""
    return concat(expr("X'00'"), unhex(key))


def unpack_keys(rows: DataFrame) -> DataFrame:
    """Decode keys encoded by `pack_keys`."""
    bytes_sql = "substring(natural_key, 2)"
    decode_sql = f"if(substring(natural_key, 1, 1) = X'00', lower(hex({bytes_sql})), string({bytes_sql}))"
    return rows.withColumn("natural_key", expr(decode_sql))


def format_double(number: Column) -> Column:
    """Format a double as Python does (41.5, 0.0004, 1e-05) to match existing keys.

    Spark writes 4.0E-4 and 1.0E-5, so keys of pings near zero would not match the ledger.
    """
    decimal_str = number.try_cast("decimal(38,21)").cast("string")
    fallback_str = number.cast("string")
    for pattern, replacement in _FLOAT_FORMAT_REPLACEMENTS:
        fallback_str = regexp_replace(fallback_str, pattern, replacement)
    is_positional = (F.abs(number) >= 1e-4) & (F.abs(number) < 1e16)
    return when(
        is_positional, regexp_replace(decimal_str, r"(?<=\d)0++\z", "")
    ).otherwise(fallback_str)
