"""Functions for parsing security identifiers (SIDs) and other binary values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    conv,
    lit,
    octet_length,
    sequence,
    transform,
    when,
)

from keymend.functions.columns import ColumnOrName, as_column


def byte_at(value: ColumnOrName, position: Column | int) -> Column:
    """Return the unsigned byte (0-255) at a 1-based position, or null if past the end."""
    return _read_big_endian(value, position, 1).cast("int")


def hex_literal(value: ColumnOrName) -> Column:
    """Format a value as ``0x``-prefixed uppercase hex. Null and empty values return ``0x``."""
    return concat_ws("", lit("0x"), F.hex(value))


def parse_sid(sid: ColumnOrName) -> Column:
    """Parse a Windows SID into its identifier authority and sub-authorities; null if malformed.

    The binary layout is a revision byte (always 1), a sub-authority count n, a 6-byte big-endian
    authority, and n 4-byte little-endian sub-authorities.
    """
    count = byte_at(sid, 2)
    is_valid = (
        (byte_at(sid, 1) == 1) & (count >= 1) & (octet_length(sid) == 8 + 4 * count)
    )

    def read_little_endian(start: Column) -> Column:
        return sum(
            _read_big_endian(sid, start + offset, 1) * 256**offset
            for offset in range(4)
        )

    starts = sequence(lit(9), octet_length(sid), lit(4))
    authorities = concat(
        array(_read_big_endian(sid, 3, 6)), transform(starts, read_little_endian)
    )
    return when(is_valid, authorities)


def _read_big_endian(value: ColumnOrName, start: Column | int, n_bytes: int) -> Column:
    hex_digits = F.hex(as_column(value).substr(lit(start), lit(n_bytes)))
    return conv(hex_digits, 16, 10).cast("bigint")
