"""Network-address formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dotted_ipv4(address: Column) -> Column:
    """A 32-bit address stored as a signed int, as 'a.b.c.d' read unsigned, most
    significant byte first (-1 is '255.255.255.255')."""
    unsigned = address.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))
    parts = [F.shiftrightunsigned(unsigned, shift).bitwiseAND(F.lit(0xFF)).cast("string")
             for shift in (24, 16, 8, 0)]
    return F.concat_ws(".", *parts)
