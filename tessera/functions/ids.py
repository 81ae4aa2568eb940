"""Identifier expressions: 16-byte ids as UUID text, hex words, derived space ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dashed(hex32: Column) -> Column:
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )


def uuid_text(col: Column | str) -> Column:
    """Dashed lower-case UUID text of a 16-byte binary; null for any other length."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(c) == 16, _dashed(F.lower(F.hex(c))))


def uuid_from_hex(hex32: Column) -> Column:
    """Dashed UUID text of 32 hex digits."""
    return _dashed(F.lower(hex32))


def md5_uuid(text: Column) -> Column:
    """MD5 of UTF-8 text as a version-4, variant-1 UUID (bytes 6 and 8 masked)."""
    h = F.md5(text)
    b6 = F.conv(F.substring(h, 13, 2), 16, 10).cast("int")
    b8 = F.conv(F.substring(h, 17, 2), 16, 10).cast("int")
    b6x = F.lpad(F.lower(F.hex((b6.bitwiseAND(0x0F)).bitwiseOR(0x40))), 2, "0")
    b8x = F.lpad(F.lower(F.hex((b8.bitwiseAND(0x3F)).bitwiseOR(0x80))), 2, "0")
    full = F.concat(F.substring(h, 1, 12), b6x, F.substring(h, 15, 2), b8x, F.substring(h, 19, 14))
    return _dashed(full)


def bytes_int(data: Column, start: int, length: int) -> Column:
    """Big-endian unsigned integer of ``length`` (<= 7) bytes of ``data`` from zero-based ``start``."""
    return F.conv(F.hex(F.substring(data, start + 1, length)), 16, 10).cast("long")


def bytes_uuid(data: Column, start: int) -> Column:
    """UUID text of the 16 bytes of ``data`` from zero-based ``start``."""
    return uuid_from_hex(F.hex(F.substring(data, start + 1, 16)))
