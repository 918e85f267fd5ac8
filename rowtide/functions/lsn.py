"""Helpers for log sequence numbers (LSNs) and update masks in CDC change tables.

An LSN is ten bytes. Envelopes format it as colon-separated lower-case hex in groups of 8:8:4
digits. The binary and string forms have the same sort order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.functions.columns import ColumnOrName

_LSN_BYTE_SPANS = ((1, 4), (5, 4), (9, 2))  # (1-based start, length) in bytes


def lsn_text(lsn: ColumnOrName) -> Column:
    """Format a binary LSN as the hex string used in envelopes."""
    first, second, third = (
        F.hex(F.substring(lsn, start, size)) for start, size in _LSN_BYTE_SPANS
    )
    return F.lower(F.concat(first, F.lit(":"), second, F.lit(":"), third))


def lsn_bytes(text: str) -> bytes:
    """Parse an LSN in envelope format or ``0x``-prefixed hex into its ten bytes."""
    lsn = bytes.fromhex(text.removeprefix("0x").replace(":", ""))
    if len(lsn) != 10:
        raise ValueError(f"a log position has ten bytes: {text!r}")
    return lsn


def is_mask_bit_set(mask: ColumnOrName, column_index: int) -> Column:
    """Check a column's bit in an update mask. Column 0 is the lowest bit of the last byte."""
    bytes_from_end, bit_index = divmod(column_index, 8)
    mask_byte = F.conv(F.hex(F.substring(mask, -1 - bytes_from_end, 1)), 16, 10).cast(
        "int"
    )
    return F.getbit(mask_byte, F.lit(bit_index)).eqNullSafe(1)
