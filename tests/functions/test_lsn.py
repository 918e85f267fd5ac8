import pytest
from pyspark.sql import functions as F

from rowtide.functions.lsn import lsn_bytes, lsn_text, is_mask_bit_set
from tests.support.results import evaluate

LSN = bytes.fromhex("0000002A000003B00005")


def test_converts_lsn_between_binary_and_text(spark):
    assert evaluate(spark, lsn_text, [LSN, None], "binary") == [
        "0000002a:000003b0:0005",
        None,
    ]
    assert (
        lsn_bytes("0000002a:000003b0:0005")
        == lsn_bytes("0x0000002A000003B00005")
        == LSN
    )


def test_rejects_lsn_with_invalid_length():
    with pytest.raises(ValueError, match="ten bytes"):
        lsn_bytes("0x002A")


def test_mask_bits_are_indexed_from_last_byte(spark):
    def get_set_bits(mask):
        return F.array_compact(
            F.array(*(F.when(is_mask_bit_set(mask, n), n) for n in range(17)))
        )

    masks = [b"\x04", b"\x81\x01", b"", None]
    assert evaluate(spark, get_set_bits, masks, "binary") == [[2], [0, 8, 15], [], []]
