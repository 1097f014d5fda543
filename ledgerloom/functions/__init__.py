"""Scalar Column functions: hex and ABI codecs, UTC time buckets, exact big integers."""

from ledgerloom.functions.hexcodec import (
    abi_string,
    hex_quantity_decimal,
    hex_quantity_long,
    hex_quantity_text,
    hex_utf8,
    int_text,
    selector,
    strip_hex,
    topic_address,
    uint_text,
    wei_to_coins,
    word,
)
from ledgerloom.functions.timebuckets import utc_day, utc_hour, utc_bucket

__all__ = [
    "abi_string",
    "hex_quantity_decimal",
    "hex_quantity_long",
    "hex_quantity_text",
    "hex_utf8",
    "int_text",
    "selector",
    "strip_hex",
    "topic_address",
    "uint_text",
    "wei_to_coins",
    "word",
    "utc_day",
    "utc_hour",
    "utc_bucket",
]
