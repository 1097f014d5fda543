"""Hex and ABI word codecs as native Column expressions.

Everything here is a built-in Spark expression, so decoding runs inside whole-stage
code generation. 256-bit words take one of three paths:

* at most 16 significant hex digits: ``conv`` straight to base 10;
* at most 31 significant hex digits (< 2^124, which covers practically every token
  amount): two ``conv`` halves combined exactly in ``decimal(38,0)``;
* anything larger: a fold of eight 32-bit limbs into nine base-10^9 digits with
  ``aggregate``. Higher-order functions are interpreted, so only rare huge words pay.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_HEX = 64
TWO_POW_64 = "18446744073709551616"
_ZEROS = "0" * WORD_HEX
_PAGE_BITS = 10  # pages of 1,024 digits


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_hex(c: Column | str) -> Column:
    """Lower-case hex digits without the ``0x`` prefix."""
    low = F.lower(_col(c))
    return F.when(low.startswith("0x"), F.substr(low, F.lit(3), F.length(low))).otherwise(low)


def word(data: Column | str, index: int | Column) -> Column:
    """The ``index``-th (0-based) 32-byte word of ``data`` as 64 hex digits.

    ``data`` is ``0x`` hex text. The result is shorter than 64 digits when the data
    ends early; callers check the length first.
    """
    start = (F.lit(index) if isinstance(index, int) else index) * WORD_HEX + 1
    return F.substr(strip_hex(data), start, F.lit(WORD_HEX))


def topic_address(topic: Column | str) -> Column:
    """An address held in a topic or word: ``0x`` plus its last 40 hex digits, lower case."""
    h = strip_hex(topic)
    return F.concat(F.lit("0x"), F.substr(h, F.length(h) - 39, F.lit(40)))


def _dec(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def _conv_dec(hex_digits: Column) -> Column:
    return _dec(F.conv(hex_digits, 16, 10))


def _huge_uint_text(w: Column, plus_one: bool = False) -> Column:
    """Base-10 text of a full 64-digit word via a limb fold (the rare slow path)."""
    limbs = F.transform(
        F.sequence(F.lit(0), F.lit(7)),
        lambda i: F.conv(F.substr(w, i * 8 + 1, F.lit(8)), 16, 10).cast("long"),
    )
    if plus_one:
        limbs = F.transform(limbs, lambda v, i: F.when(i == 7, v + 1).otherwise(v))
    billion = F.lit(1000000000).cast("long")

    def step(acc: Column, limb: Column) -> Column:
        def digit(state: Column, j: Column) -> Column:
            t = acc[j] * F.lit(4294967296).cast("long") + state["c"]
            rem = t % billion
            carry = ((t - rem).cast("decimal(20,0)") / billion.cast("decimal(10,0)")).cast("long")
            return F.struct(F.concat(state["d"], F.array(rem)).alias("d"), carry.alias("c"))

        start = F.struct(F.array().cast("array<bigint>").alias("d"), limb.alias("c"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(8)), start, digit)["d"]

    digits = F.aggregate(limbs, F.array_repeat(F.lit(0).cast("long"), 9), step)
    padded = F.array_join(
        F.transform(F.reverse(digits), lambda d: F.lpad(d.cast("string"), 9, "0")), ""
    )
    trimmed = F.regexp_replace(padded, r"^0+", "")
    return F.when(trimmed == "", F.lit("0")).otherwise(trimmed)


def _uint_text_of_word(w: Column, plus_one: bool = False) -> Column:
    """Unsigned base-10 text of a lower-case 64-digit word (optionally plus one)."""
    low = F.substr(w, F.lit(49), F.lit(16))
    high = F.substr(w, F.lit(34), F.lit(15))
    extra = F.lit(1) if plus_one else F.lit(0)
    small = _conv_dec(low) + extra
    mid = _conv_dec(high) * F.lit(TWO_POW_64).cast("decimal(20,0)") + _conv_dec(low) + extra
    return (
        F.when(F.substr(w, F.lit(1), F.lit(48)) == F.lit("0" * 48), small.cast("string"))
        .when(F.substr(w, F.lit(1), F.lit(33)) == F.lit("0" * 33), _dec(mid).cast("string"))
        .otherwise(_huge_uint_text(w, plus_one))
    )


def _valid_word(w: Column) -> Column:
    return (F.length(w) == WORD_HEX) & w.rlike(r"^[0-9a-f]{64}$")


def uint_text(word_hex: Column | str) -> Column:
    """A 32-byte word (64 hex digits, any case) as unsigned base-10 text.

    No leading zeros; ``'0'`` for zero; NULL when the input is not 64 hex digits.
    """
    w = F.lower(_col(word_hex))
    return F.when(_valid_word(w), _uint_text_of_word(w))


def int_text(word_hex: Column | str) -> Column:
    """A 32-byte word read as a two's complement ``int256``, as base-10 text."""
    w = F.lower(_col(word_hex))
    negative = F.substr(w, F.lit(1), F.lit(1)).isin(*"89abcdef")
    inverted = F.translate(w, "0123456789abcdef", "fedcba9876543210")
    near_zero = (F.substr(w, F.lit(1), F.lit(48)) == F.lit("f" * 48)) & F.substr(
        w, F.lit(49), F.lit(1)
    ).isin(*"89abcdef")
    small_negative = (_conv_dec(F.substr(w, F.lit(49), F.lit(16))) - F.lit(TWO_POW_64).cast("decimal(20,0)"))
    magnitude = _uint_text_of_word(inverted, plus_one=True)
    value = (
        F.when(~negative, _uint_text_of_word(w))
        .when(near_zero, small_negative.cast("string"))
        .otherwise(F.concat(F.lit("-"), magnitude))
    )
    return F.when(_valid_word(w), value)


def hex_quantity_text(quantity: Column | str) -> Column:
    """A JSON-RPC hex quantity (``0x``-prefixed, up to 64 digits) as base-10 text."""
    h = strip_hex(quantity)
    return F.when(
        (F.length(h) >= 1) & (F.length(h) <= WORD_HEX), uint_text(F.lpad(h, WORD_HEX, "0"))
    )


def hex_quantity_long(quantity: Column | str) -> Column:
    """A hex quantity below 2^63 as ``bigint``; NULL when absent, invalid or too large."""
    h = strip_hex(quantity)
    return F.when(
        (F.length(h) >= 1) & (F.length(h) <= 16) & h.rlike(r"^[0-9a-f]+$"),
        F.conv(h, 16, 10).try_cast("long"),
    )


def hex_quantity_decimal(quantity: Column | str) -> Column:
    """A hex quantity as ``decimal(38,0)``; NULL when absent, invalid or too large.

    Up to 16 digits convert directly; up to 32 digits combine two exact halves with
    overflow-checked decimal arithmetic. No higher-order function is involved, so the
    whole projection stays in generated code.
    """
    h = strip_hex(quantity)
    n = F.length(h)
    low = _conv_dec(F.substr(h, n - 15, F.lit(16)))
    high = _conv_dec(F.substr(h, F.lit(1), n - 16))
    two_64 = F.lit(TWO_POW_64).cast("decimal(20,0)")
    wide = F.try_add(F.try_multiply(high, two_64), low).cast("decimal(38,0)")
    valid = (n >= 1) & h.rlike(r"^[0-9a-f]+$")
    return F.when(valid & (n <= 16), _conv_dec(h)).when(valid & (n <= 32), wide)


def wei_to_coins(quantity: Column | str) -> Column:
    """A hex wei amount as whole coins in ``decimal(38,18)``, exactly wei / 10^18.

    The decimal point is placed into the digit string, so no precision is lost.
    """
    text = hex_quantity_decimal(quantity).cast("string")
    digits = F.lpad(text, F.greatest(F.length(text), F.lit(19)), "0")
    whole = F.substr(digits, F.lit(1), F.length(digits) - 18)
    frac = F.substr(digits, F.length(digits) - 17, F.lit(18))
    return F.concat(whole, F.lit("."), frac).try_cast("decimal(38,18)")


def selector(calldata: Column | str) -> Column:
    """The 4-byte method id (first 10 characters) of calldata, NULL when shorter."""
    c = _col(calldata)
    return F.when(F.length(c) >= 10, F.substr(c, F.lit(1), F.lit(10)))


def hex_utf8(hex_bytes: Column | str) -> Column:
    """Hex digits (no prefix) decoded as UTF-8 text; NULL when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(F.unhex(_col(hex_bytes)).cast("string"))


def small_word_value(w: Column) -> Column:
    """A word as ``bigint`` when below 2^60, else NULL: for ABI offsets and lengths."""
    return F.when(
        (F.length(w) == WORD_HEX) & (F.substr(w, F.lit(1), F.lit(49)) == F.lit("0" * 49)),
        F.conv(F.substr(w, F.lit(50), F.lit(15)), 16, 10).cast("long"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


@dataclass(frozen=True)
class Pages:
    """Long text cut into pages: a piece is read without passing over all that comes before it."""

    texts: Column
    size: Column

    @staticmethod
    def cut(text: Column) -> Column:
        """The pages and the length of a text, as a column to be stored before pieces are read."""
        texts = F.regexp_extract_all(text, F.lit(f"(?s)(.{{1,{1 << _PAGE_BITS}}})"), F.lit(1))
        return F.struct(texts.alias("texts"), F.length(text).cast("long").alias("size"))

    @classmethod
    def of(cls, column: str) -> Pages:
        return cls(F.col(column)["texts"], F.col(column)["size"])


def text_size(text: Column | Pages) -> Column:
    return text.size if isinstance(text, Pages) else F.length(text).cast("long")


def piece(text: Column | Pages, start: Column, length: Column) -> Column:
    """Up to ``length`` characters of a text from ``start`` (0-based) on."""
    if not isinstance(text, Pages):
        return F.substr(text, start + 1, length)
    within = start % (1 << _PAGE_BITS)
    count = F.shiftright(within + length + (1 << _PAGE_BITS) - 1, _PAGE_BITS)
    pages = F.slice(text.texts, (F.shiftright(start, _PAGE_BITS) + 1).cast("int"), count.cast("int"))
    return F.substr(F.array_join(pages, ""), within + 1, length)


def abi_place(data_hex: Column | Pages, offset_word: Column, base: Column | int = 0) -> Column:
    """Where in ``data_hex`` an ABI offset leads, in digits from 0; NULL when past the end.

    Offsets count from ``base``. Anything may stand in the data, so a number is cut to the
    end before it is used as a position.
    """
    end = text_size(data_hex)
    return let(F.least(small_word_value(offset_word), end) * 2 + base, lambda place: F.when(place < end, place))


def abi_dynamic_bytes(data_hex: Column | Pages, offset_word: Column, base: Column | int = 0) -> Column:
    """Hex digits of an ABI dynamic value (string or bytes) inside ``data_hex``.

    ``data_hex`` has no prefix; ``offset_word`` is the head word holding the byte
    offset from ``base``. NULL when the offset or the length runs past the end of the data.
    """
    return abi_list_items(data_hex, offset_word, 2, base)


def abi_string(data_hex: Column | Pages, offset_word: Column, base: Column | int = 0) -> Column:
    """An ABI ``string`` decoded as UTF-8, kept exactly; NULL when out of bounds or invalid."""
    return hex_utf8(abi_dynamic_bytes(data_hex, offset_word, base))


def abi_tail(data_hex: Column | Pages, offset_word: Column, base: Column | int = 0) -> Column:
    """The digits of ``data_hex`` from an ABI offset on; empty when it lies past the end."""
    end = text_size(data_hex)
    return let(F.coalesce(abi_place(data_hex, offset_word, base), end), lambda place: piece(data_hex, place, end - place))


def abi_list_items(data_hex: Column | Pages, offset_word: Column, width: int, base: Column | int = 0) -> Column:
    """The digits of all items of an ABI list, each ``width`` digits long.

    NULL when the offset, the length or the items run past the end of the data.
    """
    end = text_size(data_hex)

    def items(place: Column) -> Column:
        need = F.least(small_word_value(piece(data_hex, place, F.lit(WORD_HEX))), end) * width
        return let(need, lambda n: F.when(place + WORD_HEX + n <= end, piece(data_hex, F.least(place + WORD_HEX, end), F.least(n, end))))

    return let(abi_place(data_hex, offset_word, base), items)


def word_bytes_until_zero(w: Column) -> Column:
    """The bytes of a 32-byte word up to its first zero byte, as hex digits."""
    return F.regexp_extract(F.lower(w), r"^((?:[0-9a-f]{2})*?)(?:00(?:[0-9a-f]{2})*)?$", 1)
