"""Exact sums of signed integers beyond 38 digits.

A base-10 integer text of up to 90 digits is split into five base-10^18 limbs. Each limb
is summed on its own as ``decimal(38,0)`` (exact for up to 10^20 rows, and partial
aggregation still applies), then carries are normalised once per group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LIMBS = 5
LIMB_DIGITS = 18


def limbs(value_text: Column, negate: Column | bool = False) -> list[Column]:
    """Signed limbs (least significant first) of a non-negative decimal text."""
    digits = F.lpad(value_text, LIMBS * LIMB_DIGITS, "0")
    sign = F.when(negate, F.lit(-1)).otherwise(F.lit(1)) if isinstance(negate, Column) else F.lit(-1 if negate else 1)
    out = []
    for k in range(LIMBS):
        start = (LIMBS - 1 - k) * LIMB_DIGITS + 1
        out.append(F.substr(digits, F.lit(start), F.lit(LIMB_DIGITS)).cast("decimal(38,0)") * sign)
    return out


def _base() -> Column:
    return F.lit(10**LIMB_DIGITS).cast("decimal(38,0)")


def _normalise(sums: list[Column]) -> tuple[list[Column], Column]:
    base = _base()
    digits = []
    carry = F.lit(0).cast("decimal(38,0)")
    for k in range(LIMBS - 1):
        t = sums[k] + carry
        d = F.pmod(t, base)
        carry = ((t - d) / base).cast("decimal(38,0)")
        digits.append(d)
    top = sums[LIMBS - 1] + carry
    return digits, top


def _render(digits: list[Column], top: Column) -> Column:
    parts = [top.cast("decimal(38,0)").cast("string")]
    for d in reversed(digits):
        parts.append(F.lpad(d.cast("decimal(38,0)").cast("string"), LIMB_DIGITS, "0"))
    text = F.regexp_replace(F.concat(*parts), r"^0+", "")
    return F.when(text == "", F.lit("0")).otherwise(text)


def render_signed(sums: list[Column]) -> Column:
    """Base-10 text (``-`` when negative) of the integer sum given by limb sums."""
    digits, top = _normalise(sums)
    negative = top < 0
    neg_digits, neg_top = _normalise([-s for s in sums])
    return F.when(negative, F.concat(F.lit("-"), _render(neg_digits, neg_top))).otherwise(
        _render(digits, top)
    )


def sort_key(value_text: Column) -> Column:
    """A struct that orders signed integer texts by numeric value (ascending)."""
    negative = F.substr(value_text, F.lit(1), F.lit(1)) == "-"
    magnitude = F.regexp_replace(value_text, "^-", "")
    length = F.length(magnitude)
    return F.struct(
        F.when(negative, F.lit(0)).otherwise(F.lit(1)).alias("sign"),
        F.when(negative, -length).otherwise(length).alias("len"),
        F.when(negative, F.translate(magnitude, "0123456789", "9876543210")).otherwise(magnitude).alias("digits"),
    )
