"""Hex, ABI word and exact-sum codecs against Python integer arithmetic."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.functions import bigsum
from ledgerloom.functions import hexcodec as hx
from ledgerloom.operators.decode import Param, abi_value
from ledgerloom.functions.keccak import function_selector, signature_hash

U256 = (1 << 256) - 1

# Boundary values: zero, the fast-path edges (2^64, 2^124), 10^38 and the maximum.
EDGES = [0, 1, 255, (1 << 63) - 1, 1 << 63, (1 << 64) - 1, 1 << 64, (1 << 124) - 1, 1 << 124,
         10**38, (1 << 128) + 5, (1 << 255), U256]


def word_of(v: int) -> str:
    return format(v, "064x")


def signed_of(word: str) -> int:
    v = int(word, 16)
    return v - (1 << 256) if v >> 255 else v


def eval_words(spark, words: list[str], fn) -> list:
    df = spark.createDataFrame([(w,) for w in words], "w string")
    return [r[0] for r in df.select(fn(F.col("w"))).collect()]


def test_uint_text_edges(spark):
    words = [word_of(v) for v in EDGES] + [word_of(v).upper() for v in EDGES[:3]]
    got = eval_words(spark, words, hx.uint_text)
    assert got == [str(int(w, 16)) for w in words]


def test_int_text_edges(spark):
    values = EDGES + [U256 - v for v in EDGES] + [(1 << 256) - (1 << 63), (1 << 256) - (1 << 64) - 1]
    words = [word_of(v) for v in values]
    got = eval_words(spark, words, hx.int_text)
    assert got == [str(signed_of(w)) for w in words]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=0, max_value=U256), min_size=1, max_size=40))
def test_uint_and_int_match_python(spark, values):
    words = [word_of(v) for v in values]
    assert eval_words(spark, words, hx.uint_text) == [str(v) for v in values]
    assert eval_words(spark, words, hx.int_text) == [str(signed_of(w)) for w in words]


def test_invalid_words_are_null(spark):
    bad = ["", "12", "zz" * 32, "0" * 63, "0" * 65]
    assert eval_words(spark, bad, hx.uint_text) == [None] * len(bad)


def test_hex_quantities(spark):
    df = spark.createDataFrame([("0x0",), ("0x1c9c393",), ("0xde0b6b3a7640000",), ("0x" + "f" * 40,), (None,)], "q string")
    rows = df.select(
        hx.hex_quantity_long("q"), hx.hex_quantity_text("q"), hx.hex_quantity_decimal("q"), hx.wei_to_coins("q")
    ).collect()
    assert rows[1][0] == 30000019
    assert rows[2][1] == str(10**18)
    assert rows[2][3] == Decimal("1.000000000000000000")
    big = int("f" * 40, 16)
    assert rows[3][0] is None and rows[3][1] == str(big)
    assert rows[3][2] is None  # beyond decimal(38,0)
    assert rows[0][3] == Decimal(0)
    assert rows[4] == (None, None, None, None)


def test_wei_to_coins_keeps_every_digit(spark):
    wei = 123456789012345678901234567  # a made-up amount with 27 digits
    df = spark.createDataFrame([(hex(wei),)], "q string")
    assert df.select(hx.wei_to_coins("q")).first()[0] == Decimal(wei) / Decimal(10**18)


def test_abi_string_bounds_and_utf8(spark):
    def encode(payload: bytes, offset: int = 32, length: int | None = None) -> str:
        n = len(payload) if length is None else length
        body = payload.hex().ljust(((len(payload) + 31) // 32) * 64, "0")
        return word_of(offset) + word_of(n) + body

    cases = [
        encode("déjà vu ✓".encode()),
        encode(b"\xff\xfe bad"),
        encode(b"hello", length=500),
        encode(b"hello", offset=4096),
        encode(b""),
    ]
    df = spark.createDataFrame([(c,) for c in cases], "d string")
    got = [r[0] for r in df.select(hx.abi_string(F.col("d"), F.substr("d", F.lit(1), F.lit(64)))).collect()]
    assert got == ["déjà vu ✓", None, None, None, ""]


def test_word_bytes_until_zero(spark):
    word = "414243" + "00" + "44" + "0" * 54
    df = spark.createDataFrame([(word,), ("00" * 32,)], "w string")
    got = [r[0] for r in df.select(hx.word_bytes_until_zero(F.col("w"))).collect()]
    assert got == ["414243", ""]


def test_exact_signed_sums(spark):
    # Made-up transfer amounts, including values far beyond 38 digits.
    rows = [("a", str(U256), False), ("a", str(U256), False), ("a", "1", True),
            ("b", "5", True), ("b", "3", False), ("c", "0", False), ("d", str(10**40), True)]
    df = spark.createDataFrame(rows, "k string, v string, neg boolean")
    limb_cols = bigsum.limbs(F.col("v"), negate=F.col("neg"))
    sums = df.select("k", *[c.alias(f"l{i}") for i, c in enumerate(limb_cols)]).groupBy("k").agg(
        *[F.sum(f"l{i}").alias(f"s{i}") for i in range(bigsum.LIMBS)]
    )
    got = dict(sums.select("k", bigsum.render_signed([F.col(f"s{i}") for i in range(bigsum.LIMBS)])).collect())
    assert got == {"a": str(2 * U256 - 1), "b": "-2", "c": "0", "d": str(-(10**40))}


def test_sort_key_orders_by_value(spark):
    values = ["-100", "-99", "-5", "0", "7", "10", "99", str(U256), "-" + str(U256)]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.orderBy(bigsum.sort_key(F.col("v"))).collect()]
    assert got == sorted(values, key=int)


def test_keccak_vectors():
    assert signature_hash("") == "0xc5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470"
    assert signature_hash("Transfer(address,address,uint256)") == (
        "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef")
    assert function_selector("transfer(address,uint256)") == "0xa9059cbb"
    assert function_selector("transferFrom(address,address,uint256)") == "0x23b872dd"
    assert function_selector("balanceOf(address)") == "0x70a08231"


def test_pieces_of_paged_text(spark):
    text = "".join(f"é{i}," for i in range(1500))
    places = [(0, 5), (1020, 10), (1024, 1024), (3000, 2500), (len(text) - 3, 99), (len(text), 4), (7, 0)]
    rows = spark.createDataFrame([(text, *p) for p in places], "text string, start long, size long").withColumn("paged", hx.Pages.cut(F.col("text")))
    got = rows.select("start", "size", hx.piece(hx.Pages.of("paged"), F.col("start"), F.col("size")).alias("piece")).collect()
    assert {(r.start, r.size): r.piece for r in got} == {(a, n): text[a : a + n] for a, n in places}


def test_a_long_list_of_texts(spark):
    """Made-up data of 6,000 texts: a text is read where it lies, not after all before it."""
    texts = [f"text {i}" for i in range(6000)]
    offsets = "".join(f"{32 * len(texts) + 64 * i:064x}" for i in range(len(texts)))
    bodies = "".join(f"{len(t):064x}" + t.encode().hex().ljust(64, "0") for t in texts)
    data = f"{32:064x}{len(texts):064x}{offsets}{bodies}"
    log = spark.createDataFrame([(data,)], "data string").withColumn("paged", hx.Pages.cut(F.col("data")))
    assert log.select(abi_value(Param.parse({"name": "texts", "type": "string[]"}), hx.Pages.of("paged"))).first()[0] == texts
