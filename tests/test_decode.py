"""Event decoding and token models on small hand-built logs, checked by brute force."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import decode as dec
from ledgerloom.operators import tokens as tok
from ledgerloom.plans import rollups

T0 = dt.datetime(2025, 9, 1, 12, 0, 0)

LOG_SCHEMA = (
    "block_date date, block_time timestamp, block_number bigint, updated_time timestamp, block_hash string, "
    "contract_address string, topic1 string, topic2 string, topic3 string, topic4 string, data string, "
    "tx_hash string, index int, tx_index int"
)
COMMIT_SCHEMA = "table_name string, frequent_type string, from_block bigint, to_block bigint, committed_at timestamp"

# Made-up addresses and hashes for the test chain.
TOKEN = "0x" + "ab" * 20
OTHER = "0x" + "cd" * 20
ALICE = "0x" + "11" * 20
BOB = "0x" + "22" * 20


def topic_of(address: str) -> str:
    return "0x" + "0" * 24 + address[2:]


def word(v: int) -> str:
    return format(v % (1 << 256), "064x")


def tx_hash(n: int) -> str:
    return "0x" + format(n, "064x")


def log(block, index, contract, topics, data, tx=1, updated=T0):
    t = (topics + [None] * 4)[:4]
    return (T0.date(), T0, block, updated, "0x" + "ee" * 32, contract, *t, data, tx_hash(tx), index, 0)


def logs_frame(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def commits_frame(spark, lo, hi, table="chain_logs"):
    return spark.createDataFrame([(table, "block", lo, hi, T0)], COMMIT_SCHEMA)


def test_transfer_matching_rules(spark):
    sig = dec.ERC20_TRANSFER.topic0
    rows = [
        log(100, 0, TOKEN, [sig, topic_of(ALICE), topic_of(BOB)], "0x" + word(5)),
        log(100, 1, TOKEN.upper().replace("0X", "0x"), [sig.upper().replace("0X", "0x"), topic_of(BOB), topic_of(ALICE)],
            "0x" + word((1 << 256) - 1)),
        # An NFT transfer: same signature, a fourth topic and no data.
        log(100, 2, OTHER, [sig, topic_of(ALICE), topic_of(BOB), "0x" + word(7)], "0x"),
        # Short data: not a transfer.
        log(100, 3, TOKEN, [sig, topic_of(ALICE), topic_of(BOB)], "0x1234"),
        # A repeated row with a later fetch time replaces the first.
        log(100, 4, TOKEN, [sig, topic_of(ALICE), topic_of(BOB)], "0x" + word(1)),
        log(100, 4, TOKEN, [sig, topic_of(ALICE), topic_of(BOB)], "0x" + word(2), updated=T0 + dt.timedelta(1)),
        # Outside the committed range: a leftover of a failed run.
        log(900, 0, TOKEN, [sig, topic_of(ALICE), topic_of(BOB)], "0x" + word(9)),
    ]
    logs = dec.prepare_logs(logs_frame(spark, rows), commits_frame(spark, 100, 200))
    got = sorted(
        (r.evt_index, r.contract_address, r["from"], r["to"], r.value)
        for r in dec.decode_event(logs, dec.ERC20_TRANSFER).collect()
    )
    assert got == [
        (0, TOKEN, ALICE, BOB, "5"),
        (1, TOKEN, BOB, ALICE, str((1 << 256) - 1)),
        (4, TOKEN, ALICE, BOB, "2"),
    ]


def test_swap_and_note_decoding(spark):
    swap, note = dec.POOL_SWAP.topic0, dec.BOARD_NOTE.topic0
    text = "gm ✓"  # a made-up board note
    payload = text.encode()
    note_data = word(42) + word(64) + word(len(payload)) + payload.hex().ljust(64, "0")
    bad_utf8 = word(7) + word(64) + word(2) + "fffe".ljust(64, "0")
    past_end = word(8) + word(64) + word(500) + "00" * 32
    rows = [
        log(10, 0, OTHER, [swap, topic_of(ALICE), topic_of(BOB)], "0x" + word(-5) + word(10**30) + word(1 << 200)),
        log(10, 1, OTHER, [note, topic_of(ALICE)], "0x" + note_data),
        log(10, 2, OTHER, [note, topic_of(ALICE)], "0x" + bad_utf8),
        log(10, 3, OTHER, [note, topic_of(ALICE)], "0x" + past_end),
        # A note with a second topic does not match the event.
        log(10, 4, OTHER, [note, topic_of(ALICE), topic_of(BOB)], "0x" + note_data),
    ]
    logs = dec.prepare_logs(logs_frame(spark, rows), commits_frame(spark, 0, 20))
    s = dec.decode_event(logs, dec.POOL_SWAP).first()
    assert (s.sender, s.recipient, s.amount0, s.amount1, s.price) == (ALICE, BOB, "-5", str(10**30), str(1 << 200))
    notes = {r.evt_index: (r.author, r.id, r.text) for r in dec.decode_event(logs, dec.BOARD_NOTE).collect()}
    assert notes == {1: (ALICE, "42", text), 2: (ALICE, "7", None), 3: (ALICE, "8", None)}


def test_lists_and_tuples(spark):
    """Made-up allotments, among them offsets and lengths far beyond the data."""
    def allotment(recipients, amounts, memo, swap=()):
        lists = [word(len(x)) + "".join(x) for x in ([topic_of(r)[2:] for r in recipients], [word(a) for a in amounts])]
        terms = word(9) + word(64) + word(len(memo)) + memo.hex().ljust(-(-len(memo) // 32) * 64, "0")
        at = 160, 160 + len(lists[0]) // 2, 160 + len(lists[0] + lists[1]) // 2
        words = [word(at[0]), word(at[1]), word(3), word(1 << 255), word(at[2])]
        for place, value in swap:
            words[place] = word(value)
        return "0x" + "".join(words) + lists[0] + lists[1] + terms

    cases = [
        (allotment([ALICE, BOB, ALICE], [1, 1 << 200], b"gm"), [ALICE, BOB, ALICE], ["1", str(1 << 200)], ("9", "gm")),
        (allotment([], [5], b""), [], ["5"], ("9", "")),
        (allotment([ALICE], [], b"\xff"), [ALICE], [], ("9", None)),
        *((allotment([ALICE], [5], b"x", [(0, far), (4, far)]), None, ["5"], None) for far in (1 << 30, 1 << 31, 1 << 40, 1 << 59, 1 << 255)),
        (allotment([ALICE], [5], b"x", [(1, 96)]), [ALICE], None, ("9", "x")),  # 2^255 stands where the length is read
    ]
    topics = [dec.GRANT_ALLOTMENT.topic0, topic_of(BOB)]
    logs = dec.latest_logs(logs_frame(spark, [log(1, i, OTHER, topics, c[0]) for i, c in enumerate(cases)]), [dec.GRANT_ALLOTMENT])
    got = {r.evt_index: r for r in dec.decode_event(logs, dec.GRANT_ALLOTMENT).collect()}
    assert len(got) == len(cases)
    for i, (_, recipients, amounts, terms) in enumerate(cases):
        r = got[i]
        assert (r.operator, r.window) == (BOB, ["3", str(1 << 255)])
        assert (r.recipients, r.amounts, r.terms and tuple(r.terms)) == (recipients, amounts, terms), i


def test_lists_of_dynamic_items(spark):
    """Texts and inner lists are found through their offsets; broken ones give NULL."""
    word = lambda n: f"{n:064x}"
    texts = lambda second=96, size=2: word(2) + word(64) + word(second) + word(0) + word(size) + b"ok".hex().ljust(64, "0")
    ids = lambda first=64, n=2: word(n) + word(first) + word(96) + word(0) + word(1) + word(7)
    far = 1 << 255
    cases = [
        (texts(), ids(), ["", "ok"], [[], ["7"]]),
        (texts(second=far), ids(first=far), None, [None, ["7"]]),
        (texts(size=4000), ids(n=far), None, None),
        (word(0), word(0), [], []),
    ]
    data = [f"0x{word(64)}{word(64 + len(a) // 2)}{a}{b}" for a, b, _, _ in cases] + [f"0x{word(far)}{word(1 << 31)}"]
    topics = [dec.BOARD_DIGEST.topic0, topic_of(BOB)]
    logs = dec.latest_logs(logs_frame(spark, [log(1, i, OTHER, topics, d) for i, d in enumerate(data)]))
    got = {r.evt_index: (r.board, r.texts, r.ids) for r in dec.decode_event(logs, dec.BOARD_DIGEST).collect()}
    assert got == {i: (BOB, *c[2:]) for i, c in enumerate([*cases, (None, None, None, None)])}


def test_pool_volume_counts_each_leg_once(spark, tmp_path):
    pools = ["0x" + c * 40 for c in "78"]
    moved, swap = dec.ERC20_TRANSFER.topic0, dec.POOL_SWAP.topic0
    day = dt.timedelta(1)

    def at(row, days):
        return (row[0] + days * day, row[1] + days * day, *row[2:])

    swaps = [log(10, i, p, [swap, topic_of(ALICE), topic_of(BOB)], "0x" + word(1) * 3) for i, p in enumerate([*pools, pools[0]])]
    legs = [(pools[0], pools[1], 1 << 200), (ALICE, pools[0], 5), (ALICE, BOB, 9)]  # the last one touches no pool
    moves = [log(10, 5 + i, TOKEN, [moved, topic_of(a), topic_of(b)], "0x" + word(v)) for i, (a, b, v) in enumerate(legs)]
    other = log(10, 9, TOKEN, [moved, topic_of(ALICE), topic_of(pools[0])], "0x" + word(7), tx=2)  # no swap in it
    logs_frame(spark, [at(r, 1) for r in [*swaps, *moves, other]]).write.parquet(f"{tmp_path}/chain_logs.parquet")
    commits_frame(spark, 1, 20).write.parquet(f"{tmp_path}/load_commits.parquet")
    times = spark.createDataFrame([(1, T0), (10, T0 + day), (20, T0 + 3 * day)], "block_number bigint, block_time timestamp")
    for name in ("chain_blocks", "block_payloads"):
        times.write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame(
        [(TOKEN, T0, "Token", "TKN", 2), (TOKEN, T0, "Token", "TKN", 2)],
        "contract_address string, updated_time timestamp, name string, symbol string, decimals int",
    ).write.parquet(f"{tmp_path}/token_registry.parquet")
    got = rollups.daily_dex_token_volume(spark, str(tmp_path)).collect()
    total = (1 << 200) + 5
    assert [tuple(r) for r in got] == [(TOKEN, (T0 + day).date(), "TKN", 2, 2, str(total), total / 100)]


def test_multi_event_tags_each_log_once(spark):
    specs = dec.KNOWN_EVENTS
    rows = [
        log(5, 0, TOKEN, [dec.ERC20_TRANSFER.topic0, topic_of(ALICE), topic_of(BOB)], "0x" + word(1)),
        log(5, 1, TOKEN, [dec.ERC20_APPROVAL.topic0, topic_of(ALICE), topic_of(BOB)], "0x" + word(2)),
        log(5, 2, OTHER, [dec.POOL_SWAP.topic0, topic_of(ALICE), topic_of(BOB)], "0x" + word(1) + word(2) + word(3)),
        log(5, 3, OTHER, ["0x" + "99" * 32], "0x"),
    ]
    logs = dec.prepare_logs(logs_frame(spark, rows), commits_frame(spark, 0, 20))
    tagged = dec.tag_events(logs, specs)
    got = sorted((r["index"], r.event_name) for r in tagged.collect())
    assert got == [(0, "erc20_evt_transfer"), (1, "erc20_evt_approval"), (2, "pool_evt_swap")]
    for spec in specs:
        single = {r.evt_index for r in dec.decode_event(logs, spec).collect()}
        multi = {r.evt_index for r in dec.decode_tagged(tagged, spec).collect()}
        assert single == multi


def test_token_transfers_joins_and_scaling(spark):
    transfers = spark.createDataFrame(
        [
            (T0.date(), 1, T0, T0, TOKEN, tx_hash(1), 0, ALICE, BOB, "2903239163"),
            (T0.date(), 1, T0, T0, OTHER, tx_hash(1), 1, BOB, ALICE, "10"),
            (T0.date(), 2, T0, T0, TOKEN, tx_hash(9), 0, ALICE, BOB, "1"),  # no transaction: dropped
        ],
        "block_date date, block_number bigint, block_time timestamp, updated_time timestamp, "
        "contract_address string, tx_hash string, evt_index int, from string, to string, value string",
    )
    txs = spark.createDataFrame([(1, tx_hash(1), ALICE, TOKEN, "0xa9059cbb")],
                                "block_number bigint, hash string, from string, to string, method_id string")
    registry = spark.createDataFrame(
        [
            (TOKEN.upper().replace("0X", "0x"), T0, None, None, None),
            (TOKEN, T0 + dt.timedelta(1), "Token", "TKN", 6),
            (TOKEN, T0 + dt.timedelta(2), None, None, None),  # a later failed fetch
        ],
        "contract_address string, updated_time timestamp, name string, symbol string, decimals int",
    )
    out = {r.evt_index: r for r in tok.token_transfers(transfers, txs, tok.registry_current(registry)).collect()}
    assert set(out) == {0, 1}
    assert out[0].symbol == "TKN" and out[0].value == 2903.2391629999997
    assert out[1].symbol is None and out[1].value is None
    assert out[0].tx_method_id == "0xa9059cbb"


def test_holder_balances_and_top_holders(spark):
    big = (1 << 256) - 1
    rows = [(TOKEN, ALICE, BOB, str(big), tx_hash(1), 0), (TOKEN, BOB, ALICE, "1", tx_hash(2), 0),
            (TOKEN, ALICE, ALICE, "7", tx_hash(3), 0), (OTHER, BOB, ALICE, "3", tx_hash(4), 0)]
    transfers = spark.createDataFrame(rows, "contract_address string, from string, to string, value string, "
                                            "tx_hash string, evt_index int")
    balances = {(r.contract_address, r.holder): (r.balance, r.transfers)
                for r in tok.holder_balances(transfers).collect()}
    assert balances == {
        (TOKEN, ALICE): (str(-big + 1), 3),
        (TOKEN, BOB): (str(big - 1), 2),
        (OTHER, BOB): ("-3", 1),
        (OTHER, ALICE): ("3", 1),
    }
    top = [(r.contract_address, r.rank, r.holder) for r in
           tok.top_holders(tok.holder_balances(transfers), 1).orderBy("contract_address").collect()]
    assert top == [(TOKEN, 1, BOB), (OTHER, 1, ALICE)]


def test_decoded_columns_follow_the_abi(spark):
    assert dec.ERC20_TRANSFER.table_name == "erc20_evt_transfer"
    logs = dec.prepare_logs(logs_frame(spark, []), commits_frame(spark, 0, 1))
    cols = dec.decode_event(logs, dec.POOL_SWAP).columns
    assert cols == dec.ENVELOPE + ["sender", "recipient", "amount0", "amount1", "price"]
    assert logs.where(F.lit(False)).count() == 0


def test_mint_burn_daily_is_exact(spark, tmp_path):
    from ledgerloom.plans import tokens as token_plans

    zero = "0x" + "0" * 40
    sig = dec.ERC20_TRANSFER.topic0
    big = (1 << 200) + 7
    rows = [
        log(10, 0, TOKEN, [sig, topic_of(zero), topic_of(ALICE)], "0x" + word(big)),
        log(10, 1, TOKEN, [sig, topic_of(zero), topic_of(BOB)], "0x" + word(big)),
        log(10, 2, TOKEN, [sig, topic_of(ALICE), topic_of(zero)], "0x" + word(5), tx=2),
        log(10, 3, TOKEN, [sig, topic_of(ALICE), topic_of(BOB)], "0x" + word(9), tx=3),
    ]
    folder = tmp_path / "chain"
    folder.mkdir()
    logs_frame(spark, rows[:2]).write.parquet(str(folder / "chain_logs.parquet"))
    logs_frame(spark, rows[2:]).write.parquet(str(folder / "supply_logs.parquet"))
    commits_frame(spark, 0, 20).write.parquet(str(folder / "load_commits.parquet"))
    got = token_plans.token_mint_burn_daily(spark, str(folder)).collect()
    assert [(r.contract_address, r.mints, r.burns, r.minted, r.burned, r.net_supply_change) for r in got] == [
        (TOKEN, 2, 1, str(2 * big), "5", str(2 * big - 5))
    ]


def _abi_string(raw: bytes, offset: int = 32) -> str:
    pad = (32 - len(raw) % 32) % 32
    return "0x" + f"{offset:064x}" + f"{len(raw):064x}" + (raw + b"\0" * pad).hex()
