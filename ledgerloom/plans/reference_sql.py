"""Reference SQL (DuckDB dialect) for the queries whose result can be stated in SQL.

Each query reads the stored tables registered as views under their names. The SQL is
written from each query's definition alone and shares no code with the Spark plans,
so comparing the two catches decoding and join mistakes. ``updated_time`` columns hold
the time of decoding and are left out. 256-bit words become exact integers by summing
powers of two (built by doubling) over their set bits, since the engine's fixed-width
integers stop at 128 bits.
"""

from __future__ import annotations

TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
APPROVAL_TOPIC = "0x8c5be1e5ebec7d5bd14f71427d1e84f3dd0314c0f7b2291e5b200ac8c7c3b925"
SWAP_TOPIC = "0x86cc8bfdfdfabc765ac3e479a03d9e964b00478f3dd26615949fa6b475904b02"
NOTE_TOPIC = "0x271413fb3513c2dcc1003dafb6074d059d9bbc6af070e6b87af3c9d052bfd706"
UINT256_MAX = "115792089237316195423570985008687907853269984665640564039457584007913129639935"

POWERS_OF_TWO_CTE = """pow2(i, p) AS (
    SELECT 0, 1::BIGNUM
    UNION ALL SELECT i + 1, p + p FROM pow2 WHERE i < 255
)"""

COMMITTED_LOGS_CTE = """committed_logs AS (
    SELECT * FROM chain_logs l
    WHERE EXISTS (SELECT 1 FROM load_commits c WHERE c.table_name = 'chain_logs'
                  AND l.block_number BETWEEN c.from_block AND c.to_block)
    QUALIFY row_number() OVER (PARTITION BY lower(tx_hash), "index" ORDER BY updated_time DESC) = 1
), hex_logs AS (
    SELECT *, regexp_replace(lower(data), '^0x', '') AS d FROM committed_logs
)"""


def _event_logs(name: str, topic: str, indexed: int, head_words: int) -> str:
    topics = []
    for k in range(2, 5):
        topics.append(f"topic{k} IS NOT NULL" if k - 2 < indexed else f"topic{k} IS NULL")
    return f"""{name} AS (
    SELECT block_date, block_number, block_time, lower(contract_address) AS contract_address,
           lower(tx_hash) AS tx_hash, "index" AS evt_index, topic2, topic3, d
    FROM hex_logs
    WHERE lower(topic1) = '{topic}' AND {' AND '.join(topics)} AND length(d) >= {64 * head_words}
)"""


TRANSFER_CTES = f"""{COMMITTED_LOGS_CTE},
{_event_logs("transfer_logs", TRANSFER_TOPIC, 2, 1)},
transfer_words AS (
    SELECT *, substr(d, 1, 64) AS w FROM transfer_logs
),
transfer_values AS (
    SELECT t.tx_hash, t.evt_index, coalesce(sum(p2.p)::VARCHAR, '0') AS value
    FROM transfer_words t LEFT JOIN pow2 p2
      ON ((('0x' || substr(t.w, 64 - (p2.i // 4), 1))::INTEGER >> (p2.i % 4)) & 1) = 1
    GROUP BY t.tx_hash, t.evt_index
),
transfers AS (
    SELECT t.block_date, t.block_number, t.block_time, t.contract_address, t.tx_hash, t.evt_index,
           '0x' || right(lower(t.topic2), 40) AS "from", '0x' || right(lower(t.topic3), 40) AS "to",
           v.value
    FROM transfer_words t JOIN transfer_values v USING (tx_hash, evt_index)
)"""

APPROVAL_CTES = f"""{_event_logs("approval_logs", APPROVAL_TOPIC, 2, 1)},
approval_words AS (
    SELECT *, substr(d, 1, 64) AS w FROM approval_logs
),
approval_values AS (
    SELECT a.tx_hash, a.evt_index, coalesce(sum(p2.p)::VARCHAR, '0') AS value
    FROM approval_words a LEFT JOIN pow2 p2
      ON ((('0x' || substr(a.w, 64 - (p2.i // 4), 1))::INTEGER >> (p2.i % 4)) & 1) = 1
    GROUP BY a.tx_hash, a.evt_index
),
approvals AS (
    SELECT a.block_date, a.block_number, a.block_time, a.contract_address, a.tx_hash, a.evt_index,
           '0x' || right(lower(a.topic2), 40) AS owner, '0x' || right(lower(a.topic3), 40) AS spender,
           v.value
    FROM approval_words a JOIN approval_values v USING (tx_hash, evt_index)
)"""

COMMITTED_TXS_CTE = """committed_txs AS (
    SELECT * FROM chain_txs x
    WHERE EXISTS (SELECT 1 FROM load_commits c WHERE c.table_name = 'chain_txs'
                  AND x.block_number BETWEEN c.from_block AND c.to_block)
    QUALIFY row_number() OVER (PARTITION BY lower(hash) ORDER BY updated_time DESC) = 1
)"""

REGISTRY_CTE = """registry AS (
    SELECT lower(contract_address) AS contract_address, name, symbol, decimals FROM token_registry
    QUALIFY row_number() OVER (PARTITION BY lower(contract_address)
                               ORDER BY (name IS NULL), updated_time DESC) = 1
)"""

TOKEN_TRANSFERS_CTE = """token_transfers AS (
    SELECT t.block_date, t.block_number, t.block_time, t.contract_address, r.symbol, r.decimals,
           t.tx_hash, t.evt_index, t."from", t."to",
           CAST(t.value AS DOUBLE) * pow(10.0, -r.decimals) AS value,
           t.value AS raw_value,
           x."from" AS tx_from, x."to" AS tx_to, x.method_id AS tx_method_id
    FROM transfers t
    JOIN committed_txs x ON x.block_number = t.block_number AND lower(x.hash) = t.tx_hash
    LEFT JOIN registry r ON r.contract_address = t.contract_address
)"""

TOKEN_TRANSFER_CTES = f"""{TRANSFER_CTES},
{COMMITTED_TXS_CTE},
{REGISTRY_CTE},
{TOKEN_TRANSFERS_CTE}"""

UNIQUE_TXS_CTE = """unique_txs AS (
    SELECT * FROM chain_txs
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY updated_time DESC) = 1
)"""


def _with(ctes: str, body: str, recursive: bool = True) -> str:
    head = "WITH RECURSIVE" if recursive else "WITH"
    return f"{head} {POWERS_OF_TWO_CTE},\n{ctes}\n{body}"


DECODE_ERC20_TRANSFERS_SQL = _with(TRANSFER_CTES, """
SELECT block_date, block_number, block_time, contract_address, tx_hash, evt_index, "from", "to", value
FROM transfers""")

DECODE_ERC20_APPROVALS_SQL = _with(f"{COMMITTED_LOGS_CTE},\n{APPROVAL_CTES}", """
SELECT block_date, block_number, block_time, contract_address, tx_hash, evt_index, owner, spender, value
FROM approvals""")

SWAP_CTES = f"""{_event_logs("swap_logs", SWAP_TOPIC, 2, 3)},
swap_words AS (
    SELECT tx_hash, evt_index, slot, w,
           substr(w, 1, 1) IN ('8','9','a','b','c','d','e','f') AND slot < 2 AS negative
    FROM (SELECT tx_hash, evt_index, unnest([0, 1, 2]) AS slot, d FROM swap_logs)
    CROSS JOIN LATERAL (SELECT substr(d, slot * 64 + 1, 64) AS w)
),
swap_magnitudes AS (
    SELECT s.tx_hash, s.evt_index, s.slot, s.negative,
           coalesce(sum(p2.p), 0::BIGNUM) + CASE WHEN s.negative THEN 1::BIGNUM ELSE 0::BIGNUM END AS m
    FROM (SELECT *, CASE WHEN negative THEN translate(w, '0123456789abcdef', 'fedcba9876543210') ELSE w END AS u
          FROM swap_words) s
    LEFT JOIN pow2 p2
      ON ((('0x' || substr(s.u, 64 - (p2.i // 4), 1))::INTEGER >> (p2.i % 4)) & 1) = 1
    GROUP BY s.tx_hash, s.evt_index, s.slot, s.negative
),
swap_values AS (
    SELECT tx_hash, evt_index,
           max(CASE WHEN slot = 0 THEN (CASE WHEN negative THEN '-' ELSE '' END) || m::VARCHAR END) AS amount0,
           max(CASE WHEN slot = 1 THEN (CASE WHEN negative THEN '-' ELSE '' END) || m::VARCHAR END) AS amount1,
           max(CASE WHEN slot = 2 THEN m::VARCHAR END) AS price
    FROM swap_magnitudes GROUP BY tx_hash, evt_index
),
swaps AS (
    SELECT l.block_date, l.block_number, l.block_time, l.contract_address, l.tx_hash, l.evt_index,
           '0x' || right(lower(l.topic2), 40) AS sender, '0x' || right(lower(l.topic3), 40) AS recipient,
           v.amount0, v.amount1, v.price
    FROM swap_logs l JOIN swap_values v USING (tx_hash, evt_index)
)"""

DECODE_POOL_SWAPS_SQL = _with(f"{COMMITTED_LOGS_CTE},\n{SWAP_CTES}", """
SELECT block_date, block_number, block_time, contract_address, tx_hash, evt_index, sender, recipient,
       amount0, amount1, price
FROM swaps""")

NOTE_CTES = f"""{_event_logs("note_logs", NOTE_TOPIC, 1, 2)},
note_parts AS (
    SELECT *, substr(d, 1, 64) AS id_word, substr(d, 65, 64) AS off_word FROM note_logs
),
note_ids AS (
    SELECT n.tx_hash, n.evt_index, coalesce(sum(p2.p)::VARCHAR, '0') AS id
    FROM note_parts n LEFT JOIN pow2 p2
      ON ((('0x' || substr(n.id_word, 64 - (p2.i // 4), 1))::INTEGER >> (p2.i % 4)) & 1) = 1
    GROUP BY n.tx_hash, n.evt_index
),
note_offsets AS (
    SELECT *,
           CASE WHEN substr(off_word, 1, 49) = repeat('0', 49)
                THEN ('0x' || substr(off_word, 50, 15))::BIGINT END AS o
    FROM note_parts
),
note_lengths AS (
    SELECT *,
           CASE WHEN o IS NOT NULL AND o * 2 + 64 <= length(d)
                     AND substr(d, o * 2 + 1, 49) = repeat('0', 49)
                THEN ('0x' || substr(d, o * 2 + 50, 15))::BIGINT END AS n
    FROM note_offsets
),
notes AS (
    SELECT l.block_date, l.block_number, l.block_time, l.contract_address, l.tx_hash, l.evt_index,
           '0x' || right(lower(l.topic2), 40) AS author, i.id,
           CASE WHEN l.n IS NOT NULL AND l.o + 32 + l.n <= length(l.d) / 2
                THEN try(decode(unhex(substr(l.d, l.o * 2 + 65, l.n * 2)))) END AS text
    FROM note_lengths l JOIN note_ids i USING (tx_hash, evt_index)
)"""

DECODE_NOTE_EVENTS_SQL = _with(f"{COMMITTED_LOGS_CTE},\n{NOTE_CTES}", """
SELECT block_date, block_number, block_time, contract_address, tx_hash, evt_index, author, id, text
FROM notes""")

DECODE_MULTI_EVENT_SQL = f"""WITH {COMMITTED_LOGS_CTE},
{_event_logs("transfer_logs", TRANSFER_TOPIC, 2, 1)},
{_event_logs("approval_logs", APPROVAL_TOPIC, 2, 1)},
{_event_logs("swap_logs", SWAP_TOPIC, 2, 3)},
{_event_logs("note_logs", NOTE_TOPIC, 1, 2)}
SELECT 'erc20_evt_transfer' AS event_name, block_number, block_time, contract_address, tx_hash, evt_index FROM transfer_logs
UNION ALL SELECT 'erc20_evt_approval', block_number, block_time, contract_address, tx_hash, evt_index FROM approval_logs
UNION ALL SELECT 'pool_evt_swap', block_number, block_time, contract_address, tx_hash, evt_index FROM swap_logs
UNION ALL SELECT 'board_evt_note', block_number, block_time, contract_address, tx_hash, evt_index FROM note_logs"""

UNION_DECODED_EVENTS_SQL = _with(f"{TRANSFER_CTES},\n{APPROVAL_CTES}", """
SELECT 'Transfer' AS event_name, block_date, block_number, block_time, contract_address, tx_hash, evt_index,
       "from", "to", NULL::VARCHAR AS owner, NULL::VARCHAR AS spender, value FROM transfers
UNION ALL
SELECT 'Approval', block_date, block_number, block_time, contract_address, tx_hash, evt_index,
       NULL, NULL, owner, spender, value FROM approvals""")

LABEL_TICKERS_CTE = """tickers AS (
    SELECT lower(trim(address)) AS address, min(etf_ticker) AS ticker
    FROM address_labels WHERE etf_ticker IS NOT NULL GROUP BY 1
)"""

DECODE_TRANSFERS_LABELLED_SQL = _with(f"{TRANSFER_CTES},\n{LABEL_TICKERS_CTE}", """
SELECT t.tx_hash, t.evt_index, t.block_number, t.contract_address, t."from", t."to", t.value,
       f.ticker AS from_ticker, o.ticker AS to_ticker
FROM transfers t
LEFT JOIN tickers f ON f.address = t."from"
LEFT JOIN tickers o ON o.address = t."to"
""")

TOKEN_TRANSFERS_SQL = _with(TOKEN_TRANSFER_CTES, """
SELECT block_date, block_number, block_time, contract_address, symbol, decimals, tx_hash, evt_index,
       "from", "to", value, tx_from, tx_to, tx_method_id
FROM token_transfers""")

TOP_TOKENS_BY_TRANSFERS_SQL = _with(TRANSFER_CTES, """
SELECT row_number() OVER (ORDER BY count(*) DESC, contract_address)::INTEGER AS rank, contract_address,
       count(*) AS transfers
FROM transfers GROUP BY contract_address ORDER BY rank LIMIT 10""")

TOP_BLOCKS_BY_TRANSFERS_SQL = _with(TRANSFER_CTES, """
SELECT row_number() OVER (ORDER BY count(*) DESC, block_number)::INTEGER AS rank, block_number,
       count(*) AS transfers
FROM transfers GROUP BY block_number ORDER BY rank LIMIT 10""")

MULTI_TRANSFER_TXS_SQL = _with(TRANSFER_CTES, """
SELECT tx_hash, min(block_number) AS block_number, count(*) AS transfers,
       count(DISTINCT contract_address) AS tokens
FROM transfers GROUP BY tx_hash HAVING count(*) >= 2""")

ORPHAN_AND_TOTAL_COUNTS_SQL = _with(f"""{TRANSFER_CTES},
committed_tx_keys AS (
    SELECT DISTINCT block_number, lower(hash) AS hash FROM chain_txs x
    WHERE EXISTS (SELECT 1 FROM load_commits c WHERE c.table_name = 'chain_txs'
                  AND x.block_number BETWEEN c.from_block AND c.to_block)
)""", """
SELECT count(*) AS total_transfers,
       count(*) FILTER (WHERE k.hash IS NULL) AS orphan_transfers
FROM transfers t LEFT JOIN committed_tx_keys k ON k.block_number = t.block_number AND k.hash = t.tx_hash""")

TOKENS_MISSING_METADATA_SQL = _with(TRANSFER_CTES, """
SELECT contract_address, count(*) AS transfers, max(block_number) AS last_block
FROM transfers
WHERE contract_address NOT IN (SELECT lower(contract_address) FROM token_registry WHERE name IS NOT NULL)
GROUP BY contract_address""")

HOLDER_BALANCES_CTE = """legs AS (
    SELECT contract_address, "to" AS holder, value::BIGNUM AS amount, tx_hash, evt_index FROM transfers
    UNION ALL
    SELECT contract_address, "from", 0::BIGNUM - value::BIGNUM, tx_hash, evt_index FROM transfers
),
balances AS (
    SELECT contract_address, holder, sum(amount) AS balance, count(DISTINCT (tx_hash, evt_index)) AS transfers
    FROM legs GROUP BY contract_address, holder
)"""

TOKEN_HOLDER_BALANCES_SQL = _with(f"{TRANSFER_CTES},\n{HOLDER_BALANCES_CTE}", """
SELECT contract_address, holder, balance::VARCHAR AS balance, transfers FROM balances""")

TOP_HOLDERS_PER_TOKEN_SQL = _with(f"{TRANSFER_CTES},\n{HOLDER_BALANCES_CTE}", """
SELECT contract_address, rank, holder, balance FROM (
    SELECT contract_address, holder, balance::VARCHAR AS balance,
           row_number() OVER (PARTITION BY contract_address ORDER BY balance DESC, holder)::INTEGER AS rank
    FROM balances
) WHERE rank <= 5""")

WHALE_TRANSFERS_SQL = _with(TOKEN_TRANSFER_CTES, """
SELECT tx_hash, evt_index, contract_address, symbol, "from", "to", value
FROM token_transfers WHERE value >= 1000000""")

SELF_TRANSFERS_SQL = _with(TOKEN_TRANSFER_CTES, """
SELECT 'self' AS kind, tx_hash, evt_index, contract_address, "from", "to", tx_to
FROM token_transfers WHERE lower("from") = lower("to")
UNION ALL
SELECT 'routed', tx_hash, evt_index, contract_address, "from", "to", tx_to
FROM token_transfers WHERE tx_to IS NOT NULL AND lower(tx_to) <> lower(contract_address)""")

FILTER_TRANSFERS_SQL = _with(TOKEN_TRANSFER_CTES, """
SELECT tx_hash, evt_index, block_number, symbol, decimals, value
FROM token_transfers
WHERE (symbol IN ('ARD', 'SOLX') OR (decimals BETWEEN 6 AND 8 AND value > 100))
  AND block_number BETWEEN (SELECT min(block_number) FROM token_transfers) + 1000
                       AND (SELECT max(block_number) FROM token_transfers)""")

FILTER_NULL_NAN_SQL = _with(TOKEN_TRANSFER_CTES, """
SELECT tx_hash, evt_index, contract_address,
       CASE WHEN decimals IS NULL THEN 'no_decimals' ELSE 'not_finite' END AS reason
FROM token_transfers WHERE decimals IS NULL OR isnan(value) OR isinf(value)""")

PREVIEW_SORTED_SQL = _with(TOKEN_TRANSFER_CTES, """
SELECT row_number() OVER (ORDER BY block_number DESC, evt_index DESC)::INTEGER AS position,
       block_number, evt_index, tx_hash, contract_address, symbol, value
FROM token_transfers ORDER BY position LIMIT 20""")

UNLIMITED_APPROVALS_SQL = _with(f"{COMMITTED_LOGS_CTE},\n{APPROVAL_CTES}", f"""
SELECT contract_address, owner, spender, block_number, tx_hash FROM (
    SELECT *, row_number() OVER (PARTITION BY contract_address, owner, spender
                                 ORDER BY block_number DESC, evt_index DESC) AS rn
    FROM approvals
) WHERE rn = 1 AND value = '{UINT256_MAX}'""")

SWAP_POOL_DAILY_ACTIVITY_SQL = _with(f"{COMMITTED_LOGS_CTE},\n{SWAP_CTES}", """
SELECT contract_address, (block_time AT TIME ZONE 'UTC')::DATE AS day, count(*) AS swaps,
       count(DISTINCT sender) AS senders, count(DISTINCT recipient) AS recipients
FROM swaps GROUP BY 1, 2""")

TABLE_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, min(block_number) AS min_block, max(block_number) AS max_block, "
    f"min(block_time) AS min_time, max(block_time) AS max_time FROM {t}"
    for t in ["block_payloads", "receipt_payloads", "chain_blocks", "chain_txs", "chain_logs"]
)

DAILY_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, block_date, count(*) AS rows, min(block_number) AS min_block, "
    f"max(block_number) AS max_block FROM {t} GROUP BY block_date"
    for t in ["chain_txs", "chain_logs"]
)

DISTINCT_BLOCKS_PER_DAY_SQL = """
SELECT (block_time AT TIME ZONE 'UTC')::DATE AS day, count(DISTINCT block_number) AS blocks,
       count(DISTINCT (tx_hash, "index")) AS logs
FROM chain_logs GROUP BY 1"""

BLOCK_GAPS_LAG_SQL = """
WITH b AS (SELECT DISTINCT block_number, (block_time AT TIME ZONE 'UTC')::DATE AS day FROM chain_blocks)
SELECT block_number, day, lag(block_number) OVER (PARTITION BY day ORDER BY block_number) AS prev_block,
       block_number - lag(block_number) OVER (PARTITION BY day ORDER BY block_number) AS gap
FROM b"""

TOP_METHOD_IDS_SQL = f"""WITH {UNIQUE_TXS_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, method_id)::INTEGER AS rank, method_id,
       count(*) AS transactions, count(*) FILTER (WHERE NOT success) AS failed
FROM unique_txs WHERE method_id IS NOT NULL GROUP BY method_id ORDER BY rank LIMIT 10"""

FAILED_TX_RATE_BY_METHOD_SQL = f"""WITH {UNIQUE_TXS_CTE}
SELECT method_id, count(*) AS transactions, count(*) FILTER (WHERE NOT success) AS failed,
       (count(*) FILTER (WHERE NOT success))::DOUBLE / count(*) AS failure_rate
FROM unique_txs GROUP BY method_id"""

DAILY_FEE_SUMMARY_SQL = f"""WITH {UNIQUE_TXS_CTE}
SELECT (block_time AT TIME ZONE 'UTC')::DATE AS day, count(*) AS transactions,
       count(*) FILTER (WHERE NOT success) AS failed,
       sum(gas_used * gas_price)::DECIMAL(38,0) AS fees_wei,
       coalesce(sum(gas_used * priority_fee_per_gas), 0)::DECIMAL(38,0) AS tips_wei
FROM unique_txs GROUP BY 1"""

ADDRESS_FIRST_SEEN_SQL = f"""WITH {UNIQUE_TXS_CTE}
SELECT lower("from") AS address, min(block_number) AS first_block,
       arg_min(block_time, block_number) AS first_time, count(*) AS transactions
FROM unique_txs GROUP BY 1"""

REORGED_BLOCKS_SQL = """
WITH v AS (
    SELECT block_number, updated_time, number_tx,
           lower(json_extract_string(try_cast(transactions AS JSON), '$.hash')) AS hash
    FROM block_payloads
)
SELECT block_number, count(DISTINCT hash) AS versions, arg_max(hash, updated_time) AS kept_hash,
       arg_max(number_tx, updated_time) AS kept_tx
FROM v WHERE hash IS NOT NULL GROUP BY block_number HAVING count(DISTINCT hash) >= 2"""

RANGE_SCAN_SQL = """
SELECT * FROM chain_logs
WHERE block_number BETWEEN (SELECT min(block_number) FROM chain_logs) + 100
                       AND (SELECT min(block_number) FROM chain_logs) + 399"""

EXTRACT_BLOCKS_SQL = """
WITH b AS (SELECT * FROM block_payloads QUALIFY row_number() OVER (PARTITION BY block_number ORDER BY updated_time DESC) = 1),
     r AS (SELECT * FROM receipt_payloads QUALIFY row_number() OVER (PARTITION BY block_number ORDER BY updated_time DESC) = 1)
SELECT b.block_date, b.block_number, b.block_time, b.number_tx, r.number_logs
FROM b JOIN r USING (block_number)"""

LOAD_ADDRESS_LABELS_SQL = """
WITH c AS (
    SELECT trim(issuer) AS issuer, lower(trim(address)) AS address, trim(etf_ticker) AS etf_ticker,
           track_inflow, track_outflow, inverse_values
    FROM address_labels
    WHERE etf_ticker IS NOT NULL AND regexp_full_match(lower(trim(address)), '0x[0-9a-f]{40}')
)
SELECT min(issuer) AS issuer, address, etf_ticker, bool_or(track_inflow) AS track_inflow,
       bool_or(track_outflow) AS track_outflow, bool_or(inverse_values) AS inverse_values
FROM c GROUP BY address, etf_ticker"""

FUND_WALLET_STATEMENT_SQL = _with(f"""{TRANSFER_CTES},
{COMMITTED_TXS_CTE},
wallets AS (
    SELECT DISTINCT lower(trim(address)) AS wallet FROM address_labels
    WHERE etf_ticker IS NOT NULL AND regexp_full_match(lower(trim(address)), '0x[0-9a-f]{{40}}')
),
moved AS (
    SELECT t.contract_address AS asset, t.tx_hash, t.block_number, t.block_time, l.tx_index::BIGINT AS place,
           t."from", t."to", t.value::BIGNUM AS amount, '0'::BIGNUM AS fee
    FROM transfers t JOIN committed_logs l ON lower(l.tx_hash) = t.tx_hash AND l."index" = t.evt_index
    UNION ALL
    SELECT 'coin', lower(hash), block_number, block_time, "index"::BIGINT, lower("from"), lower("to"),
           CASE WHEN success THEN replace(value::VARCHAR, '.', '') ELSE '0' END::BIGNUM,
           (gas_used::HUGEINT * gas_price::HUGEINT)::VARCHAR::BIGNUM
    FROM committed_txs
),
legs AS (
    SELECT "to" AS wallet, asset, tx_hash, block_number, block_time, place, amount AS change FROM moved
    UNION ALL
    SELECT "from", asset, tx_hash, block_number, block_time, place, '0'::BIGNUM - amount - fee FROM moved
),
changes AS (
    SELECT wallet, asset, tx_hash, min(block_number) AS block_number, min(block_time) AS block_time, min(place) AS place, sum(change) AS change
    FROM legs JOIN wallets USING (wallet) GROUP BY ALL
)""", """
SELECT wallet, asset, tx_hash, block_number, block_time, change::VARCHAR AS change,
       (sum(change) OVER (PARTITION BY wallet, asset ORDER BY block_number, place, tx_hash ROWS UNBOUNDED PRECEDING))::VARCHAR AS balance
FROM changes""")

CONTRACT_BALANCE_CALLS_SQL = _with("""calls AS (
    SELECT lower(contract_address) AS contract_address,
           '0x' || lower(substr(call_data, 35, 40)) AS holder, block_number, attempt, replied_at, result, error
    FROM call_replies WHERE lower(substr(call_data, 1, 10)) = '0x70a08231'
),
best AS (
    SELECT * FROM calls
    QUALIFY row_number() OVER (PARTITION BY contract_address, holder, block_number
                               ORDER BY (error IS NULL) DESC, attempt DESC, replied_at DESC) = 1
),
words AS (
    SELECT *, substr(regexp_replace(lower(result), '^0x', ''), 1, 64) AS w FROM best WHERE error IS NULL
),
vals AS (
    SELECT contract_address, holder, block_number, coalesce(sum(p2.p)::VARCHAR, '0') AS balance
    FROM words LEFT JOIN pow2 p2
      ON ((('0x' || substr(w, 64 - (p2.i // 4), 1))::INTEGER >> (p2.i % 4)) & 1) = 1
    WHERE regexp_full_match(w, '[0-9a-f]{64}')
    GROUP BY contract_address, holder, block_number
)""", """
SELECT b.contract_address, b.holder, b.block_number, v.balance
FROM best b LEFT JOIN vals v USING (contract_address, holder, block_number)""")

LOAD_GATED_RANGE_SQL = """
WITH span AS (SELECT table_name, min(from_block) AS lo, max(to_block) AS hi FROM load_commits GROUP BY 1),
edges(table_name, upstream) AS (VALUES ('chain_blocks', 'block_payloads'), ('chain_blocks', 'receipt_payloads'),
    ('chain_txs', 'block_payloads'), ('chain_txs', 'receipt_payloads'), ('chain_logs', 'receipt_payloads')),
a AS (
    SELECT e.table_name, max(s.lo) AS a_lo, min(s.hi) AS a_hi, count(*) FILTER (WHERE s.lo IS NULL) AS missing
    FROM edges e LEFT JOIN span s ON s.table_name = e.upstream GROUP BY 1
),
j AS (SELECT a.*, o.lo AS o_lo, o.hi AS o_hi FROM a LEFT JOIN span o USING (table_name)),
k AS (
    SELECT *, CASE WHEN o_hi IS NULL THEN a_lo ELSE o_hi + 1 END AS r_lo,
              CASE WHEN o_hi IS NULL THEN least(a_lo + 299, a_hi) ELSE least(o_hi + 300, a_hi) END AS r_hi
    FROM j
),
s AS (
    SELECT *, CASE WHEN missing > 0 OR a_lo > a_hi OR o_hi >= a_hi THEN 'up_to_date'
                   WHEN o_hi + 1 < a_lo THEN 'gap'
                   WHEN r_lo > r_hi THEN 'up_to_date' ELSE 'load' END AS status
    FROM k
)
SELECT table_name, status, CASE WHEN status = 'load' THEN r_lo END AS from_block,
       CASE WHEN status = 'load' THEN r_hi END AS to_block
FROM s"""

KNOWN_BLOCKS_CTE = """known AS (
    SELECT block_number, block_time FROM chain_blocks
    UNION SELECT block_number, block_time FROM block_payloads
),
span AS (SELECT table_name, min(from_block) AS from_block, max(to_block) AS to_block FROM load_commits GROUP BY 1)"""

BLOCK_TIME_BOUNDS_SQL = f"""WITH {KNOWN_BLOCKS_CTE}
SELECT s.table_name, s.from_block, s.to_block,
       (SELECT min(block_time) FROM known k WHERE k.block_number BETWEEN s.from_block AND s.to_block) AS from_time,
       (SELECT max(block_time) FROM known k WHERE k.block_number BETWEEN s.from_block AND s.to_block) AS to_time
FROM span s"""

CHECK_UNIQUE_SQL = """
SELECT 'blocks_unique' AS "check", count(*) AS violations, count(*) = 0 AS passed
FROM (SELECT block_number FROM chain_blocks GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'txs_unique', count(*), count(*) = 0 FROM (SELECT hash FROM chain_txs GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'logs_unique', count(*), count(*) = 0
          FROM (SELECT tx_hash, "index" FROM chain_logs GROUP BY 1, 2 HAVING count(*) > 1)
UNION ALL SELECT 'registry_unique', count(*), count(*) = 0
          FROM (SELECT lower(contract_address) FROM token_registry GROUP BY 1 HAVING count(*) > 1)"""

CHECK_FORMAT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NOT NULL AND NOT "
    f"regexp_full_match(\"{c}\", '0x[0-9a-f]{{{n}}}')) AS violations, "
    f"count(*) FILTER (WHERE \"{c}\" IS NOT NULL AND NOT regexp_full_match(\"{c}\", '0x[0-9a-f]{{{n}}}')) = 0 AS passed "
    f"FROM {t}"
    for t, c, n in [
        ("chain_logs", "contract_address", 40), ("chain_logs", "tx_hash", 64), ("chain_logs", "block_hash", 64),
        ("chain_txs", "from", 40), ("chain_txs", "to", 40), ("chain_txs", "hash", 64),
        ("token_registry", "contract_address", 40), ("address_labels", "address", 40),
    ]
)

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS violations, "
    f"count(*) FILTER (WHERE \"{c}\" IS NULL) = 0 AS passed FROM {t}"
    for t, cols in [
        ("chain_logs", ["block_date", "block_number", "block_time", "contract_address", "topic1", "data", "tx_hash", "index"]),
        ("chain_txs", ["hash", "from", "gas_used", "success", "value"]),
        ("token_registry", ["name", "symbol", "decimals"]),
    ]
    for c in cols
)

CHECK_ROW_RULES_SQL = _with(TRANSFER_CTES, """
SELECT 'txs_date_vs_time' AS rule, count(*) FILTER (WHERE block_date <> (block_time AT TIME ZONE 'UTC')::DATE) AS violations
FROM chain_txs
UNION ALL SELECT 'gas_used_over_limit', count(*) FILTER (WHERE gas_used > gas_limit) FROM chain_txs
UNION ALL SELECT 'negative_value', count(*) FILTER (WHERE value < 0) FROM chain_txs
UNION ALL SELECT 'logs_date_vs_time', count(*) FILTER (WHERE block_date <> (block_time AT TIME ZONE 'UTC')::DATE) FROM chain_logs
UNION ALL SELECT 'decimals_over_30', count(*) FILTER (WHERE decimals > 30) FROM token_registry
UNION ALL SELECT 'zero_value_transfers', count(*) FILTER (WHERE value = '0') FROM transfers""")

DAILY_ACTIVE_CONTRACTS_SQL = _with(f"""{TRANSFER_CTES},
{KNOWN_BLOCKS_CTE},
bounds AS (
    SELECT s.table_name,
           (SELECT min(block_time) FROM known k WHERE k.block_number BETWEEN s.from_block AND s.to_block) AS from_time,
           (SELECT max(block_time) FROM known k WHERE k.block_number BETWEEN s.from_block AND s.to_block) AS to_time
    FROM span s WHERE s.table_name = 'chain_logs'
)""", """
SELECT (t.block_time AT TIME ZONE 'UTC')::DATE AS day, count(DISTINCT t.contract_address) AS active_contracts
FROM transfers t, bounds b
WHERE b.from_time < ((t.block_time AT TIME ZONE 'UTC')::DATE)::TIMESTAMP AT TIME ZONE 'UTC'
  AND b.to_time >= (((t.block_time AT TIME ZONE 'UTC')::DATE + 1)::TIMESTAMP) AT TIME ZONE 'UTC'
GROUP BY 1""")

HOURLY_TRANSFER_COUNTS_SQL = _with(f"""{TRANSFER_CTES},
{KNOWN_BLOCKS_CTE},
bounds AS (
    SELECT s.table_name, s.from_block,
           (SELECT min(block_time) FROM known k WHERE k.block_number BETWEEN s.from_block AND s.to_block) AS from_time,
           (SELECT max(block_time) FROM known k WHERE k.block_number BETWEEN s.from_block AND s.to_block) AS to_time
    FROM span s WHERE s.table_name = 'chain_logs'
)""", """
SELECT to_timestamp(floor(epoch(t.block_time) / 3600) * 3600) AS hour, count(*) AS transfers,
       count(DISTINCT t.contract_address) AS contracts
FROM transfers t, bounds b
WHERE (b.from_time < to_timestamp(floor(epoch(t.block_time) / 3600) * 3600) OR b.from_block = 0)
  AND b.to_time >= to_timestamp(floor(epoch(t.block_time) / 3600) * 3600 + 3600)
GROUP BY 1""")


HOURLY_POOL_PRICES_SQL = _with(f"""{COMMITTED_LOGS_CTE},
{SWAP_CTES},
{KNOWN_BLOCKS_CTE},
bounds AS (
    SELECT s.from_block,
           (SELECT min(block_time) FROM known k WHERE k.block_number BETWEEN s.from_block AND s.to_block) AS from_time,
           (SELECT max(block_time) FROM known k WHERE k.block_number BETWEEN s.from_block AND s.to_block) AS to_time
    FROM span s WHERE s.table_name = 'chain_logs'
),
timed AS (SELECT *, to_timestamp(floor(epoch(block_time) / 3600) * 3600) AS hour, price::BIGNUM AS n FROM swaps)""", """
SELECT contract_address AS pool, hour, arg_min(n, (block_number, evt_index, tx_hash))::VARCHAR AS open, max(n)::VARCHAR AS high,
       min(n)::VARCHAR AS low, arg_max(n, (block_number, evt_index, tx_hash))::VARCHAR AS close, count(*) AS swaps
FROM timed, bounds b
WHERE (b.from_time < hour OR b.from_block = 0) AND b.to_time >= hour + INTERVAL 1 HOUR
GROUP BY 1, 2""")

NFT_OWNERS_SQL = _with(f"""{COMMITTED_LOGS_CTE},
moved AS (
    SELECT lower(contract_address) AS contract_address, lower(topic4) AS topic4, '0x' || right(lower(topic3), 40) AS recipient,
           block_number, "index" AS i, lower(tx_hash) AS tx_hash, block_time
    FROM (SELECT * FROM committed_logs UNION ALL BY NAME (
        SELECT * FROM supply_logs QUALIFY row_number() OVER (PARTITION BY lower(tx_hash), "index" ORDER BY updated_time DESC) = 1)) l
    WHERE lower(topic1) = '{TRANSFER_TOPIC}' AND topic2 IS NOT NULL AND topic3 IS NOT NULL AND topic4 IS NOT NULL
),
ids AS (
    SELECT topic4, coalesce(sum(p) FILTER (WHERE ((('0x' || substr(topic4, 66 - (i // 4), 1))::INTEGER >> (i % 4)) & 1) = 1), '0'::BIGNUM) AS token_id
    FROM (SELECT DISTINCT topic4 FROM moved) m CROSS JOIN pow2 GROUP BY 1
)""", """
SELECT contract_address, token_id::VARCHAR AS token_id, nullif(recipient, '0x0000000000000000000000000000000000000000') AS owner,
       block_number AS since_block, block_time AS since_time, transfers
FROM (SELECT *, count(*) OVER (PARTITION BY contract_address, topic4) AS transfers FROM moved
      QUALIFY row_number() OVER (PARTITION BY contract_address, topic4 ORDER BY block_number DESC, i DESC, tx_hash DESC) = 1) m
JOIN ids USING (topic4)""")

LABELLED_FLOWS_SQL = _with(f"""{TOKEN_TRANSFER_CTES},
labels AS (
    SELECT DISTINCT etf_ticker, lower(trim(address)) AS address, track_inflow, track_outflow, inverse_values
    FROM address_labels WHERE etf_ticker IS NOT NULL
),
inv AS (SELECT etf_ticker, bool_or(inverse_values) AS inv FROM labels GROUP BY 1),
ins AS (SELECT DISTINCT etf_ticker, address FROM labels WHERE track_inflow),
outs AS (SELECT DISTINCT etf_ticker, address FROM labels WHERE track_outflow),
tt AS (SELECT * FROM token_transfers WHERE value IS NOT NULL),
legs AS (
    SELECT i.etf_ticker, t.contract_address, t.block_date, t.value AS inflow, 0.0::DOUBLE AS outflow
    FROM tt t JOIN ins i ON i.address = t."to"
    UNION ALL
    SELECT o.etf_ticker, t.contract_address, t.block_date, 0.0::DOUBLE, t.value
    FROM tt t JOIN outs o ON o.address = t."from"
)""", """
SELECT l.etf_ticker, l.contract_address, l.block_date,
       sum(l.inflow) * CASE WHEN v.inv THEN -1 ELSE 1 END AS inflow,
       sum(l.outflow) * CASE WHEN v.inv THEN -1 ELSE 1 END AS outflow,
       (sum(l.inflow) - sum(l.outflow)) * CASE WHEN v.inv THEN -1 ELSE 1 END AS net
FROM legs l JOIN inv v USING (etf_ticker)
GROUP BY l.etf_ticker, l.contract_address, l.block_date, v.inv""")

SPAN_TIMES_CTE = f"""{KNOWN_BLOCKS_CTE},
span_times AS (
    SELECT s.table_name, s.from_block,
           (SELECT min(block_time) FROM known k WHERE k.block_number BETWEEN s.from_block AND s.to_block) AS from_time,
           (SELECT max(block_time) FROM known k WHERE k.block_number BETWEEN s.from_block AND s.to_block) AS to_time
    FROM span s
)"""


def _complete_day(day: str, tables: list[str]) -> str:
    names = ", ".join(f"'{t}'" for t in tables)
    return f"""(SELECT count(*) = {len(tables)} FROM span_times b WHERE b.table_name IN ({names})
        AND b.from_time < ({day})::TIMESTAMP AT TIME ZONE 'UTC'
        AND b.to_time >= ({day} + 1)::TIMESTAMP AT TIME ZONE 'UTC')"""


DAILY_TOKEN_VOLUME_SQL = _with(f"{TOKEN_TRANSFER_CTES},\n{SPAN_TIMES_CTE}", f"""
SELECT contract_address, day, max(symbol) AS symbol, count(*) AS transfers, sum(value) AS volume
FROM (SELECT *, (block_time AT TIME ZONE 'UTC')::DATE AS day FROM token_transfers WHERE value IS NOT NULL) t
WHERE {_complete_day("t.day", ["chain_logs", "chain_txs"])}
GROUP BY contract_address, day""")

DAILY_SUMMARY_SQL = f"""WITH {SPAN_TIMES_CTE},
b AS (
    SELECT DISTINCT ON (block_number) block_number, block_time, number_logs FROM chain_blocks x
    WHERE EXISTS (SELECT 1 FROM load_commits c WHERE c.table_name = 'chain_blocks'
                  AND x.block_number BETWEEN c.from_block AND c.to_block)
),
{COMMITTED_TXS_CTE},
pb AS (SELECT (block_time AT TIME ZONE 'UTC')::DATE AS day, count(*) AS blocks, sum(number_logs) AS logs FROM b GROUP BY 1),
pt AS (SELECT (block_time AT TIME ZONE 'UTC')::DATE AS day, count(*) AS transactions, sum(gas_used) AS gas_used
       FROM committed_txs GROUP BY 1),
d AS (SELECT coalesce(pb.day, pt.day) AS day, coalesce(blocks, 0) AS blocks, coalesce(transactions, 0) AS transactions,
             coalesce(logs, 0) AS logs, coalesce(gas_used, 0)::DECIMAL(38,0) AS gas_used
      FROM pb FULL JOIN pt ON pb.day = pt.day)
SELECT day, blocks, transactions, logs, gas_used FROM d
WHERE {_complete_day("d.day", ["chain_blocks", "chain_txs"])}"""


# Transfers of both log tables; they share no (tx_hash, index).
ALL_TRANSFER_CTES = TRANSFER_CTES.replace("AS d FROM committed_logs", """AS d FROM (
        SELECT * FROM committed_logs UNION ALL BY NAME (
            SELECT * FROM supply_logs
            QUALIFY row_number() OVER (PARTITION BY lower(tx_hash), "index" ORDER BY updated_time DESC) = 1))""")

TOKEN_MINT_BURN_DAILY_SQL = _with(ALL_TRANSFER_CTES, """
SELECT contract_address, (block_time AT TIME ZONE 'UTC')::DATE AS day,
       count(*) FILTER (WHERE "from" = '0x0000000000000000000000000000000000000000') AS mints,
       count(*) FILTER (WHERE "to" = '0x0000000000000000000000000000000000000000') AS burns,
       coalesce(sum(value::BIGNUM) FILTER (WHERE "from" = '0x0000000000000000000000000000000000000000'),
                0::BIGNUM)::VARCHAR AS minted,
       coalesce(sum(value::BIGNUM) FILTER (WHERE "to" = '0x0000000000000000000000000000000000000000'),
                0::BIGNUM)::VARCHAR AS burned,
       (coalesce(sum(value::BIGNUM) FILTER (WHERE "from" = '0x0000000000000000000000000000000000000000'), 0::BIGNUM)
        - coalesce(sum(value::BIGNUM) FILTER (WHERE "to" = '0x0000000000000000000000000000000000000000'),
                   0::BIGNUM))::VARCHAR AS net_supply_change
FROM transfers
WHERE "from" = '0x0000000000000000000000000000000000000000' OR "to" = '0x0000000000000000000000000000000000000000'
GROUP BY 1, 2""")

FUND_WALLET_BALANCES_SQL = _with(f"""{TRANSFER_CTES},
{HOLDER_BALANCES_CTE},
labels AS (
    SELECT DISTINCT trim(etf_ticker) AS etf_ticker, lower(trim(address)) AS address FROM address_labels
    WHERE etf_ticker IS NOT NULL AND regexp_full_match(lower(trim(address)), '0x[0-9a-f]{{40}}')
)""", """
SELECT l.etf_ticker, b.holder, b.contract_address, b.balance::VARCHAR AS balance, b.transfers
FROM balances b JOIN labels l ON l.address = b.holder""")


# Spark type names of the chain tables' columns, in stored order.
PROFILE_COLUMNS = {
    "block_payloads": [("block_date", "date"), ("block_number", "bigint"), ("block_time", "timestamp"),
                       ("updated_time", "timestamp"), ("transactions", "string"), ("number_tx", "int")],
    "receipt_payloads": [("block_date", "date"), ("block_number", "bigint"), ("block_time", "timestamp"),
                         ("updated_time", "timestamp"), ("block_receipt", "string"), ("number_tx", "int"),
                         ("number_logs", "int")],
    "chain_blocks": [("block_date", "date"), ("block_number", "bigint"), ("block_time", "timestamp"),
                     ("number_tx", "int"), ("number_logs", "int")],
    "chain_txs": [("block_date", "date"), ("block_number", "bigint"), ("block_time", "timestamp"), ("hash", "string"),
                  ("updated_time", "timestamp"), ("access_list", "string"), ("block_hash", "string"),
                  ("method_id", "string"), ("data", "string"), ("from", "string"), ("gas_limit", "decimal(38,0)"),
                  ("gas_price", "decimal(38,0)"), ("gas_used", "decimal(38,0)"), ("index", "decimal(38,0)"),
                  ("max_fee_per_gas", "decimal(38,0)"), ("max_priority_fee_per_gas", "decimal(38,0)"),
                  ("nonce", "decimal(38,0)"), ("priority_fee_per_gas", "decimal(38,0)"), ("success", "boolean"),
                  ("to", "string"), ("type", "string"), ("value", "decimal(38,18)")],
    "chain_logs": [("block_date", "date"), ("block_time", "timestamp"), ("block_number", "bigint"),
                   ("updated_time", "timestamp"), ("block_hash", "string"), ("contract_address", "string"),
                   ("topic1", "string"), ("topic2", "string"), ("topic3", "string"), ("topic4", "string"),
                   ("data", "string"), ("tx_hash", "string"), ("index", "int"), ("tx_index", "int")],
}

TABLE_PROFILE_SQL = "WITH span AS (SELECT table_name, min(from_block) AS f, max(to_block) AS t FROM load_commits GROUP BY 1)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{k}' AS data_type, count(*) AS row_count, "
        f"count(*) - count(\"{c}\") AS null_count, count(DISTINCT \"{c}\") AS distinct_count, "
        f"min(block_number) AS min_block, max(block_number) AS max_block, "
        f"(SELECT f FROM span WHERE table_name = '{t}') AS declared_from, "
        f"(SELECT t FROM span WHERE table_name = '{t}') AS declared_to FROM {t}"
        for t, cols in PROFILE_COLUMNS.items() for c, k in cols
    )


# Typed transactions with their receipts; blocks whose payload is not JSON or has a
# transaction lacking a required key are skipped.
EXTRACT_TRANSACTIONS_SQL = """
WITH b AS (
    SELECT * FROM block_payloads
    QUALIFY row_number() OVER (PARTITION BY block_number ORDER BY updated_time DESC) = 1
), r AS (
    SELECT * FROM receipt_payloads
    QUALIFY row_number() OVER (PARTITION BY block_number ORDER BY updated_time DESC) = 1
), vb AS (
    SELECT * FROM b WHERE json_valid(transactions)
), lacking AS (
    SELECT DISTINCT block_number FROM (
        SELECT block_number, unnest(json_extract(transactions, '$.transactions[*]')) AS t FROM vb) x
    WHERE NOT list_has_all(json_keys(t), ['hash','nonce','transactionIndex','from','to','value','gasPrice','gas','input','type'])
), tx AS (
    SELECT block_date, block_number, block_time, updated_time, transactions->>'$.baseFeePerGas' AS base_fee,
           unnest(json_extract(transactions, '$.transactions[*]')) AS t
    FROM vb WHERE block_number NOT IN (SELECT block_number FROM lacking)
), rc AS (
    SELECT block_number, unnest(json_extract(block_receipt, '$[*]')) AS c FROM r
), typed AS (
    SELECT tx.*, c,
           (t->>'maxFeePerGas')::HUGEINT AS max_fee, (t->>'maxPriorityFeePerGas')::HUGEINT AS max_tip,
           base_fee::HUGEINT AS base, (t->>'value')::HUGEINT AS wei
    FROM tx JOIN rc ON rc.block_number = tx.block_number AND (c->>'transactionHash') = (t->>'hash')
)
SELECT block_date, block_number, block_time, t->>'hash' AS hash, updated_time,
       CASE WHEN (t->'accessList') IS NOT NULL AND json_type(t->'accessList') <> 'NULL' THEN (t->'accessList')::VARCHAR END AS access_list,
       c->>'blockHash' AS block_hash,
       CASE WHEN length(t->>'input') >= 10 THEN substr(t->>'input', 1, 10) END AS method_id,
       t->>'input' AS data, t->>'from' AS "from",
       (t->>'gas')::HUGEINT::DECIMAL(38,0) AS gas_limit, (t->>'gasPrice')::HUGEINT::DECIMAL(38,0) AS gas_price,
       (c->>'gasUsed')::HUGEINT::DECIMAL(38,0) AS gas_used, (t->>'transactionIndex')::HUGEINT::DECIMAL(38,0) AS "index",
       max_fee::DECIMAL(38,0) AS max_fee_per_gas, max_tip::DECIMAL(38,0) AS max_priority_fee_per_gas,
       (t->>'nonce')::HUGEINT::DECIMAL(38,0) AS nonce,
       least(max_tip, max_fee - base)::DECIMAL(38,0) AS priority_fee_per_gas,
       (c->>'status') = '0x1' AS success, t->>'to' AS "to", t->>'type' AS type,
       ((wei // 1000000000000000000)::VARCHAR || '.'
        || lpad((wei % 1000000000000000000)::VARCHAR, 18, '0'))::DECIMAL(38,18) AS value
FROM typed
"""

EXTRACT_LOGS_SQL = """
WITH r AS (
    SELECT * FROM receipt_payloads
    QUALIFY row_number() OVER (PARTITION BY block_number ORDER BY updated_time DESC) = 1
), lg AS (
    SELECT block_date, block_time, block_number, updated_time,
           unnest(json_extract(block_receipt, '$[*].logs[*]')) AS g
    FROM r
)
SELECT block_date, block_time, block_number, updated_time, g->>'blockHash' AS block_hash,
       g->>'address' AS contract_address, g->'topics'->>0 AS topic1, g->'topics'->>1 AS topic2,
       g->'topics'->>2 AS topic3, g->'topics'->>3 AS topic4, g->>'data' AS data,
       g->>'transactionHash' AS tx_hash, (g->>'logIndex')::INTEGER AS "index",
       (g->>'transactionIndex')::INTEGER AS tx_index
FROM lg"""

CHECK_CONSISTENCY_SQL = _with(TOKEN_TRANSFER_CTES, """,
v AS (
    SELECT 'block_time_mismatch' AS "check", (
        SELECT count(*) FROM chain_txs x
        WHERE EXISTS (SELECT 1 FROM chain_blocks b WHERE b.block_number = x.block_number
                      AND b.block_time IS DISTINCT FROM x.block_time)) AS violations
    UNION ALL
    SELECT 'block_hash_mismatch', (
        SELECT count(*) FROM chain_logs l
        WHERE EXISTS (SELECT 1 FROM chain_txs x WHERE x.block_number = l.block_number
                      AND x.block_hash IS DISTINCT FROM l.block_hash))
    UNION ALL
    SELECT 'scaled_value_mismatch', (
        SELECT count(*) FROM (
            SELECT value, CAST(raw_value AS DOUBLE) / pow(10.0, decimals) AS exact
            FROM token_transfers WHERE decimals IS NOT NULL) s
        WHERE value IS NULL OR exact IS NULL OR abs(value - exact) > 1e-6 * abs(exact))
)
SELECT "check", violations::BIGINT AS violations, violations = 0 AS passed FROM v""")

# Keys a block object, each of its transactions and each receipt must carry.
PAYLOAD_BLOCK_KEYS = "['number', 'hash', 'timestamp', 'transactions']"
PAYLOAD_TX_KEYS = "['hash', 'nonce', 'transactionIndex', 'from', 'to', 'value', 'gasPrice', 'gas', 'input', 'type']"
PAYLOAD_RECEIPT_KEYS = "['blockHash', 'from', 'gasUsed', 'to', 'status', 'transactionHash', 'transactionIndex', 'logs']"

PAYLOAD_FACTS_CTE = f"""p AS (
    SELECT row_number() OVER () AS rid, block_number, updated_time, number_tx, transactions AS j,
           coalesce(CASE WHEN json_valid(transactions) THEN json_type(transactions) = 'OBJECT' END, false) AS valid
    FROM block_payloads
), v AS (
    SELECT rid, j, number_tx FROM p WHERE valid
), tx_missing AS (
    SELECT rid, count(*) AS n FROM (
        SELECT rid, unnest(json_extract(j, '$.transactions[*]')) AS t FROM v) x
    WHERE NOT list_has_all(json_keys(t), {PAYLOAD_TX_KEYS})
    GROUP BY rid
), facts AS (
    SELECT p.*, NOT list_has_all(json_keys(v.j), {PAYLOAD_BLOCK_KEYS}) AS missing_block_key,
           coalesce(m.n, 0) AS tx_missing,
           coalesce(json_array_length(v.j, '$.transactions'), 0) AS tx_count
    FROM p LEFT JOIN v USING (rid) LEFT JOIN tx_missing m USING (rid)
)"""

QUARANTINE_BAD_PAYLOADS_SQL = f"""
WITH {PAYLOAD_FACTS_CTE}
SELECT block_number, updated_time, reason FROM (
    SELECT block_number, updated_time,
           CASE WHEN NOT valid THEN 'invalid_json'
                WHEN missing_block_key OR tx_missing > 0 THEN 'missing_key'
                WHEN tx_count <> number_tx THEN 'count_mismatch' END AS reason
    FROM facts) x
WHERE reason IS NOT NULL"""

CHECK_PAYLOAD_SQL = f"""
WITH {PAYLOAD_FACTS_CTE},
r AS (
    SELECT block_receipt AS j,
           coalesce(CASE WHEN json_valid(block_receipt) THEN json_type(block_receipt) = 'ARRAY' END, false) AS valid
    FROM receipt_payloads
), rm AS (
    SELECT count(*) AS n FROM (SELECT unnest(json_extract(j, '$[*]')) AS c FROM r WHERE valid) x
    WHERE NOT list_has_all(json_keys(c), {PAYLOAD_RECEIPT_KEYS})
), v2 AS (
    SELECT 'blocks_invalid_json' AS "check", (SELECT count(*) FROM facts WHERE NOT valid) AS violations
    UNION ALL SELECT 'block_missing_keys', (SELECT count(*) FROM facts WHERE valid AND missing_block_key)
    UNION ALL SELECT 'tx_missing_keys', (SELECT coalesce(sum(tx_missing), 0) FROM facts)
    UNION ALL SELECT 'block_count_mismatch', (SELECT count(*) FROM facts WHERE valid AND tx_count <> number_tx)
    UNION ALL SELECT 'receipts_invalid_json', (SELECT count(*) FROM r WHERE NOT valid)
    UNION ALL SELECT 'receipt_missing_keys', (SELECT n FROM rm)
)
SELECT "check", violations::BIGINT AS violations, violations = 0 AS passed FROM v2"""


# Metadata of every called contract: the latest successful reply per view function,
# strings as ABI strings (or one word up to its first zero byte), integers exact.
METADATA_CTES = """best_replies AS (
    SELECT lower(contract_address) AS contract_address, lower(call_data) AS sel,
           regexp_replace(lower(result), '^0x', '') AS h
    FROM call_replies
    WHERE error IS NULL AND lower(call_data) IN ('0x06fdde03', '0x95d89b41', '0x313ce567', '0x18160ddd')
    QUALIFY row_number() OVER (PARTITION BY lower(contract_address), lower(call_data)
                               ORDER BY attempt DESC, replied_at DESC) = 1
), string_parts AS (
    SELECT contract_address, sel, h, try(('0x' || substr(h, 1, 64))::HUGEINT) AS off
    FROM best_replies WHERE sel IN ('0x06fdde03', '0x95d89b41')
), string_lengths AS (
    SELECT *, CASE WHEN off IS NOT NULL AND length(h) >= off * 2 + 64
                   THEN try(('0x' || substr(h, (off * 2 + 1)::BIGINT, 64))::HUGEINT) END AS len
    FROM string_parts
), string_values AS (
    SELECT contract_address, sel,
           CASE WHEN length(h) = 64
                THEN try(decode(unhex(regexp_extract(h, '^((?:[0-9a-f]{2})*?)(?:00|$)', 1))))
                WHEN len IS NOT NULL AND length(h) >= off * 2 + 64 + len * 2
                THEN try(decode(unhex(substr(h, (off * 2 + 65)::BIGINT, (len * 2)::BIGINT))))
           END AS v
    FROM string_lengths
), uint_words AS (
    SELECT contract_address, sel, substr(h, 1, 64) AS w FROM best_replies
    WHERE sel IN ('0x313ce567', '0x18160ddd') AND length(h) >= 64 AND regexp_full_match(substr(h, 1, 64), '[0-9a-f]{64}')
), uint_values AS (
    SELECT u.contract_address, u.sel, coalesce(sum(p2.p)::VARCHAR, '0') AS v
    FROM uint_words u LEFT JOIN pow2 p2
      ON ((('0x' || substr(u.w, 64 - (p2.i // 4), 1))::INTEGER >> (p2.i % 4)) & 1) = 1
    GROUP BY u.contract_address, u.sel
), metadata_values AS (
    SELECT * FROM string_values UNION ALL SELECT * FROM uint_values
), contract_metadata AS (
    SELECT c.contract_address,
           max(v) FILTER (WHERE sel = '0x06fdde03') AS name,
           max(v) FILTER (WHERE sel = '0x95d89b41') AS symbol,
           max(v) FILTER (WHERE sel = '0x313ce567') AS decimals,
           max(v) FILTER (WHERE sel = '0x18160ddd') AS total_supply
    FROM (SELECT DISTINCT lower(contract_address) AS contract_address FROM call_replies) c
    LEFT JOIN metadata_values m USING (contract_address)
    GROUP BY c.contract_address
)"""

CONTRACT_METADATA_CALLS_SQL = _with(METADATA_CTES, """
SELECT contract_address, name, symbol, decimals, total_supply FROM contract_metadata""")

TOKEN_REGISTRY_BUILD_SQL = _with(f"{TRANSFER_CTES},\n{METADATA_CTES}", """
SELECT t.contract_address, m.name, m.symbol, try_cast(m.decimals AS INTEGER) AS decimals
FROM (SELECT DISTINCT contract_address FROM transfers) t
LEFT JOIN contract_metadata m USING (contract_address)""")

# The registry after a refresh: known contracts (a stored row with a name) keep that
# row, contracts of ``transfers`` that are not known get fresh metadata, other stored
# contracts keep their latest row.
REFRESHED_REGISTRY_CTE = """stored AS (
    SELECT lower(contract_address) AS contract_address, updated_time, name, symbol, decimals FROM token_registry
), known AS (
    SELECT * FROM stored WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contract_address ORDER BY updated_time DESC) = 1
), called AS (
    SELECT DISTINCT contract_address FROM transfers
    WHERE contract_address NOT IN (SELECT contract_address FROM known)
), others AS (
    SELECT * FROM stored
    WHERE contract_address NOT IN (SELECT contract_address FROM known)
      AND contract_address NOT IN (SELECT contract_address FROM called)
    QUALIFY row_number() OVER (PARTITION BY contract_address ORDER BY updated_time DESC) = 1
), registry AS (
    SELECT contract_address, name, symbol, decimals FROM known
    UNION ALL
    SELECT c.contract_address, m.name, m.symbol, try_cast(m.decimals AS INTEGER)
    FROM called c LEFT JOIN contract_metadata m USING (contract_address)
    UNION ALL
    SELECT contract_address, name, symbol, decimals FROM others
)"""

TOKEN_REGISTRY_REFRESH_SQL = _with(f"{TRANSFER_CTES},\n{METADATA_CTES},\n{REFRESHED_REGISTRY_CTE}", """
SELECT contract_address, name, symbol, decimals FROM registry""")


LOG_TABLE_READ_BACK_SQL = "SELECT * FROM chain_logs"

APPEND_PARTITIONED_SQL = "SELECT block_date, block_number, block_time, number_tx, number_logs FROM chain_blocks"

STREAM_HOURLY_ROLLUP_SQL = """
WITH b AS (
    SELECT block_number, any_value(block_time) AS block_time, any_value(number_tx) AS number_tx,
           any_value(number_logs) AS number_logs
    FROM chain_blocks WHERE block_time IS NOT NULL GROUP BY block_number
), span AS (
    SELECT min(block_time) AS lo, max(block_time) AS hi FROM chain_blocks
), hours AS (
    SELECT to_timestamp(floor(epoch(block_time) / 3600) * 3600) AS hour, count(*) AS blocks,
           sum(number_tx) AS transactions, sum(number_logs) AS logs
    FROM b GROUP BY 1
)
SELECT hour, blocks, transactions::BIGINT AS transactions, logs::BIGINT AS logs
FROM hours, span WHERE span.lo < hour AND span.hi >= hour + INTERVAL 1 HOUR"""

# Declared spans from the commit log: ``o`` of the blocks table, ``a`` the intersection
# of the two payload tables' spans.
LOAD_SPANS_CTE = """spans AS (
    SELECT table_name, min(from_block) AS lo, max(to_block) AS hi FROM load_commits GROUP BY table_name
), g AS (
    SELECT (SELECT lo FROM spans WHERE table_name = 'chain_blocks') AS o_lo,
           (SELECT hi FROM spans WHERE table_name = 'chain_blocks') AS o_hi,
           greatest((SELECT lo FROM spans WHERE table_name = 'block_payloads'),
                    (SELECT lo FROM spans WHERE table_name = 'receipt_payloads')) AS a_lo,
           least((SELECT hi FROM spans WHERE table_name = 'block_payloads'),
                 (SELECT hi FROM spans WHERE table_name = 'receipt_payloads')) AS a_hi
)"""


def extracted_blocks_in(lo: str, hi: str, when: str = "TRUE") -> str:
    """Extracted blocks with ``lo <= block_number <= hi``, none unless ``when`` holds
    (all three are expressions over the spans ``g``)."""
    return f"""WITH {LOAD_SPANS_CTE}
SELECT e.* FROM ({EXTRACT_BLOCKS_SQL}) e, g
WHERE ({when}) AND e.block_number BETWEEN {lo} AND {hi}"""


LOAD_BACKWARD_SQL = extracted_blocks_in("greatest(g.a_hi - 599, g.a_lo)", "g.a_hi")

# The warehouse's model edges, upstream to downstream.
LINEAGE_REPORT_SQL = """
WITH edges(u, d) AS (VALUES
    ('block_payloads', 'receipt_payloads'),
    ('block_payloads', 'chain_blocks'), ('receipt_payloads', 'chain_blocks'),
    ('block_payloads', 'chain_txs'), ('receipt_payloads', 'chain_txs'),
    ('receipt_payloads', 'chain_logs'),
    ('chain_logs', 'decoded_transfers'),
    ('decoded_transfers', 'token_registry'),
    ('chain_txs', 'token_transfers'), ('decoded_transfers', 'token_transfers'), ('token_registry', 'token_transfers')
), names AS (
    SELECT u AS t FROM edges UNION SELECT d FROM edges
), stored AS (
    SELECT DISTINCT table_name AS t FROM load_commits
    UNION SELECT 'token_registry' WHERE EXISTS (SELECT 1 FROM token_registry)
)
SELECT n.t AS table_name,
       coalesce((SELECT list_sort(list(u)) FROM edges WHERE d = n.t), []::VARCHAR[]) AS upstreams,
       coalesce((SELECT list_sort(list(d)) FROM edges WHERE u = n.t), []::VARCHAR[]) AS downstreams,
       NOT EXISTS (SELECT 1 FROM edges WHERE d = n.t) AS is_root,
       NOT EXISTS (SELECT 1 FROM edges WHERE u = n.t) AS is_leaf,
       CASE WHEN n.t IN (SELECT t FROM stored)
                 AND n.t IN ('block_payloads', 'receipt_payloads', 'chain_blocks', 'chain_txs', 'chain_logs',
                             'token_registry')
            THEN 'existing' ELSE 'new' END AS status
FROM names n"""

# Declared columns of the chain tables, in order, with DuckDB's names for their types
# (Parquet UTC timestamps read as TIMESTAMP WITH TIME ZONE).
_TS, _D0 = "TIMESTAMP WITH TIME ZONE", "DECIMAL(38,0)"
DECLARED_COLUMNS = {
    "block_payloads": [("block_date", "DATE"), ("block_number", "BIGINT"), ("block_time", _TS),
                       ("updated_time", _TS), ("transactions", "VARCHAR"), ("number_tx", "INTEGER")],
    "receipt_payloads": [("block_date", "DATE"), ("block_number", "BIGINT"), ("block_time", _TS),
                         ("updated_time", _TS), ("block_receipt", "VARCHAR"), ("number_tx", "INTEGER"),
                         ("number_logs", "INTEGER")],
    "chain_blocks": [("block_date", "DATE"), ("block_number", "BIGINT"), ("block_time", _TS),
                     ("number_tx", "INTEGER"), ("number_logs", "INTEGER")],
    "chain_txs": [("block_date", "DATE"), ("block_number", "BIGINT"), ("block_time", _TS), ("hash", "VARCHAR"),
                  ("updated_time", _TS), ("access_list", "VARCHAR"), ("block_hash", "VARCHAR"),
                  ("method_id", "VARCHAR"), ("data", "VARCHAR"), ("from", "VARCHAR"), ("gas_limit", _D0),
                  ("gas_price", _D0), ("gas_used", _D0), ("index", _D0), ("max_fee_per_gas", _D0),
                  ("max_priority_fee_per_gas", _D0), ("nonce", _D0), ("priority_fee_per_gas", _D0),
                  ("success", "BOOLEAN"), ("to", "VARCHAR"), ("type", "VARCHAR"), ("value", "DECIMAL(38,18)")],
    "chain_logs": [("block_date", "DATE"), ("block_time", _TS), ("block_number", "BIGINT"), ("updated_time", _TS),
                   ("block_hash", "VARCHAR"), ("contract_address", "VARCHAR"), ("topic1", "VARCHAR"),
                   ("topic2", "VARCHAR"), ("topic3", "VARCHAR"), ("topic4", "VARCHAR"), ("data", "VARCHAR"),
                   ("tx_hash", "VARCHAR"), ("index", "INTEGER"), ("tx_index", "INTEGER")],
}


def _structure(table: str) -> str:
    declared = ", ".join(f"('{c}', '{k}')" for c, k in DECLARED_COLUMNS[table])
    return f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
       coalesce((SELECT list_sort(list(d.c)) FROM (VALUES {declared}) d(c, k)
                 WHERE d.c NOT IN (SELECT column_name FROM information_schema.columns
                                   WHERE table_name = '{table}')), []::VARCHAR[]) AS missing_columns,
       coalesce((SELECT list_sort(list(d.c)) FROM (VALUES {declared}) d(c, k)
                 JOIN information_schema.columns i ON i.table_name = '{table}' AND i.column_name = d.c
                 WHERE i.data_type <> d.k), []::VARCHAR[]) AS wrong_types"""


CHECK_STRUCTURE_SQL = ("SELECT *, row_count > 0 AND len(missing_columns) = 0 AND len(wrong_types) = 0 AS passed FROM (\n"
                       + "\nUNION ALL\n".join(_structure(t) for t in DECLARED_COLUMNS) + "\n) s")

TABLE_COPY_SQL = "SELECT * FROM chain_txs"

TABLE_INSERT_SQL = """
SELECT block_date, block_number, block_time, number_tx, number_logs FROM chain_blocks
UNION ALL
SELECT block_date, block_number, block_time, number_tx, number_logs FROM chain_blocks WHERE number_tx = 0"""

OVERWRITE_TABLE_SQL = """
SELECT contract_address, updated_time, name, symbol, decimals FROM token_registry
QUALIFY row_number() OVER (PARTITION BY contract_address ORDER BY updated_time DESC) = 1"""


def _committed(alias: str, table: str) -> str:
    return (f"EXISTS (SELECT 1 FROM load_commits c WHERE c.table_name = '{table}' "
            f"AND {alias}.block_number BETWEEN c.from_block AND c.to_block)")


_RECONCILE_SCOPE = ("chain_blocks", "chain_txs", "chain_logs")


def _committed_all(alias: str) -> str:
    return " AND ".join(_committed(alias, t) for t in _RECONCILE_SCOPE)


CHECK_RECONCILE_SQL = f"""
WITH b AS (
    SELECT block_number, any_value(number_tx) AS number_tx, any_value(number_logs) AS number_logs
    FROM chain_blocks x WHERE {_committed_all("x")} GROUP BY block_number
), t AS (
    SELECT DISTINCT block_number, lower(hash) AS hash FROM chain_txs x WHERE {_committed_all("x")}
), l AS (
    SELECT lower(tx_hash) AS tx_hash, "index", arg_max(block_number, updated_time) AS block_number
    FROM chain_logs x WHERE {_committed_all("x")} GROUP BY lower(tx_hash), "index"
), tc AS (
    SELECT block_number, count(*) AS n FROM t GROUP BY block_number
), lc AS (
    SELECT block_number, count(*) AS n FROM l GROUP BY block_number
), v AS (
    SELECT 'orphan_logs' AS "check",
           (SELECT count(*) FROM l WHERE NOT EXISTS (
               SELECT 1 FROM t WHERE t.block_number = l.block_number AND t.hash = l.tx_hash)) AS violations
    UNION ALL
    SELECT 'tx_count_mismatch',
           (SELECT count(*) FROM b LEFT JOIN tc USING (block_number) WHERE b.number_tx <> coalesce(tc.n, 0))
    UNION ALL
    SELECT 'log_count_mismatch',
           (SELECT count(*) FROM b LEFT JOIN lc USING (block_number) WHERE b.number_logs <> coalesce(lc.n, 0))
)
SELECT "check", violations::BIGINT AS violations, violations = 0 AS passed FROM v"""

# Tables whose coverage is checked when the commit log names them.
COVERAGE_TABLES = ("block_payloads", "receipt_payloads", "chain_blocks", "chain_txs", "chain_logs")


def _coverage_checks(table: str) -> str:
    listed = f"EXISTS (SELECT 1 FROM load_commits WHERE table_name = '{table}')"
    return f"""
SELECT '{table}' AS table_name, 'range_gaps' AS "check", (
    SELECT count(*) FROM (
        SELECT from_block, max(to_block) OVER (ORDER BY from_block, to_block
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
        FROM load_commits WHERE table_name = '{table}') r
    WHERE from_block > prior + 1) AS violations WHERE {listed}
UNION ALL
SELECT '{table}', 'rows_outside', (
    SELECT count(*) FROM {table} x WHERE x.block_number IS NULL OR NOT {_committed("x", table)}) WHERE {listed}
UNION ALL
SELECT '{table}', 'missing_blocks', (
    SELECT count(*) FROM (
        SELECT DISTINCT g.n FROM load_commits c, generate_series(c.from_block, c.to_block) g(n)
        WHERE c.table_name = '{table}') want
    WHERE NOT EXISTS (SELECT 1 FROM {table} x WHERE x.block_number = want.n)) WHERE {listed}
UNION ALL
SELECT '{table}', 'missing_days', (
    SELECT coalesce(max(d) - min(d) + 1 - count(*), 0) FROM (
        SELECT DISTINCT (block_time AT TIME ZONE 'UTC')::DATE AS d FROM {table} WHERE block_time IS NOT NULL) days
    ) WHERE {listed}"""


CHECK_COVERAGE_SQL = "SELECT table_name, \"check\", violations::BIGINT AS violations, violations = 0 AS passed FROM (" + (
    "\nUNION ALL\n".join(_coverage_checks(t) for t in COVERAGE_TABLES)) + "\n) v"


def reference_sql() -> dict[str, str]:
    """Reference SQL text per query name."""
    return {
        "decode_pool_swaps": DECODE_POOL_SWAPS_SQL,
        "decode_note_events": DECODE_NOTE_EVENTS_SQL,
        "union_decoded_events": UNION_DECODED_EVENTS_SQL,
        "decode_transfers_labelled": DECODE_TRANSFERS_LABELLED_SQL,
        "top_tokens_by_transfers": TOP_TOKENS_BY_TRANSFERS_SQL,
        "top_blocks_by_transfers": TOP_BLOCKS_BY_TRANSFERS_SQL,
        "multi_transfer_txs": MULTI_TRANSFER_TXS_SQL,
        "orphan_and_total_counts": ORPHAN_AND_TOTAL_COUNTS_SQL,
        "tokens_missing_metadata": TOKENS_MISSING_METADATA_SQL,
        "token_holder_balances": TOKEN_HOLDER_BALANCES_SQL,
        "top_holders_per_token": TOP_HOLDERS_PER_TOKEN_SQL,
        "whale_transfers": WHALE_TRANSFERS_SQL,
        "self_transfers": SELF_TRANSFERS_SQL,
        "filter_transfers": FILTER_TRANSFERS_SQL,
        "filter_null_nan": FILTER_NULL_NAN_SQL,
        "preview_sorted": PREVIEW_SORTED_SQL,
        "unlimited_approvals": UNLIMITED_APPROVALS_SQL,
        "swap_pool_daily_activity": SWAP_POOL_DAILY_ACTIVITY_SQL,
        "table_stats": TABLE_STATS_SQL,
        "daily_row_counts": DAILY_ROW_COUNTS_SQL,
        "distinct_blocks_per_day": DISTINCT_BLOCKS_PER_DAY_SQL,
        "block_gaps_lag": BLOCK_GAPS_LAG_SQL,
        "top_method_ids": TOP_METHOD_IDS_SQL,
        "failed_tx_rate_by_method": FAILED_TX_RATE_BY_METHOD_SQL,
        "daily_fee_summary": DAILY_FEE_SUMMARY_SQL,
        "address_first_seen": ADDRESS_FIRST_SEEN_SQL,
        "reorged_blocks": REORGED_BLOCKS_SQL,
        "range_scan": RANGE_SCAN_SQL,
        "load_gated_range": LOAD_GATED_RANGE_SQL,
        "block_time_bounds": BLOCK_TIME_BOUNDS_SQL,
        "check_unique": CHECK_UNIQUE_SQL,
        "check_format": CHECK_FORMAT_SQL,
        "check_not_null": CHECK_NOT_NULL_SQL,
        "check_row_rules": CHECK_ROW_RULES_SQL,
        "daily_active_contracts": DAILY_ACTIVE_CONTRACTS_SQL,
        "hourly_transfer_counts": HOURLY_TRANSFER_COUNTS_SQL,
        "nft_owners": NFT_OWNERS_SQL,
        "labelled_flows": LABELLED_FLOWS_SQL,
        "daily_token_volume": DAILY_TOKEN_VOLUME_SQL,
        "token_mint_burn_daily": TOKEN_MINT_BURN_DAILY_SQL,
        "fund_wallet_balances": FUND_WALLET_BALANCES_SQL,
        "fund_wallet_statement": FUND_WALLET_STATEMENT_SQL,
        "table_profile": TABLE_PROFILE_SQL,
        "check_consistency": CHECK_CONSISTENCY_SQL,
        "check_payload": CHECK_PAYLOAD_SQL,
        "clustered_write": LOG_TABLE_READ_BACK_SQL,
        "compact_table": LOG_TABLE_READ_BACK_SQL,
        "append_partitioned": APPEND_PARTITIONED_SQL,
        "stream_extract_blocks": EXTRACT_BLOCKS_SQL,
        "stream_hourly_rollup": STREAM_HOURLY_ROLLUP_SQL,
        "load_backward": LOAD_BACKWARD_SQL,
        "lineage_report": LINEAGE_REPORT_SQL,
        "check_structure": CHECK_STRUCTURE_SQL,
        "table_copy": TABLE_COPY_SQL,
        "table_insert": TABLE_INSERT_SQL,
        "overwrite_table": OVERWRITE_TABLE_SQL,
        "check_reconcile": CHECK_RECONCILE_SQL,
        "check_coverage": CHECK_COVERAGE_SQL,
    }
