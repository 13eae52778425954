"""Reference SQL (DuckDB dialect) stating what the capture jobs return.

Frame bytes are read through their hex text; ``_byte``/``_be``/``_le``/``_ip4``
write the field expressions for an offset expression. Each CTE decodes one
header layer.
"""


def _has(o: str, n: int) -> str:
    return f"(len >= ({o}) + {n})"


def _byte(o: str) -> str:
    return f"(CASE WHEN {_has(o, 1)} THEN ('0x' || substr(h, 2 * ({o}) + 1, 2))::BIGINT END)"


def _be(o: str, n: int) -> str:
    return f"(CASE WHEN {_has(o, n)} THEN ('0x' || substr(h, 2 * ({o}) + 1, {2 * n}))::BIGINT END)"


def _le(o: str, n: int) -> str:
    pairs = " || ".join(f"substr(h, 2 * ({o}) + {2 * i + 1}, 2)" for i in reversed(range(n)))
    return f"(CASE WHEN {_has(o, n)} THEN CAST(('0x' || {pairs})::UBIGINT AS BIGINT) END)"


def _ip4(o: str) -> str:
    parts = " || '.' || ".join(f"CAST({_byte(f'({o}) + {i}')} AS VARCHAR)" for i in range(4))
    return f"(CASE WHEN {_has(o, 4)} THEN {parts} END)"


DECODED_CTE = f"""
f AS (
    SELECT probe, capture_file, frame_no, ts_us, hex(frame) AS h, octet_length(frame) AS len,
           CASE link_type WHEN 1 THEN 14 WHEN 113 THEN 16 END AS ip
    FROM frames
),
l2 AS (
    SELECT *, ip IS NOT NULL AND {_be('ip - 2', 2)} = 2048 AND {_byte('ip')} // 16 = 4 AS ip_ok FROM f
),
l3 AS (
    SELECT *, ({_byte('ip')} % 16) * 4 AS ihl, {_byte('ip + 9')} AS proto,
           {_ip4('ip + 12')} AS src, {_ip4('ip + 16')} AS dst
    FROM l2 WHERE ip_ok
),
l4 AS (
    SELECT *, ip + ihl AS l4,
           coalesce(proto = 17 AND {_be('ip + ihl + 2', 2)} = 2152 AND {_byte('ip + ihl + 16')} // 16 = 4, false)
               AS tunnelled
    FROM l3
),
l5 AS (
    SELECT *, CASE WHEN tunnelled THEN l4 + 16 ELSE ip END AS in_ip FROM l4
),
l6 AS (
    SELECT *, CASE WHEN tunnelled THEN {_ip4('in_ip + 12')} END AS inner_src,
           CASE WHEN tunnelled THEN {_ip4('in_ip + 16')} END AS inner_dst,
           {_byte('in_ip + 9')} AS in_proto, in_ip + ({_byte('in_ip')} % 16) * 4 AS icmp
    FROM l5
)
"""

ALLOWED_CTE = """
allowed AS (
    SELECT addr AS address FROM endpoints WHERE addr IS NOT NULL
    UNION SELECT ue_addr FROM devices WHERE ue_addr IS NOT NULL
)
"""

CAPTURE_ICMP_RECORDS_SQL = "WITH " + DECODED_CTE + "," + ALLOWED_CTE + f""",
echo AS (
    SELECT *, {_byte('icmp')} AS icmp_type, {_be('icmp + 4', 2)} AS icmp_id, {_be('icmp + 6', 2)} AS seq
    FROM l6 WHERE in_proto = 1 AND {_has('icmp', 8)} AND {_byte('icmp')} IN (0, 8)
)
SELECT probe, capture_file, frame_no, src, dst,
       CASE WHEN tunnelled THEN CASE WHEN inner_src <> src THEN inner_src ELSE 'NA' END END AS gtp_src,
       CASE WHEN tunnelled THEN CASE WHEN inner_src <> src THEN inner_dst ELSE 'NA' END END AS gtp_dst,
       CAST(icmp_type AS INTEGER) AS icmp_type, CAST(icmp_id AS INTEGER) AS icmp_id,
       CAST((seq % 256) * 256 + seq // 256 AS INTEGER) AS identifier,
       CAST(seq AS VARCHAR) || '/' || CAST((seq % 256) * 256 + seq // 256 AS VARCHAR) AS sequence,
       ts_us / 1000000.0 AS epoch,
       CASE WHEN {_has('icmp + 8', 16)} THEN {_le('icmp + 8', 8)} * 1000000 + {_le('icmp + 16', 8)} END AS payload_us
FROM echo
WHERE src IN (SELECT address FROM allowed) AND dst IN (SELECT address FROM allowed)
"""

FRAMES_INVOLVING_ADDRESS_SQL = "WITH " + DECODED_CTE + """
SELECT capture_file, frame_no, probe, ts_us,
       NOT coalesce(src = '172.18.0.10' OR dst = '172.18.0.10', false) AS tunnelled
FROM l6
WHERE coalesce(src = '172.18.0.10' OR dst = '172.18.0.10', false)
   OR coalesce(inner_src = '172.18.0.10' OR inner_dst = '172.18.0.10', false)
"""

CAPTURE_REPLY_RTTS_SQL = "WITH " + DECODED_CTE + "," + ALLOWED_CTE + f""",
echo AS (
    SELECT probe, capture_file, frame_no, ts_us, {_byte('icmp')} AS icmp_type, {_be('icmp + 4', 2)} AS icmp_id,
           {_be('icmp + 6', 2)} AS seq,
           CASE WHEN {_has('icmp + 8', 16)} THEN {_le('icmp + 8', 8)} * 1000000 + {_le('icmp + 16', 8)} END AS payload_us,
           CASE WHEN tunnelled THEN inner_src ELSE src END AS in_src,
           CASE WHEN tunnelled THEN inner_dst ELSE dst END AS in_dst
    FROM l6
    WHERE in_proto = 1 AND {_has('icmp', 8)} AND {_byte('icmp')} IN (0, 8)
      AND src IN (SELECT address FROM allowed) AND dst IN (SELECT address FROM allowed)
),
pairs AS (
    SELECT r.probe, r.capture_file, r.frame_no, r.payload_us, r.ts_us, max(q.ts_us) AS req_us
    FROM echo r JOIN echo q
      ON q.probe = r.probe AND q.icmp_id = r.icmp_id AND q.seq = r.seq
     AND q.in_src = r.in_dst AND q.in_dst = r.in_src
     AND q.ts_us <= r.ts_us AND r.ts_us - q.ts_us <= 10000000
    WHERE r.icmp_type = 0 AND q.icmp_type = 8 AND r.payload_us IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
)
SELECT probe, capture_file, frame_no, payload_us, (ts_us - req_us) / 1000.0 AS rtt_ms FROM pairs
"""


def _option_walk(steps: int = 40) -> str:
    """CTEs w1..w<steps>: one TCP option per step (end stops, no-op moves 1, timestamp is read, others skip)."""
    ctes = []
    for i in range(1, steps + 1):
        prev = f"w{i - 1}"
        kind = _byte("pos")
        length = _byte("pos + 1")
        ctes.append(f"""
w{i} AS (
    SELECT capture_file, frame_no, h, len, lim,
           CASE WHEN done OR pos >= lim THEN pos
                WHEN {kind} IS NULL OR {kind} = 0 THEN pos
                WHEN {kind} = 1 THEN pos + 1
                WHEN {kind} = 8 AND pos + 10 <= lim THEN pos
                WHEN {length} IS NULL OR {length} < 2 THEN pos
                ELSE pos + {length} END AS pos,
           CASE WHEN NOT (done OR pos >= lim) AND {kind} = 8 AND pos + 10 <= lim THEN {_be('pos + 2', 4)} ELSE ts END AS ts,
           done OR pos >= lim OR {kind} IS NULL OR {kind} = 0 OR ({kind} = 8 AND pos + 10 <= lim)
               OR ({kind} <> 1 AND ({length} IS NULL OR {length} < 2)) AS done
    FROM {prev}
)""")
    return ",".join(ctes)


CAPTURE_TCP_RECORDS_SQL = "WITH " + DECODED_CTE + "," + ALLOWED_CTE + f""",
tcp AS (
    SELECT probe, capture_file, frame_no, ts_us, src, dst, h, len, l4,
           {_be('l4 + 4', 4)} AS seqnum, {_byte('l4 + 13')} AS flags, {_be('l4 + 8', 4)} AS ack,
           l4 + ({_byte('l4 + 12')} // 16) * 4 AS opt_end
    FROM l6 WHERE NOT tunnelled AND proto = 6 AND {_has('l4', 20)}
      AND src IN (SELECT address FROM allowed) AND dst IN (SELECT address FROM allowed)
),
w0 AS (
    SELECT capture_file, frame_no, h, len, least(opt_end, len) AS lim, l4 + 20 AS pos,
           CAST(NULL AS BIGINT) AS ts, false AS done
    FROM tcp
),""" + _option_walk() + """
SELECT t.probe, t.capture_file, t.frame_no, t.src, t.dst, t.seqnum,
       CASE WHEN t.flags & 16 <> 0 THEN CAST(t.ack AS DOUBLE) ELSE 0.0 END AS acknum,
       coalesce(w.ts, 0) AS timestamp, t.ts_us / 1000000.0 AS epoch
FROM tcp t JOIN w40 w ON w.capture_file = t.capture_file AND w.frame_no = t.frame_no
"""
