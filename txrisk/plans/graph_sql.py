"""DuckDB SQL for the graph queries. Cycles are enumerated exhaustively, so use these on small datasets only."""

from __future__ import annotations

from txrisk.plans.decisions_sql import ratio
from txrisk.plans.intake_sql import VALID_TRANSFERS, round_half_even_sql

EDGES = "SELECT * FROM sent_edges QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY edge_id) = 1"

_IS_RECENT = "event_time > TIMESTAMPTZ '2025-03-06 12:00:00Z' AND event_time <= TIMESTAMPTZ '2025-03-07 12:00:00Z'"


def build_all_cycles_sql(condition: str) -> str:
    """Build a query that enumerates cycles of two to five edges among the edges matching ``condition``.

    Each cycle's ``path`` starts at its smallest transaction ID.
    """
    return f"""
    WITH RECURSIVE edges AS (
        SELECT *, struct_pack(edge_id, transaction_id, src, amount, event_time) AS hop
        FROM ({EDGES}) WHERE amount >= 0 AND {condition}
    ), walks AS (
        SELECT src AS origin, dst, [hop] AS path, [transaction_id] AS ids, amount AS total FROM edges
        UNION ALL
        SELECT origin, edges.dst, list_append(path, hop), list_append(ids, transaction_id), total + amount
        FROM walks JOIN edges ON edges.src = walks.dst
        WHERE len(ids) < 5 AND transaction_id > ids[1] AND NOT list_contains(ids, transaction_id)
          AND (len(ids) < 4 OR edges.dst = origin)
    )
    SELECT len(ids)::INTEGER AS cycle_length, round(total, 2) AS total_amount,
           list_append([hop.src FOR hop IN path], origin) AS cycle_accounts, ids AS transaction_ids, path
    FROM walks WHERE dst = origin AND len(ids) >= 2
    """


def _build_top_n_sql(query: str, order: str, limit: int) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY {order})::INTEGER AS finding_rank, * FROM ({query})
    QUALIFY finding_rank <= {limit}
    """


def _build_largest_cycles_sql(condition: str) -> str:
    return _build_top_n_sql(
        f"SELECT * EXCLUDE (path) FROM ({build_all_cycles_sql(condition)})",
        "total_amount DESC, transaction_ids",
        50,
    )


PROJECT_GRAPH = f"""
WITH edges AS ({EDGES})
SELECT src, dst, sum(amount) AS weight, count(*) AS edge_count,
       (SELECT count(*) FROM (SELECT src FROM edges UNION SELECT dst FROM edges)) AS graph_nodes,
       (SELECT count(*) FROM edges) AS graph_edges
FROM edges GROUP BY src, dst
"""

DETECT_CYCLES = _build_largest_cycles_sql(_IS_RECENT)

AUDIT_CYCLES = _build_largest_cycles_sql("true")

ACCOUNTS_IN_CYCLES = f"""
SELECT hop.src AS account_id, count(DISTINCT transaction_ids) AS cycle_count,
       min(cycle_length) AS shortest_length, max(total_amount) AS max_total_amount,
       count(DISTINCT hop.transaction_id) AS cycle_edges, count(DISTINCT alert.transaction_id) AS alerted_edges
FROM (SELECT *, unnest(path) AS hop FROM ({build_all_cycles_sql(_IS_RECENT)}))
LEFT JOIN fraud_alerts AS alert ON alert.transaction_id = hop.transaction_id
GROUP BY hop.src
"""

_BURST_EDGES = f"""
SELECT * FROM (
    SELECT * FROM ({EDGES}) QUALIFY epoch_us(max(event_time) OVER (PARTITION BY src)) - epoch_us(event_time) < 660e6
)
QUALIFY count(*) OVER (PARTITION BY src) >= 20
"""

BURSTS = f"""
SELECT src AS account_id, max(event_time) AS latest_time, count(*) AS tx_count,
       round(sum(amount), 2) AS total_amount, list_sort(list(transaction_id)) AS transaction_ids
FROM ({_BURST_EDGES}) GROUP BY src
"""

DETECT_BURSTS = _build_top_n_sql(
    f"SELECT * EXCLUDE (latest_time), 10 AS window_minutes FROM ({BURSTS})",
    "tx_count DESC, account_id",
    50,
)

AUDIT_BURSTS = f"""
WITH windows AS (
    SELECT src, event_time, count(*) OVER recent AS size, sum(amount) OVER recent AS total
    FROM ({EDGES}) WHERE event_time IS NOT NULL
    WINDOW recent AS (PARTITION BY src ORDER BY epoch_us(event_time) RANGE BETWEEN 659999999 PRECEDING AND CURRENT ROW)
)
SELECT src AS account_id, count(*) FILTER (size >= 20) AS burst_edges, max(size) AS peak_count,
       first(event_time ORDER BY size DESC, event_time) AS peak_end,
       round(first(total ORDER BY size DESC, event_time), 2) AS peak_amount,
       last(size ORDER BY event_time) >= 20 AS is_current
FROM windows GROUP BY src HAVING max(size) >= 20
"""

COMMUNITY_SUMMARY = f"""
WITH ends AS (
    SELECT edge_id, account_id, amount, coalesce('agent ' || agent_id, 'account ' || account_id) AS community
    FROM (SELECT edge_id, amount, unnest([src, dst]) AS account_id FROM ({EDGES})) LEFT JOIN accounts USING (account_id)
), totals AS (
    SELECT count(DISTINCT account_id) AS account_count, count(DISTINCT community) AS community_count,
           coalesce(sum(amount) / 2, 0) AS total_amount,
           (SELECT coalesce(sum(amount), 0)
            FROM (SELECT amount FROM ends GROUP BY edge_id, amount, community HAVING count(*) = 2)) AS internal_amount,
           (SELECT sum(volume * volume) FROM (SELECT sum(amount) AS volume FROM ends GROUP BY community)) AS squares
    FROM ends
)
SELECT * EXCLUDE (squares),
       if(total_amount = 0, 0, internal_amount / total_amount - squares / (2 * total_amount) ^ 2) AS modularity
FROM totals
"""

_AGENT_RING_EDGES = f"""
SELECT sender.agent_id, edges.*
FROM ({EDGES}) AS edges
JOIN accounts AS sender ON sender.account_id = src
JOIN accounts AS receiver ON receiver.account_id = dst AND receiver.agent_id = sender.agent_id
WINDOW agent AS (PARTITION BY sender.agent_id)
QUALIFY count(DISTINCT src) OVER agent >= 4 AND count(*) FILTER (is_fraud) OVER agent / count(*) OVER agent >= 0.3
"""

_AGENT_RINGS = f"""
SELECT agent_id, count(DISTINCT src) AS member_count, count(*) AS total_edges,
       count(*) FILTER (is_fraud) AS fraud_edges, fraud_edges / total_edges AS fraud_ratio,
       round(sum(amount), 2) AS total_amount, list_sort(list(DISTINCT src))[:10] AS sample_accounts,
       list_sort(list(transaction_id))[:50] AS transaction_ids
FROM ({_AGENT_RING_EDGES}) GROUP BY agent_id
"""

DETECT_RINGS_BY_AGENT = f"""
SELECT * REPLACE ({round_half_even_sql("fraud_ratio", 4)} AS fraud_ratio)
FROM ({_build_top_n_sql(_AGENT_RINGS, "fraud_ratio DESC, agent_id", 20)})
"""

ACCOUNT_PAGERANK = f"""
WITH RECURSIVE shares AS (
    SELECT src, dst, amount / nullif(sum(amount) OVER (PARTITION BY src), 0) AS share FROM ({EDGES})
), nodes AS (
    SELECT src AS account_id FROM shares UNION SELECT dst FROM shares
), flows AS (
    SELECT * FROM shares UNION ALL SELECT account_id, account_id, 0 FROM nodes
), scores AS (
    SELECT 0 AS updates, account_id, 0.15::DOUBLE AS score FROM nodes
    UNION ALL
    SELECT updates + 1, dst, 0.15 + 0.85 * sum(score * share)
    FROM scores JOIN flows ON src = account_id WHERE updates < 20 GROUP BY updates, dst
)
SELECT account_id, score AS pagerank_score FROM scores WHERE updates = 20
"""

DETECT_HUBS = _build_top_n_sql(
    f"SELECT account_id, round(pagerank_score, 6) AS pagerank_score FROM ({ACCOUNT_PAGERANK})",
    "pagerank_score DESC, account_id",
    10,
)

HUB_ALERT_EXPOSURE = f"""
WITH edges AS ({EDGES}), hubs AS ({DETECT_HUBS})
SELECT account_id, finding_rank, pagerank_score,
       (SELECT count(*) FROM edges WHERE dst = account_id) AS in_edges,
       (SELECT coalesce(round(sum(amount), 2), 0) FROM edges WHERE dst = account_id) AS in_amount,
       (SELECT count(DISTINCT src) FROM edges WHERE dst = account_id) AS distinct_senders,
       (SELECT count(*) FROM edges WHERE src = account_id) AS out_edges,
       (SELECT coalesce(round(sum(amount), 2), 0) FROM edges WHERE src = account_id) AS out_amount,
       (SELECT count(*) FROM edges WHERE dst = account_id AND is_fraud) AS flagged_in_edges,
       (SELECT count(*) FROM fraud_alerts WHERE account_id IN (sender_id, receiver_id)) AS alert_count,
       (SELECT count(graph_pattern) FROM fraud_alerts WHERE account_id IN (sender_id, receiver_id)) AS confirmed_count
FROM hubs
"""

SCAN_FINDINGS = f"""
SELECT 'cycle' AS pattern, finding_rank, cycle_accounts[1] AS subject, total_amount AS score, transaction_ids
FROM ({DETECT_CYCLES})
UNION ALL SELECT 'ring', finding_rank, agent_id::VARCHAR, fraud_ratio, transaction_ids FROM ({DETECT_RINGS_BY_AGENT})
UNION ALL SELECT 'burst', finding_rank, account_id, tx_count, transaction_ids FROM ({DETECT_BURSTS})
UNION ALL SELECT 'hub', finding_rank, account_id, pagerank_score, []::VARCHAR[] FROM ({DETECT_HUBS})
"""

BACKTEST_DETECTORS = f"""
WITH caught AS (
    SELECT 'cycle' AS detector, unnest(transaction_ids) AS transaction_id FROM ({build_all_cycles_sql(_IS_RECENT)})
    UNION SELECT 'ring', transaction_id FROM ({_AGENT_RING_EDGES})
    UNION SELECT 'burst', transaction_id FROM ({_BURST_EDGES})
    UNION SELECT 'model', transaction_id FROM ({EDGES}) WHERE is_fraud
), judged AS (
    SELECT detectors.detector, caught.transaction_id IS NOT NULL AS is_found,
           fraud_pattern IN ('cycle', 'ring', 'burst') AND detectors.detector IN (fraud_pattern, 'model') AS is_labelled
    FROM (SELECT unnest(['cycle', 'ring', 'burst', 'model']) AS detector) AS detectors
    LEFT JOIN ({EDGES}) AS edges ON {_IS_RECENT}
    LEFT JOIN caught ON caught.detector = detectors.detector AND caught.transaction_id = edges.transaction_id
)
SELECT detector, count(*) FILTER (is_found) AS found, count(*) FILTER (is_labelled) AS labelled,
       count(*) FILTER (is_found AND is_labelled) AS hits,
       {ratio("hits", "found")} AS precision_score, {ratio("hits", "labelled")} AS recall
FROM judged GROUP BY detector
"""

ALERT_CASES = """
WITH RECURSIVE visits AS (
    SELECT DISTINCT transaction_id, created_at, unnest([sender_id, receiver_id]) AS account_id FROM fraud_alerts
), stays AS (
    SELECT transaction_id, account_id, sum(is_first) OVER (ORDER BY account_id, created_at, transaction_id) AS stay
    FROM (
        SELECT *, (epoch_us(created_at) - lag(epoch_us(created_at)) OVER earlier <= 3600e6 IS NOT TRUE)::INT AS is_first
        FROM visits WINDOW earlier AS (PARTITION BY account_id ORDER BY created_at, transaction_id)
    )
), links AS (
    SELECT DISTINCT one.stay, other.stay AS neighbour FROM stays AS one JOIN stays AS other USING (transaction_id)
), labels (stay, case_id) USING KEY (stay) AS (
    SELECT stay, min(transaction_id) FROM stays GROUP BY stay
    UNION
    SELECT neighbour, min(labels.case_id)
    FROM labels JOIN links USING (stay) JOIN recurring.labels AS held ON held.stay = neighbour
    WHERE labels.case_id < held.case_id GROUP BY neighbour
), members AS (
    SELECT DISTINCT transaction_id, case_id, count(DISTINCT account_id) OVER (PARTITION BY case_id) AS case_accounts
    FROM stays JOIN labels USING (stay)
)
SELECT transaction_id, case_id, count(*) OVER whole AS case_alerts, count(graph_pattern) OVER whole AS case_confirmed,
       case_accounts, round(sum(amount) OVER whole, 2) AS case_amount, min(created_at) OVER whole AS opened_at,
       max(created_at) OVER whole AS last_alert_at
FROM fraud_alerts JOIN members USING (transaction_id) WINDOW whole AS (PARTITION BY case_id)
"""

TRACED_FUNDS = f"""
WITH RECURSIVE edges AS (FROM ({EDGES}) WHERE event_time IS NOT NULL),
taken (edge_id, dst, event_time, hops) USING KEY (edge_id) AS (
    SELECT edge_id, dst, event_time, 1
    FROM edges SEMI JOIN (FROM fraud_alerts WHERE graph_pattern IS NOT NULL) USING (transaction_id)
    UNION
    SELECT edges.edge_id, edges.dst, edges.event_time, hops + 1
    FROM taken JOIN edges ON edges.src = taken.dst AND edges.event_time >= taken.event_time
    WHERE edges.edge_id NOT IN (SELECT edge_id FROM recurring.taken)
), reached AS (
    SELECT dst AS account_id, min(hops) AS hops, min(event_time) AS first_reached FROM taken GROUP BY dst
)
SELECT reached.*, count(edge_id) AS onward_edges, coalesce(round(sum(amount), 2), 0) AS onward_amount
FROM reached LEFT JOIN edges ON src = account_id AND event_time >= first_reached GROUP BY ALL
"""

# Compute each account's running totals recursively, then compare every receipt with every payment for FIFO matching.
PASS_THROUGH = f"""
WITH RECURSIVE moves AS (
    SELECT account_id, side = 'src' AS spends, epoch_us(event_time) AS time,
           (amount::VARCHAR::DECIMAL(30, 2) * 100)::HUGEINT AS cents,
           row_number() OVER (PARTITION BY account_id ORDER BY event_time, edge_id) AS step
    FROM (UNPIVOT (FROM ({EDGES}) WHERE src <> dst) ON src, dst INTO NAME side VALUE account_id)
    WHERE event_time IS NOT NULL
), ledger(account_id, step, spends, time, moved, received, forwarded) AS (
    SELECT DISTINCT account_id, 0::BIGINT, false, 0::BIGINT, 0::HUGEINT, 0::HUGEINT, 0::HUGEINT FROM moves
    UNION ALL
    SELECT m.account_id, m.step, m.spends, m.time, if(m.spends, least(cents, received - forwarded), cents),
           received + if(m.spends, 0, cents), if(m.spends, least(forwarded + cents, received), forwarded)
    FROM ledger l JOIN moves m ON m.account_id = l.account_id AND m.step = l.step + 1
), pieces AS (
    SELECT r.account_id, (p.time - r.time) / 1e6 AS hold,
           least(r.received, p.forwarded) - greatest(r.received - r.moved, p.forwarded - p.moved) AS cents
    FROM ledger r JOIN ledger p ON r.account_id = p.account_id AND p.spends AND NOT r.spends
    WHERE cents > 0
), holds AS (
    SELECT account_id, sum(cents * hold) / sum(cents) AS mean, min(hold) FILTER (2 * within >= in_all) AS median
    FROM (
        SELECT *, sum(cents) OVER (PARTITION BY account_id ORDER BY hold) AS within,
               sum(cents) OVER (PARTITION BY account_id) AS in_all
        FROM pieces
    )
    GROUP BY account_id
)
SELECT account_id, max(received) / 100 AS received_amount, max(forwarded) / 100 AS forwarded_amount,
       max(forwarded) / max(received) AS forwarded_share, mean AS mean_hold_seconds, median AS median_hold_seconds
FROM ledger LEFT JOIN holds USING (account_id)
GROUP BY account_id, mean, median
HAVING max(received) > 0
"""

GRAPH_HISTORY_FEATURES = f"""
WITH transfers AS (
    FROM ({VALID_TRANSFERS}) QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq) = 1
), partners AS (
    SELECT account, partner, min(received_at) AS since
    FROM (
        SELECT sender_id AS account, receiver_id AS partner, received_at FROM transfers
        UNION ALL SELECT receiver_id, sender_id, received_at FROM transfers
    )
    GROUP BY ALL
), shared AS (
    SELECT seq, count(*) AS partners
    FROM transfers JOIN partners a ON a.account = sender_id JOIN partners b ON b.account = receiver_id
    WHERE a.partner = b.partner AND a.partner NOT IN (sender_id, receiver_id)
      AND greatest(a.since, b.since) < received_at
    GROUP BY seq
), past AS (
    SELECT t.seq, p.sender_id AS payer, p.receiver_id AS payee, p.amount AS paid,
           p.received_at > t.received_at - INTERVAL 24 HOURS AS is_recent
    FROM transfers t JOIN transfers p ON p.received_at < t.received_at
    WHERE p.sender_id = t.sender_id OR p.receiver_id IN (t.sender_id, t.receiver_id)
)
SELECT seq, transaction_id, is_fraud AS is_fraud_label,
       count(*) FILTER (payer = sender_id AND payee = receiver_id) AS pair_count,
       count(*) FILTER (payer = receiver_id AND payee = sender_id) AS reverse_count,
       coalesce(any_value(partners), 0) AS shared_partners,
       count(DISTINCT payee) FILTER (is_recent AND payer = sender_id) AS sender_fan_out,
       count(DISTINCT payer) FILTER (is_recent AND payee = receiver_id) AS receiver_fan_in,
       round(coalesce(sum(paid::VARCHAR::DECIMAL(28, 10)) FILTER (is_recent AND payee = sender_id), 0), 2)::DOUBLE
           AS sender_inflow
FROM transfers LEFT JOIN past USING (seq) LEFT JOIN shared USING (seq)
GROUP BY seq, transaction_id, is_fraud
"""
