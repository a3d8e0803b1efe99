-- First in, first out by joining overlapping intervals of item numbers.
, paid AS (SELECT tx_hash, coalesce(sum(amount), 0) * 1000000 AS units FROM tok GROUP BY tx_hash),
moves AS (
  SELECT n.*, p.tx_hash IS NOT NULL AS sale, sum(quantity) OVER (PARTITION BY n.tx_hash)::HUGEINT AS moved,
         coalesce(p.units, 0)::HUGEINT AS units
  FROM nft n LEFT JOIN paid p ON n.tx_hash = p.tx_hash
  WHERE quantity > 0 AND sender <> recipient
),
shares AS (SELECT *, (2 * units * quantity::HUGEINT + moved) // (2 * moved) AS share FROM moves),
flows AS (
  SELECT contract, recipient AS wallet, block_time, tx_hash, log_index, sale, share, quantity::HUGEINT AS received, 0::HUGEINT AS sent FROM shares
  UNION ALL
  SELECT contract, sender, block_time, tx_hash, log_index, sale, share, 0, quantity::HUGEINT FROM shares
),
sums AS (
  SELECT *, sum(received) OVER w - received AS got, sum(sent) OVER w - sent AS gave FROM flows
  WINDOW w AS (PARTITION BY contract, wallet ORDER BY block_time, tx_hash, log_index ROWS UNBOUNDED PRECEDING)
),
held AS (
  SELECT *, min(got - gave) OVER (
    PARTITION BY contract, wallet ORDER BY block_time, tx_hash, log_index ROWS UNBOUNDED PRECEDING) AS lowest FROM sums
),
uses AS (
  SELECT contract, wallet, sent, share, gave + lowest AS first, least(sent, got - gave - lowest) AS covered,
         row_number() OVER () AS id
  FROM held WHERE sent > 0 AND sale
),
costs AS (
  SELECT u.contract, u.wallet,
         sum((2 * l.share * (least(l.got + l.received, u.first + u.covered) - greatest(l.got, u.first))::HUGEINT + l.received)
             // (2 * l.received)) AS cost
  FROM uses u JOIN held l ON l.contract = u.contract AND l.wallet = u.wallet AND l.received > 0
    AND l.got < u.first + u.covered AND l.got + l.received > u.first
  GROUP BY u.contract, u.wallet
),
sales AS (
  SELECT contract, wallet, sum(sent) AS sold, sum(sent - covered) AS uncosted, sum(share) AS proceeds
  FROM uses GROUP BY contract, wallet
)
SELECT '0x' || lower(hex(s.contract)) AS contract, '0x' || lower(hex(s.wallet)) AS wallet,
       sold::DECIMAL(38, 0) AS sold, uncosted::DECIMAL(38, 0) AS uncosted,
       (proceeds::DECIMAL(32, 0) * 0.000001)::DECIMAL(38, 6) AS proceeds,
       (coalesce(cost, 0)::DECIMAL(32, 0) * 0.000001)::DECIMAL(38, 6) AS cost,
       ((proceeds - coalesce(cost, 0))::DECIMAL(32, 0) * 0.000001)::DECIMAL(38, 6) AS profit
FROM sales s LEFT JOIN costs c ON c.contract = s.contract AND c.wallet = s.wallet
