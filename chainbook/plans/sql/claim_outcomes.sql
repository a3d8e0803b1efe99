-- What became of claimed items, by joining overlapping intervals of item numbers.
, moves AS (
  SELECT n.*, n.tx_hash IN (SELECT tx_hash FROM tok) AS sale FROM nft n, cfg
  WHERE contract = c_primary AND quantity > 0 AND sender <> recipient
),
flows AS (
  SELECT recipient AS wallet, block_time, tx_hash, log_index, sale, sender = c_mint AS claim, NULL AS outcome,
         quantity::HUGEINT AS received, 0::HUGEINT AS sent FROM moves, cfg
  UNION ALL
  SELECT sender, block_time, tx_hash, log_index, sale, false,
         CASE WHEN recipient = c_burn AND operator = c_game THEN 'staked' WHEN recipient = c_burn THEN 'burned'
              WHEN sale THEN 'sold' ELSE 'passed_on' END,
         0, quantity::HUGEINT FROM moves, cfg
),
sums AS (
  SELECT *, sum(received) OVER w - received AS got, sum(sent) OVER w - sent AS gave FROM flows
  WINDOW w AS (PARTITION BY wallet ORDER BY block_time, tx_hash, log_index ROWS UNBOUNDED PRECEDING)
),
held AS (
  SELECT *, min(got - gave) OVER (
    PARTITION BY wallet ORDER BY block_time, tx_hash, log_index ROWS UNBOUNDED PRECEDING) AS lowest FROM sums
),
uses AS (
  SELECT wallet, outcome, gave + lowest AS first, gave + lowest + least(sent, got - gave - lowest) AS next
  FROM held WHERE sent > 0
),
used AS (
  SELECT l.block_time::DATE AS day, l.sale AS paid, u.outcome, sum(least(l.got + l.received, u.next) - greatest(l.got, u.first)) AS items
  FROM held l JOIN uses u ON l.wallet = u.wallet AND l.got < u.next AND l.got + l.received > u.first
  WHERE l.claim GROUP BY ALL
),
claims AS (
  SELECT block_time::DATE AS day, sale AS paid, count(DISTINCT wallet) AS claimers, sum(received) AS claimed
  FROM held WHERE claim GROUP BY ALL
),
outcomes AS (
  SELECT c.day, c.paid, c.claimers, c.claimed,
         coalesce(sum(items) FILTER (WHERE outcome = 'staked'), 0) AS staked,
         coalesce(sum(items) FILTER (WHERE outcome = 'burned'), 0) AS burned,
         coalesce(sum(items) FILTER (WHERE outcome = 'sold'), 0) AS sold,
         coalesce(sum(items) FILTER (WHERE outcome = 'passed_on'), 0) AS passed_on
  FROM claims c LEFT JOIN used u ON u.day = c.day AND u.paid = c.paid
  GROUP BY c.day, c.paid, c.claimers, c.claimed
)
SELECT day, paid, claimers, claimed::DECIMAL(38, 0) AS claimed, staked::DECIMAL(38, 0) AS staked,
       burned::DECIMAL(38, 0) AS burned, sold::DECIMAL(38, 0) AS sold, passed_on::DECIMAL(38, 0) AS passed_on,
       (claimed - staked - burned - sold - passed_on)::DECIMAL(38, 0) AS kept
FROM outcomes
