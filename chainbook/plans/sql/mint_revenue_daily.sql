, paid_tx AS (
  SELECT tx_hash, sum(amount) AS paid FROM tok GROUP BY tx_hash
),
mints AS (
  SELECT CASE WHEN n.contract = c_primary THEN 'primary' ELSE 'reward' END AS collection,
         n.block_time::DATE AS day, n.tx_hash, n.quantity, p.tx_hash IS NOT NULL AS is_paid, p.paid
  FROM nft n CROSS JOIN cfg LEFT JOIN paid_tx p ON p.tx_hash = n.tx_hash
  WHERE n.contract IN (c_primary, c_reward) AND n.sender = c_mint
),
counts AS (
  SELECT collection, day,
         count(*) FILTER (WHERE NOT is_paid) AS free_mints,
         count(*) FILTER (WHERE is_paid) AS paid_mints,
         sum(coalesce(quantity, 0)) AS items
  FROM mints GROUP BY collection, day
),
revenue AS (
  SELECT collection, day, sum(paid) AS revenue
  FROM (SELECT DISTINCT collection, day, tx_hash, paid FROM mints WHERE is_paid)
  GROUP BY collection, day
)
SELECT c.collection,
       c.day,
       c.free_mints::BIGINT AS free_mints,
       c.paid_mints::BIGINT AS paid_mints,
       c.items::DECIMAL(38, 0) AS items,
       r.revenue::DECIMAL(38, 6) AS revenue
FROM counts c LEFT JOIN revenue r USING (collection, day)
