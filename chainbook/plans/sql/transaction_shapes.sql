, items AS (
  SELECT tx_hash, count(*) AS nft_events, sum(coalesce(quantity, 0)) AS items
  FROM nft, cfg WHERE contract IN (c_primary, c_reward) GROUP BY tx_hash
),
legs AS (
  SELECT tx_hash, count(*) AS legs, count(DISTINCT contract) AS tokens, sum(amount) AS paid
  FROM tok GROUP BY tx_hash
)
SELECT '0x' || lower(hex(i.tx_hash)) AS tx,
       i.nft_events::BIGINT AS nft_events,
       i.items::DECIMAL(38, 0) AS items,
       coalesce(l.legs, 0)::BIGINT AS legs,
       coalesce(l.tokens, 0)::BIGINT AS tokens,
       l.paid::DECIMAL(38, 6) AS paid,
       (i.nft_events * coalesce(l.legs, 0))::BIGINT AS pairs
FROM items i LEFT JOIN legs l USING (tx_hash)
