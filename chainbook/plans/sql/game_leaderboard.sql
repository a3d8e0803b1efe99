, stakes AS (
  SELECT sender AS wallet, sum(coalesce(quantity, 0)) AS staked
  FROM nft, cfg WHERE contract = c_primary AND recipient = c_burn AND operator = c_game
  GROUP BY sender
),
wins AS (
  SELECT recipient AS wallet, sum(coalesce(quantity, 0)) AS received, count(*) AS rounds
  FROM nft, cfg WHERE contract = c_reward AND sender = c_mint
  GROUP BY recipient
),
candidates AS (
  SELECT n.tx_hash, n.block_time, n.quantity, n.log_index AS nft_li, t.log_index AS leg_li, t.amount
  FROM nft n JOIN tok t ON n.tx_hash = t.tx_hash CROSS JOIN cfg
  WHERE n.contract = cfg.c_reward
),
price AS (
  SELECT CASE WHEN quantity = 0 OR quantity IS NULL OR amount IS NULL THEN NULL
           ELSE amount::DOUBLE / quantity::DOUBLE END AS price
  FROM candidates
  ORDER BY block_time DESC, tx_hash DESC, nft_li DESC, leg_li ASC
  LIMIT 1
)
SELECT '0x' || lower(hex(s.wallet)) AS wallet,
       s.staked::DECIMAL(38, 0) AS staked,
       w.received::DECIMAL(38, 0) AS received,
       (w.received - s.staked)::DECIMAL(38, 0) AS net_won,
       (w.received - s.staked)::DOUBLE * p.price AS earned,
       CASE WHEN s.staked = 0 THEN NULL
         ELSE ((20000 * w.received::HUGEINT + s.staked::HUGEINT) // (2 * s.staked::HUGEINT))::DECIMAL(38, 0) * 0.01
       END::VARCHAR AS return_pct,
       row_number() OVER (ORDER BY w.received - s.staked DESC, s.wallet)::BIGINT AS rank,
       w.rounds::BIGINT AS rounds
FROM stakes s JOIN wins w ON s.wallet = w.wallet CROSS JOIN price p
WHERE w.received > s.staked
ORDER BY rank
