, pairs AS (
  SELECT CASE WHEN n.contract = cfg.c_primary THEN 'primary' ELSE 'reward' END AS coll,
         n.sender, n.recipient, n.quantity, t.amount
  FROM nft n JOIN tok t ON n.tx_hash = t.tx_hash CROSS JOIN cfg
  WHERE n.contract IN (cfg.c_primary, cfg.c_reward)
),
positions AS (
  SELECT coll, 'buy' AS side, recipient AS wallet, sum(quantity) AS q, sum(amount) AS a FROM pairs GROUP BY coll, recipient
  UNION ALL
  SELECT coll, 'sell', sender, sum(quantity), sum(amount) FROM pairs GROUP BY coll, sender
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY coll, side ORDER BY q DESC NULLS LAST, wallet) AS rnk FROM positions
)
SELECT '0x' || lower(hex(wallet)) AS wallet,
  max(rnk) FILTER (WHERE coll = 'primary' AND side = 'buy')::BIGINT AS primary_buy_rank,
  max(q) FILTER (WHERE coll = 'primary' AND side = 'buy')::DECIMAL(38, 0) AS primary_buy_quantity,
  max(a) FILTER (WHERE coll = 'primary' AND side = 'buy')::DECIMAL(38, 6) AS primary_buy_amount,
  max(rnk) FILTER (WHERE coll = 'primary' AND side = 'sell')::BIGINT AS primary_sell_rank,
  max(q) FILTER (WHERE coll = 'primary' AND side = 'sell')::DECIMAL(38, 0) AS primary_sell_quantity,
  max(a) FILTER (WHERE coll = 'primary' AND side = 'sell')::DECIMAL(38, 6) AS primary_sell_amount,
  max(rnk) FILTER (WHERE coll = 'reward' AND side = 'buy')::BIGINT AS reward_buy_rank,
  max(q) FILTER (WHERE coll = 'reward' AND side = 'buy')::DECIMAL(38, 0) AS reward_buy_quantity,
  max(a) FILTER (WHERE coll = 'reward' AND side = 'buy')::DECIMAL(38, 6) AS reward_buy_amount,
  max(rnk) FILTER (WHERE coll = 'reward' AND side = 'sell')::BIGINT AS reward_sell_rank,
  max(q) FILTER (WHERE coll = 'reward' AND side = 'sell')::DECIMAL(38, 0) AS reward_sell_quantity,
  max(a) FILTER (WHERE coll = 'reward' AND side = 'sell')::DECIMAL(38, 6) AS reward_sell_amount
FROM ranked
GROUP BY wallet
ORDER BY primary_buy_rank NULLS LAST, wallet
