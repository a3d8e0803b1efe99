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
)
SELECT coll AS collection,
       '0x' || lower(hex(wallet)) AS wallet,
       coalesce(max(q) FILTER (WHERE side = 'buy'), 0)::DECIMAL(38, 0) AS bought,
       coalesce(max(q) FILTER (WHERE side = 'sell'), 0)::DECIMAL(38, 0) AS sold,
       coalesce(max(a) FILTER (WHERE side = 'buy'), 0)::DECIMAL(38, 6) AS spent,
       coalesce(max(a) FILTER (WHERE side = 'sell'), 0)::DECIMAL(38, 6) AS proceeds,
       (coalesce(max(a) FILTER (WHERE side = 'sell'), 0) - coalesce(max(a) FILTER (WHERE side = 'buy'), 0))::DECIMAL(38, 6)
         AS net_cash,
       (coalesce(max(q) FILTER (WHERE side = 'buy'), 0) - coalesce(max(q) FILTER (WHERE side = 'sell'), 0))::DECIMAL(38, 0)
         AS net_items
FROM positions
GROUP BY coll, wallet
