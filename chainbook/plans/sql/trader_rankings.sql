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
SELECT coll AS collection,
       side,
       '0x' || lower(hex(wallet)) AS wallet,
       q::DECIMAL(38, 0) AS quantity,
       a::DECIMAL(38, 6) AS amount,
       rnk::BIGINT AS rank
FROM ranked
