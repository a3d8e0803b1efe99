, legs AS (
  SELECT tx_hash, count(*) AS legs, sum(amount) AS paid FROM tok GROUP BY tx_hash
),
trades AS (
  SELECT CASE WHEN n.contract = cfg.c_primary THEN 'primary' ELSE 'reward' END AS collection,
         n.tx_hash, n.log_index, n.block_time, n.sender, n.recipient,
         n.quantity * l.legs AS quantity, l.paid AS amount
  FROM nft n JOIN legs l USING (tx_hash) CROSS JOIN cfg
  WHERE n.contract IN (cfg.c_primary, cfg.c_reward)
),
sides AS (
  SELECT recipient AS wallet, collection, tx_hash, log_index, block_time, 'buy' AS side, quantity, amount,
         coalesce(quantity, 0) AS dq, -coalesce(amount, 0) AS dc
  FROM trades
  UNION ALL
  SELECT sender, collection, tx_hash, log_index, block_time, 'sell', quantity, amount,
         -coalesce(quantity, 0), coalesce(amount, 0)
  FROM trades
)
SELECT '0x' || lower(hex(wallet)) AS wallet,
       collection,
       '0x' || lower(hex(tx_hash)) AS tx,
       log_index::BIGINT AS log_index,
       block_time,
       side,
       quantity::DECIMAL(38, 0) AS quantity,
       amount::DECIMAL(38, 6) AS amount,
       (sum(dq) OVER w)::DECIMAL(38, 0) AS net_items,
       (sum(dc) OVER w)::DECIMAL(38, 6) AS net_cash
FROM sides
WINDOW w AS (PARTITION BY wallet, collection ORDER BY block_time, tx_hash, log_index, side
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
