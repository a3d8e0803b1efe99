, candidates AS (
  SELECT n.tx_hash, n.block_time, n.quantity, n.log_index AS nft_li, t.log_index AS leg_li, t.amount
  FROM nft n JOIN tok t ON n.tx_hash = t.tx_hash CROSS JOIN cfg
  WHERE n.contract = cfg.c_reward
),
chosen AS (
  SELECT * FROM candidates
  ORDER BY block_time DESC, tx_hash DESC, nft_li DESC, leg_li ASC
  LIMIT 1
)
SELECT '0x' || lower(hex(tx_hash)) AS tx, block_time,
       quantity::DECIMAL(38, 0) AS quantity,
       amount::DECIMAL(38, 6) AS amount,
       CASE WHEN quantity = 0 OR quantity IS NULL OR amount IS NULL THEN NULL
         ELSE amount::DOUBLE / quantity::DOUBLE END AS price
FROM chosen
