, candidates AS (
  SELECT n.contract, n.block_time::DATE AS day, n.tx_hash, n.block_time, n.quantity,
         row_number() OVER (PARTITION BY n.contract, n.block_time::DATE
                            ORDER BY n.block_time DESC, n.tx_hash DESC, n.log_index DESC, t.log_index ASC) AS rn,
         t.amount
  FROM nft n JOIN tok t ON n.tx_hash = t.tx_hash
)
SELECT '0x' || lower(hex(contract)) AS contract,
       day,
       '0x' || lower(hex(tx_hash)) AS tx,
       block_time,
       CASE WHEN quantity = 0 OR quantity IS NULL OR amount IS NULL THEN NULL
         ELSE amount::DOUBLE / quantity::DOUBLE END AS price
FROM candidates WHERE rn = 1
