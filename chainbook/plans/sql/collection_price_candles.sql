, first_leg AS (
  SELECT tx_hash, arg_min_null(amount, log_index) AS amount FROM tok GROUP BY tx_hash
),
priced AS (
  SELECT n.contract, date_trunc('hour', n.block_time) AS hour, n.block_time, n.tx_hash, n.log_index,
         f.amount::DOUBLE / n.quantity::DOUBLE AS price
  FROM nft n JOIN first_leg f USING (tx_hash)
  WHERE n.quantity <> 0 AND f.amount IS NOT NULL
)
SELECT '0x' || lower(hex(contract)) AS contract,
       hour,
       count(*)::BIGINT AS trades,
       arg_min(price, (block_time, tx_hash, log_index)) AS open,
       max(price) AS high,
       min(price) AS low,
       arg_max(price, (block_time, tx_hash, log_index)) AS close
FROM priced
GROUP BY contract, hour
