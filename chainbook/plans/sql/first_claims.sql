, mints AS (
  SELECT recipient, block_time, tx_hash, log_index, quantity
  FROM nft, cfg WHERE contract = c_primary AND sender = c_mint
)
SELECT '0x' || lower(hex(recipient)) AS wallet,
       min(block_time) AS first_time,
       date_trunc('hour', min(block_time)) AS first_hour,
       '0x' || lower(hex(arg_min(tx_hash, (block_time, tx_hash, log_index)))) AS first_tx,
       count(*)::BIGINT AS mints,
       sum(coalesce(quantity, 0))::DECIMAL(38, 0) AS minted
FROM mints
GROUP BY recipient
