-- Every mint of the primary collection, numbered per wallet.
SELECT '0x' || lower(hex(recipient)) AS wallet,
       row_number() OVER w AS claim_number,
       '0x' || lower(hex(tx_hash)) AS tx, log_index, block_time, quantity,
       sum(coalesce(quantity, 0)) OVER (w ROWS UNBOUNDED PRECEDING) AS claimed_so_far
FROM nft, cfg
WHERE contract = c_primary AND sender = c_mint
WINDOW w AS (PARTITION BY recipient ORDER BY block_time, tx_hash, log_index)
