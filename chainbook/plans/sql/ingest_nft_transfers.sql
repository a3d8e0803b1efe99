SELECT block_time, block_number, tx_hash, log_index, contract, operator, sender, recipient, token_id, quantity,
       ingested_at, block_time::DATE AS block_date
FROM nft
WHERE quantity IS NOT NULL
