SELECT 'bet' AS kind,
       '0x' || lower(hex(tx_hash)) AS tx,
       log_index::BIGINT AS log_index,
       block_time,
       '0x' || lower(hex(sender)) AS wallet,
       quantity::DECIMAL(38, 0) AS quantity
FROM nft, cfg WHERE contract = c_primary AND recipient = c_burn AND operator = c_game
UNION ALL
SELECT 'payout', '0x' || lower(hex(tx_hash)), log_index::BIGINT, block_time, '0x' || lower(hex(recipient)),
       quantity::DECIMAL(38, 0)
FROM nft, cfg WHERE contract = c_reward AND sender = c_mint
