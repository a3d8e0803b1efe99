SELECT '0x' || lower(hex(n.tx_hash)) AS tx,
       n.log_index AS nft_log_index,
       t.log_index AS leg_log_index,
       CASE WHEN n.contract = cfg.c_primary THEN 'primary' ELSE 'reward' END AS collection,
       n.block_time,
       '0x' || lower(hex(n.sender)) AS seller,
       '0x' || lower(hex(n.recipient)) AS buyer,
       '0x' || lower(hex(t.contract)) AS token,
       n.quantity::DECIMAL(38, 0) AS quantity,
       t.amount::DECIMAL(38, 6) AS amount
FROM nft n JOIN tok t ON n.tx_hash = t.tx_hash CROSS JOIN cfg
WHERE n.contract IN (cfg.c_primary, cfg.c_reward)
