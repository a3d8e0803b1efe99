SELECT '0x' || lower(hex(contract)) AS contract,
       date_trunc('hour', block_time) AS hour,
       count(*)::BIGINT AS events,
       sum(coalesce(quantity, 0))::DECIMAL(38, 0) AS items,
       coalesce(sum(coalesce(quantity, 0)) FILTER (WHERE sender = c_mint), 0)::DECIMAL(38, 0) AS minted,
       coalesce(sum(coalesce(quantity, 0)) FILTER (WHERE recipient = c_burn), 0)::DECIMAL(38, 0) AS burned,
       count(DISTINCT sender)::BIGINT AS senders,
       count(DISTINCT recipient)::BIGINT AS recipients,
       count(DISTINCT tx_hash)::BIGINT AS transactions
FROM nft, cfg
GROUP BY contract, date_trunc('hour', block_time)
