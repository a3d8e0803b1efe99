SELECT '0x' || lower(hex(n.contract)) AS contract,
       n.block_time::DATE AS day,
       count(*)::BIGINT AS pairs,
       count(DISTINCT n.tx_hash)::BIGINT AS transactions,
       sum(coalesce(n.quantity, 0))::DECIMAL(38, 0) AS items,
       sum(t.amount)::DECIMAL(38, 6) AS volume,
       count(DISTINCT n.recipient)::BIGINT AS buyers,
       count(DISTINCT n.sender)::BIGINT AS sellers
FROM nft n JOIN tok t ON n.tx_hash = t.tx_hash
GROUP BY n.contract, n.block_time::DATE
