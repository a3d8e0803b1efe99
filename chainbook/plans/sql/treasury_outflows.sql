SELECT 'token' AS kind, '0x' || lower(hex(contract)) AS contract,
       count(DISTINCT recipient)::BIGINT AS recipients, count(*)::BIGINT AS events,
       sum(amount)::DECIMAL(38, 6) AS total
FROM tok, cfg WHERE sender = c_treasury GROUP BY contract
UNION ALL
SELECT 'nft', '0x' || lower(hex(contract)), count(DISTINCT recipient)::BIGINT, count(*)::BIGINT,
       sum(quantity)::DECIMAL(38, 6)
FROM nft, cfg WHERE sender = c_treasury GROUP BY contract
