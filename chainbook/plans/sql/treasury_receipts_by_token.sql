SELECT 'token' AS kind,
       '0x' || lower(hex(contract)) AS contract,
       count(DISTINCT sender)::BIGINT AS senders,
       count(*)::BIGINT AS events,
       sum(amount)::DECIMAL(38, 6) AS total
FROM tok, cfg WHERE recipient = c_treasury
GROUP BY contract
UNION ALL
SELECT 'nft', '0x' || lower(hex(contract)), count(DISTINCT sender), count(*), sum(quantity)::DECIMAL(38, 6)
FROM nft, cfg WHERE recipient = c_treasury
GROUP BY contract
