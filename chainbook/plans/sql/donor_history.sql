SELECT '0x' || lower(hex(sender)) AS wallet,
       min(block_time) AS first_time,
       max(block_time) AS last_time,
       count(*)::BIGINT AS donations,
       max(amount)::DECIMAL(38, 6) AS largest,
       sum(amount)::DECIMAL(38, 6) AS total
FROM tok, cfg WHERE contract = c_stable AND recipient = c_treasury
GROUP BY sender
