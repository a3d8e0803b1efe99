, before AS (
  SELECT n.* FROM nft n WHERE block_time < TIMESTAMP '2024-12-01 00:00:00'
),
flows AS (
  SELECT contract, recipient AS wallet, coalesce(quantity, 0) AS q, 1 AS credit FROM before
  UNION ALL
  SELECT contract, sender, -coalesce(quantity, 0), 0 FROM before
)
SELECT '0x' || lower(hex(contract)) AS contract,
       '0x' || lower(hex(wallet)) AS wallet,
       sum(q)::DECIMAL(38, 0) AS balance
FROM flows GROUP BY contract, wallet HAVING max(credit) = 1
