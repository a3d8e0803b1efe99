-- Holders, items held and the 15 largest balances, counted afresh for every collection and day.
, flows AS (
  SELECT contract, recipient AS wallet, block_time::DATE AS day, coalesce(quantity, 0) AS change FROM nft
  UNION ALL
  SELECT contract, sender, block_time::DATE, -coalesce(quantity, 0) FROM nft
),
changes AS (SELECT contract, wallet, day, sum(change) AS change FROM flows GROUP BY ALL),
days AS (SELECT DISTINCT contract, block_time::DATE AS day FROM nft),
balances AS (
  SELECT d.contract, d.day, c.wallet, sum(c.change) AS balance
  FROM days d JOIN changes c ON c.contract = d.contract AND c.day <= d.day, cfg
  WHERE c.wallet NOT IN (c_mint, c_burn)
  GROUP BY d.contract, d.day, c.wallet HAVING sum(c.change) > 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY contract, day ORDER BY balance DESC, wallet) AS place FROM balances
)
SELECT '0x' || lower(hex(d.contract)) AS contract, d.day, count(r.wallet) AS holders,
       coalesce(sum(balance), 0)::DECIMAL(38, 0) AS held,
       coalesce(sum(balance) FILTER (WHERE place <= 15), 0)::DECIMAL(38, 0) AS top15,
       (sum(balance) FILTER (WHERE place <= 15))::DOUBLE / sum(balance)::DOUBLE AS top15_share
FROM days d LEFT JOIN ranked r ON r.contract = d.contract AND r.day = d.day
GROUP BY d.contract, d.day
