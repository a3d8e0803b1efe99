, daily AS (
  SELECT contract, block_time::DATE AS day,
         sum(coalesce(quantity, 0)) FILTER (WHERE sender = c_mint) AS minted,
         sum(coalesce(quantity, 0)) FILTER (WHERE recipient = c_burn) AS burned
  FROM nft, cfg GROUP BY contract, block_time::DATE
),
bounds AS (
  SELECT contract, min(day) AS first_day, (SELECT max(day) FROM daily) AS last_day FROM daily GROUP BY contract
),
grid AS (
  SELECT contract, d::DATE AS day
  FROM bounds, generate_series(first_day::TIMESTAMP, last_day::TIMESTAMP, INTERVAL 1 DAY) AS g(d)
),
filled AS (
  SELECT g.contract, g.day, coalesce(d.minted, 0) AS minted, coalesce(d.burned, 0) AS burned
  FROM grid g LEFT JOIN daily d USING (contract, day)
)
SELECT '0x' || lower(hex(contract)) AS contract,
       day,
       minted::DECIMAL(38, 0) AS minted,
       burned::DECIMAL(38, 0) AS burned,
       (sum(minted - burned) OVER (PARTITION BY contract ORDER BY day
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(38, 0) AS net_supply
FROM filled
