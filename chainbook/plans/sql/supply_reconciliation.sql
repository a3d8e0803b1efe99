, parts AS (
  SELECT contract,
         sum(coalesce(quantity, 0)) FILTER (WHERE sender = c_mint) AS minted,
         sum(coalesce(quantity, 0)) FILTER (WHERE recipient = c_burn) AS to_burn,
         sum(coalesce(quantity, 0)) FILTER (WHERE sender = c_burn) AS from_burn,
         sum(coalesce(quantity, 0)) FILTER (WHERE recipient = c_mint) AS returned,
         count(*) FILTER (WHERE quantity IS NULL) AS null_events
  FROM nft, cfg GROUP BY contract
),
others AS (
  SELECT contract, sum(q) AS held FROM (
    SELECT contract, recipient AS wallet, coalesce(quantity, 0) AS q FROM nft
    UNION ALL
    SELECT contract, sender, -coalesce(quantity, 0) FROM nft
  ), cfg
  WHERE wallet <> c_mint AND wallet <> c_burn
  GROUP BY contract
),
r AS (
  SELECT contract,
         coalesce(minted, 0) AS minted,
         coalesce(to_burn, 0) - coalesce(from_burn, 0) AS burned,
         coalesce(returned, 0) AS returned,
         coalesce(held, 0) AS held,
         null_events
  FROM parts LEFT JOIN others USING (contract)
)
SELECT '0x' || lower(hex(contract)) AS contract,
       minted::DECIMAL(38, 0) AS minted,
       burned::DECIMAL(38, 0) AS burned,
       returned::DECIMAL(38, 0) AS returned,
       held::DECIMAL(38, 0) AS held,
       (minted - burned - returned - held)::DECIMAL(38, 0) AS gap,
       null_events::BIGINT AS null_events
FROM r
