, flows AS (
  SELECT contract, recipient AS wallet, coalesce(quantity, 0) AS q, 1 AS credit FROM nft
  UNION ALL
  SELECT contract, sender, -coalesce(quantity, 0), 0 FROM nft
),
balances AS (
  SELECT contract, wallet, sum(q) AS balance, max(credit) AS credited
  FROM flows, cfg WHERE wallet <> c_burn AND wallet <> c_mint
  GROUP BY contract, wallet
),
wallets AS (
  SELECT contract,
         count(*) FILTER (WHERE credited = 1 AND balance > 0) AS holders,
         count(*) AS wallets
  FROM balances GROUP BY contract
),
moves AS (
  SELECT contract,
         sum(coalesce(quantity, 0)) FILTER (WHERE sender = c_mint) AS minted,
         sum(coalesce(quantity, 0)) FILTER (WHERE recipient = c_burn) AS burned,
         sum(coalesce(quantity, 0)) FILTER (WHERE recipient = c_mint) AS returned,
         count(*) AS transfers
  FROM nft, cfg GROUP BY contract
)
SELECT '0x' || lower(hex(m.contract)) AS contract,
       coalesce(w.holders, 0)::BIGINT AS holders,
       coalesce(w.wallets, 0)::BIGINT AS wallets,
       coalesce(m.minted, 0)::DECIMAL(38, 0) AS minted,
       coalesce(m.burned, 0)::DECIMAL(38, 0) AS burned,
       (coalesce(m.minted, 0) - coalesce(m.burned, 0) - coalesce(m.returned, 0))::DECIMAL(38, 0) AS supply,
       m.transfers::BIGINT AS transfers
FROM moves m LEFT JOIN wallets w USING (contract)
