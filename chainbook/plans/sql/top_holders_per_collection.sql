, flows AS (
  SELECT contract, recipient AS wallet, coalesce(quantity, 0) AS q, 1 AS credit FROM nft
  UNION ALL
  SELECT contract, sender, -coalesce(quantity, 0), 0 FROM nft
),
bal AS (
  SELECT contract, wallet, sum(q) AS balance FROM flows GROUP BY contract, wallet HAVING max(credit) = 1
),
ranked AS (
  SELECT contract, wallet, balance,
         row_number() OVER (PARTITION BY contract ORDER BY balance DESC, wallet) AS rn,
         sum(balance) OVER (PARTITION BY contract) AS total
  FROM bal
),
report AS (
  SELECT contract, '0x' || lower(hex(wallet)) AS wallet, rn AS rank, balance, total FROM ranked WHERE rn <= 15
  UNION ALL
  SELECT contract, 'Others', NULL, sum(balance) FILTER (WHERE rn > 15), any_value(total)
  FROM ranked GROUP BY contract
)
SELECT '0x' || lower(hex(contract)) AS contract,
       wallet,
       rank::BIGINT AS rank,
       balance::DECIMAL(38, 0) AS balance,
       CASE WHEN balance IS NULL OR total = 0 THEN NULL
         ELSE ((CASE WHEN (balance < 0) <> (total < 0) THEN -1 ELSE 1 END
                * ((200000 * abs(balance)::HUGEINT + abs(total)::HUGEINT) // (2 * abs(total)::HUGEINT)))::DECIMAL(38, 0)
               * 0.001)::VARCHAR || '%'
       END AS share_pct
FROM report
