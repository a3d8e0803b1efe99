, flows AS (
  SELECT recipient AS wallet, coalesce(quantity, 0) AS in_q, 0 AS out_q, 1 AS credit
  FROM nft, cfg WHERE contract = c_primary
  UNION ALL
  SELECT sender, 0, coalesce(quantity, 0), 0
  FROM nft, cfg WHERE contract = c_primary
),
bal AS (
  SELECT wallet, sum(in_q) - sum(out_q) AS balance FROM flows GROUP BY wallet HAVING max(credit) = 1
),
ranked AS (
  SELECT wallet, balance, row_number() OVER (ORDER BY balance DESC, wallet) AS rn FROM bal
),
total AS (SELECT sum(balance) AS total FROM bal),
report AS (
  SELECT '0x' || lower(hex(wallet)) AS wallet, balance FROM ranked WHERE rn <= 15
  UNION ALL
  SELECT 'Others', (SELECT sum(balance) FROM ranked WHERE rn > 15)
)
SELECT wallet,
       balance::DECIMAL(38, 0) AS balance,
       CASE WHEN balance IS NULL OR total = 0 THEN NULL
         ELSE ((CASE WHEN (balance < 0) <> (total < 0) THEN -1 ELSE 1 END
                * ((200000 * abs(balance)::HUGEINT + abs(total)::HUGEINT) // (2 * abs(total)::HUGEINT)))::DECIMAL(38, 0)
               * 0.001)::VARCHAR || '%'
       END AS share_pct
FROM report, total
ORDER BY balance DESC NULLS LAST, wallet
