, flows AS (
  SELECT recipient AS wallet, coalesce(quantity, 0) AS q, 1 AS credit FROM nft, cfg WHERE contract = c_primary
  UNION ALL
  SELECT sender, -coalesce(quantity, 0), 0 FROM nft, cfg WHERE contract = c_primary
),
bal AS (
  SELECT wallet, sum(q) AS balance FROM flows GROUP BY wallet HAVING max(credit) = 1
),
ranked AS (
  SELECT wallet, balance, row_number() OVER (ORDER BY balance DESC, wallet) AS rnk FROM bal
)
SELECT '0x' || lower(hex(wallet)) AS wallet,
       balance::DECIMAL(38, 0) AS balance,
       rnk::BIGINT AS rank,
       (sum(balance) OVER (ORDER BY rnk ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(38, 0)
         AS cum_balance
FROM ranked
