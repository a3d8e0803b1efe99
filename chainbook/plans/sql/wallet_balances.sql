, flows AS (
  SELECT recipient AS wallet, coalesce(quantity, 0) AS in_q, 0 AS out_q, 1 AS credit
  FROM nft, cfg WHERE contract = c_primary
  UNION ALL
  SELECT sender, 0, coalesce(quantity, 0), 0
  FROM nft, cfg WHERE contract = c_primary
)
SELECT '0x' || lower(hex(wallet)) AS wallet,
       sum(in_q)::DECIMAL(38, 0) AS in_qty,
       sum(out_q)::DECIMAL(38, 0) AS out_qty,
       (sum(in_q) - sum(out_q))::DECIMAL(38, 0) AS balance
FROM flows
GROUP BY wallet
HAVING max(credit) = 1
