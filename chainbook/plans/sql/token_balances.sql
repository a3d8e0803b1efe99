, sides AS (
  SELECT contract, recipient AS wallet, raw, raw AS in_raw, NULL::HUGEINT AS out_raw, raw IS NULL AS skip FROM (
    SELECT *, CASE WHEN regexp_full_match(raw_amount, '[0-9]{1,38}') THEN raw_amount::HUGEINT END AS raw FROM tok
  )
  UNION ALL
  SELECT contract, sender, -raw, NULL, raw, raw IS NULL AND sender <> recipient FROM (
    SELECT *, CASE WHEN regexp_full_match(raw_amount, '[0-9]{1,38}') THEN raw_amount::HUGEINT END AS raw FROM tok
  )
),
sums AS (
  SELECT contract, wallet,
         coalesce(sum(in_raw), 0) AS r, coalesce(sum(out_raw), 0) AS s, coalesce(sum(raw), 0) AS b,
         count(*) FILTER (WHERE skip) AS skipped
  FROM sides GROUP BY contract, wallet
)
SELECT '0x' || lower(hex(contract)) AS contract,
       '0x' || lower(hex(wallet)) AS wallet,
       CASE WHEN abs(r) < 10::HUGEINT ** 38 THEN
         ((CASE WHEN r < 0 THEN '-' ELSE '' END) || (abs(r) // 1000000000000000000)::VARCHAR || '.'
          || lpad((abs(r) % 1000000000000000000)::VARCHAR, 18, '0'))::DECIMAL(38, 18) END AS received,
       CASE WHEN abs(s) < 10::HUGEINT ** 38 THEN
         ((CASE WHEN s < 0 THEN '-' ELSE '' END) || (abs(s) // 1000000000000000000)::VARCHAR || '.'
          || lpad((abs(s) % 1000000000000000000)::VARCHAR, 18, '0'))::DECIMAL(38, 18) END AS sent,
       CASE WHEN abs(b) < 10::HUGEINT ** 38 THEN
         ((CASE WHEN b < 0 THEN '-' ELSE '' END) || (abs(b) // 1000000000000000000)::VARCHAR || '.'
          || lpad((abs(b) % 1000000000000000000)::VARCHAR, 18, '0'))::DECIMAL(38, 18) END AS balance,
       skipped::BIGINT AS skipped
FROM sums
