-- Distinct wallets of the last 1, 7 and 30 days, counted afresh for every day.
, active AS (
  SELECT DISTINCT contract, block_time::DATE AS day, sender AS wallet FROM nft
  UNION
  SELECT DISTINCT contract, block_time::DATE, recipient FROM nft
),
days AS (
  SELECT unnest(generate_series(min(day)::TIMESTAMP, max(day)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day FROM active
)
SELECT '0x' || lower(hex(a.contract)) AS contract, d.day,
       count(DISTINCT a.wallet) FILTER (WHERE a.day = d.day) AS active_1d,
       count(DISTINCT a.wallet) FILTER (WHERE a.day > d.day - 7) AS active_7d,
       count(DISTINCT a.wallet) AS active_30d
FROM days d JOIN active a ON a.day <= d.day AND a.day > d.day - 30
GROUP BY a.contract, d.day
