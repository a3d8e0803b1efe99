, spine AS (
  SELECT DISTINCT date_trunc('hour', block_time) AS bucket
  FROM nft_transfers, cfg WHERE date_trunc('hour', block_time) >= c_start
),
mints AS (SELECT n.* FROM nft n, cfg WHERE contract = c_primary AND sender = c_mint),
firsts AS (SELECT recipient, min(block_time) AS first_time FROM mints GROUP BY recipient),
newcomers AS (SELECT date_trunc('hour', first_time) AS bucket, count(*) AS n FROM firsts GROUP BY 1),
minted AS (SELECT date_trunc('hour', block_time) AS bucket, sum(coalesce(quantity, 0)) AS q FROM mints GROUP BY 1),
burned AS (
  SELECT date_trunc('hour', block_time) AS bucket, sum(coalesce(quantity, 0)) AS q
  FROM nft, cfg WHERE contract = c_primary AND recipient = c_burn GROUP BY 1
),
rewards AS (
  SELECT date_trunc('hour', block_time) AS bucket, sum(coalesce(quantity, 0)) AS q
  FROM nft, cfg WHERE contract = c_reward AND sender = c_mint GROUP BY 1
),
hourly AS (
  SELECT s.bucket, coalesce(c.n, 0) AS nw, coalesce(m.q, 0) AS mq, coalesce(b.q, 0) AS bq, coalesce(r.q, 0) AS rq
  FROM spine s
  LEFT JOIN newcomers c USING (bucket)
  LEFT JOIN minted m USING (bucket)
  LEFT JOIN burned b USING (bucket)
  LEFT JOIN rewards r USING (bucket)
),
running AS (
  SELECT bucket, nw, mq,
         sum(nw) OVER w AS tw,
         sum(mq) OVER w - sum(bq) OVER w AS ps,
         sum(rq) OVER w AS rs
  FROM hourly
  WINDOW w AS (ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
, ratios AS (
  SELECT bucket,
         CASE WHEN rs <> 0 THEN
           ((CASE WHEN (ps < 0) <> (rs < 0) THEN -1 ELSE 1 END
             * ((2000 * abs(ps)::HUGEINT + abs(rs)::HUGEINT) // (2 * abs(rs)::HUGEINT)))::DECIMAL(38, 0) * 0.001)
         END::DECIMAL(38, 3) AS ratio,
         CASE WHEN ps <> 0 THEN
           ((CASE WHEN (ps < 0) <> (rs < 0) THEN -1 ELSE 1 END
             * ((2000 * abs(rs)::HUGEINT + abs(ps)::HUGEINT) // (2 * abs(ps)::HUGEINT)))::DECIMAL(38, 0) * 0.001)
         END::DECIMAL(38, 3) AS inverse
  FROM running
)
SELECT bucket, ratio, inverse,
       CASE WHEN ratio IS NULL OR inverse IS NULL THEN '-:-'
            WHEN ratio >= 1 THEN ratio::VARCHAR || ':1'
            ELSE '1:' || inverse::VARCHAR END AS display
FROM ratios
