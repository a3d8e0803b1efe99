, spine AS (
  SELECT DISTINCT date_trunc('hour', block_time) AS bucket
  FROM nft_transfers, cfg WHERE date_trunc('hour', block_time) >= c_start
),
burned AS (
  SELECT date_trunc('hour', block_time) AS bucket, sum(coalesce(quantity, 0)) AS q
  FROM nft, cfg WHERE contract = c_primary AND recipient = c_burn GROUP BY 1
)
SELECT s.bucket,
       coalesce(b.q, 0)::DECIMAL(38, 0) AS burned,
       (sum(coalesce(b.q, 0)) OVER (ORDER BY s.bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(38, 0)
         AS burned_total
FROM spine s LEFT JOIN burned b USING (bucket)
