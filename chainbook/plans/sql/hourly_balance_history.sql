, changes AS (
  SELECT wallet, date_trunc('hour', block_time) AS hour, sum(q) AS change FROM (
    SELECT recipient AS wallet, block_time, coalesce(quantity, 0) AS q FROM nft, cfg WHERE contract = c_primary
    UNION ALL
    SELECT sender, block_time, -coalesce(quantity, 0) FROM nft, cfg WHERE contract = c_primary
  ) GROUP BY wallet, date_trunc('hour', block_time)
)
SELECT '0x' || lower(hex(wallet)) AS wallet,
       hour,
       change::DECIMAL(38, 0) AS change,
       (sum(change) OVER (PARTITION BY wallet ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
         ::DECIMAL(38, 0) AS balance
FROM changes
