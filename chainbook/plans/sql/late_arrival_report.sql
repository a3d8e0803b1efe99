, events AS (
  SELECT 'nft' AS source, block_time, ingested_at FROM nft
  UNION ALL
  SELECT 'token', block_time, ingested_at FROM tok
),
lags AS (
  SELECT source, date_trunc('hour', block_time) AS hour,
         epoch_us(ingested_at) - epoch_us(block_time) AS lag_us,
         floor((epoch_us(ingested_at) - epoch_us(block_time)) / 1000000)::BIGINT AS lag_s
  FROM events
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY source, hour ORDER BY lag_s) AS pos,
         count(*) OVER (PARTITION BY source, hour) AS n
  FROM lags
)
SELECT source, hour,
       count(*)::BIGINT AS events,
       count(*) FILTER (WHERE lag_us > 3600000000::BIGINT)::BIGINT AS late_1h,
       count(*) FILTER (WHERE lag_us > 86400000000::BIGINT)::BIGINT AS late_1d,
       max(lag_s)::BIGINT AS max_lag_seconds,
       max(lag_s) FILTER (WHERE pos = ceil(n / 2))::BIGINT AS p50_lag_seconds
FROM ordered
GROUP BY source, hour
