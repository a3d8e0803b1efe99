, delivered AS (
  SELECT 'nft' AS source, tx_hash, log_index, block_time::DATE AS block_date FROM nft_transfers
  UNION ALL
  SELECT 'token', tx_hash, log_index, block_time::DATE FROM token_transfers
),
copies AS (
  SELECT 'nft' AS source, tx_hash, log_index, count(*) AS versions
  FROM (SELECT DISTINCT * FROM nft_transfers) GROUP BY tx_hash, log_index
  UNION ALL
  SELECT 'token', tx_hash, log_index, count(*)
  FROM (SELECT DISTINCT * FROM token_transfers) GROUP BY tx_hash, log_index
),
per_event AS (
  SELECT source, block_date, tx_hash, log_index, count(*) AS n
  FROM delivered GROUP BY source, block_date, tx_hash, log_index
)
SELECT e.source,
       e.block_date,
       sum(e.n)::BIGINT AS rows,
       count(*)::BIGINT AS events,
       (sum(e.n) - count(*))::BIGINT AS repeated,
       count(*) FILTER (WHERE e.n > 1)::BIGINT AS events_repeated,
       count(*) FILTER (WHERE c.versions > 1)::BIGINT AS conflicting
FROM per_event e JOIN copies c USING (source, tx_hash, log_index)
GROUP BY e.source, e.block_date
