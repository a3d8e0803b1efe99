-- Transactions per day, and those whose events disagree on block or position.
, events AS (
  SELECT tx_hash, log_index, block_time, block_number, 1 AS item, 0 AS leg FROM nft
  UNION ALL
  SELECT tx_hash, log_index, block_time, block_number, 0, 1 FROM tok
),
shared AS (
  SELECT DISTINCT n.tx_hash FROM nft n JOIN tok t ON n.tx_hash = t.tx_hash AND n.log_index = t.log_index
),
tx AS (
  SELECT tx_hash, min(block_time)::DATE AS day, max(item) = 1 AND max(leg) = 1 AS in_both,
         count(DISTINCT block_time) > 1 AS split_time, count(DISTINCT block_number) > 1 AS split_block
  FROM events GROUP BY tx_hash
)
SELECT day, count(*) AS transactions, count(*) FILTER (WHERE in_both) AS in_both,
       count(*) FILTER (WHERE split_time) AS split_time, count(*) FILTER (WHERE split_block) AS split_block,
       count(*) FILTER (WHERE tx_hash IN (SELECT tx_hash FROM shared)) AS shared_index
FROM tx GROUP BY day
