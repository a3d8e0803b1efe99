, sides AS (
  SELECT sender AS wallet, recipient AS other, contract, block_time, 1 AS is_sent, 0 AS is_received FROM nft
  UNION ALL
  SELECT recipient, sender, contract, block_time, 0, 1 FROM nft
),
activity AS (
  SELECT wallet,
         min(block_time) AS first_time,
         max(block_time) AS last_time,
         sum(is_sent) AS sent,
         sum(is_received) AS received,
         count(DISTINCT contract) AS collections,
         count(DISTINCT other) FILTER (WHERE other <> wallet) AS counterparties
  FROM sides GROUP BY wallet
),
operated AS (
  SELECT operator AS wallet, count(*) AS operated
  FROM nft WHERE operator <> sender AND operator <> recipient GROUP BY operator
)
SELECT '0x' || lower(hex(a.wallet)) AS wallet,
       a.first_time,
       a.last_time,
       a.sent::BIGINT AS sent,
       a.received::BIGINT AS received,
       a.collections::BIGINT AS collections,
       a.counterparties::BIGINT AS counterparties,
       coalesce(o.operated, 0)::BIGINT AS operated
FROM activity a LEFT JOIN operated o USING (wallet)
