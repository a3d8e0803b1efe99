-- Balance steps between events, each weighted with how long it lasted in the period.
, flows AS (
  SELECT contract, recipient AS wallet, block_time, coalesce(quantity, 0) AS change FROM nft
  UNION ALL
  SELECT contract, sender, block_time, -coalesce(quantity, 0) FROM nft
),
steps AS (
  SELECT contract, wallet, block_time AS since, sum(sum(change)) OVER w AS balance,
         coalesce(lead(block_time) OVER w, TIMESTAMP '2024-12-01') AS until
  FROM flows GROUP BY contract, wallet, block_time
  WINDOW w AS (PARTITION BY contract, wallet ORDER BY block_time)
),
held AS (
  SELECT contract, wallet,
         sum(balance * greatest(0, epoch_us(least(until, TIMESTAMP '2024-12-01')) - epoch_us(greatest(since, c_start)))::DECIMAL(20, 0)) AS micros
  FROM steps, cfg WHERE balance > 0 AND wallet NOT IN (c_mint, c_burn)
  GROUP BY contract, wallet
)
SELECT '0x' || lower(hex(contract)) AS contract, '0x' || lower(hex(wallet)) AS wallet,
       (micros::DECIMAL(32, 0) * 0.000001)::DECIMAL(38, 6) AS item_seconds,
       micros::DOUBLE / sum(micros) OVER (PARTITION BY contract) AS share
FROM held WHERE micros > 0
