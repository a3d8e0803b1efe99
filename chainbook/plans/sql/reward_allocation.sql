-- 10,000 items by largest remainder over items held times time held.
, flows AS (
  SELECT recipient AS wallet, block_time, coalesce(quantity, 0) AS change FROM nft, cfg WHERE contract = c_primary
  UNION ALL
  SELECT sender, block_time, -coalesce(quantity, 0) FROM nft, cfg WHERE contract = c_primary
),
steps AS (
  SELECT wallet, block_time AS since, sum(sum(change)) OVER w AS balance,
         coalesce(lead(block_time) OVER w, TIMESTAMP '2024-12-01') AS until
  FROM flows GROUP BY wallet, block_time
  WINDOW w AS (PARTITION BY wallet ORDER BY block_time)
),
held AS (
  SELECT wallet,
         sum(balance * greatest(0, epoch_us(least(until, TIMESTAMP '2024-12-01')) - epoch_us(greatest(since, c_start)))::DECIMAL(20, 0))::HUGEINT AS micros
  FROM steps, cfg WHERE balance > 0 AND wallet NOT IN (SELECT unhex(hex) FROM reg)
  GROUP BY wallet
),
quotas AS (
  SELECT wallet, micros, 10000 * micros // total AS whole,
         row_number() OVER (ORDER BY 10000 * micros % total DESC, wallet) AS place
  FROM held, (SELECT sum(micros)::HUGEINT AS total FROM held WHERE micros > 0) WHERE micros > 0
),
given AS (
  SELECT *, whole + CASE WHEN place <= 10000 - (SELECT sum(whole) FROM quotas) THEN 1 ELSE 0 END AS items FROM quotas
)
SELECT '0x' || lower(hex(wallet)) AS wallet, (micros::DECIMAL(32, 0) * 0.000001)::DECIMAL(38, 6) AS item_seconds,
       items::BIGINT AS items
FROM given WHERE items > 0
