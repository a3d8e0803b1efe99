-- Balances of every collection at the unit price of its latest trade.
, flows AS (
  SELECT contract, recipient AS wallet, coalesce(quantity, 0) AS change FROM nft
  UNION ALL
  SELECT contract, sender, -coalesce(quantity, 0) FROM nft
),
held AS (
  SELECT contract, wallet, sum(change) AS balance FROM flows, cfg WHERE wallet NOT IN (c_mint, c_burn)
  GROUP BY contract, wallet HAVING sum(change) > 0
),
prices AS (
  SELECT n.contract, CASE WHEN n.quantity <> 0 THEN t.amount::DOUBLE / n.quantity::DOUBLE END AS price
  FROM nft n JOIN tok t ON n.tx_hash = t.tx_hash
  QUALIFY row_number() OVER (
    PARTITION BY n.contract ORDER BY n.block_time DESC, n.tx_hash DESC, n.log_index DESC, t.log_index) = 1
)
SELECT '0x' || lower(hex(wallet)) AS wallet, count(*) AS collections, count(*) - count(price) AS unpriced,
       sum(balance)::DECIMAL(38, 0) AS items, sum(balance::DOUBLE * price) AS value
FROM held LEFT JOIN prices USING (contract)
GROUP BY wallet
