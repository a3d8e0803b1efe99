, changes AS (
  SELECT contract, wallet, block_time, tx_hash, log_index, sum(q) AS change,
         sum(q) FILTER (WHERE q > 0 OR credit = 1) AS got, sum(-q) FILTER (WHERE credit = 0) AS gave
  FROM (
    SELECT contract, recipient AS wallet, block_time, tx_hash, log_index, coalesce(quantity, 0) AS q, 1 AS credit
    FROM nft
    UNION ALL
    SELECT contract, sender, block_time, tx_hash, log_index, -coalesce(quantity, 0), 0 FROM nft
  ), cfg
  WHERE wallet <> c_mint
  GROUP BY contract, wallet, block_time, tx_hash, log_index
),
running AS (
  SELECT *, sum(change) OVER (PARTITION BY contract, wallet ORDER BY block_time, tx_hash, log_index
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_balance
  FROM changes
),
totals AS (
  SELECT contract, wallet,
         coalesce(sum(got), 0) AS received,
         coalesce(sum(gave), 0) AS sent,
         min(block_time) FILTER (WHERE running_balance < 0) AS first_overdraft
  FROM running GROUP BY contract, wallet
)
SELECT '0x' || lower(hex(contract)) AS contract,
       '0x' || lower(hex(wallet)) AS wallet,
       received::DECIMAL(38, 0) AS received,
       sent::DECIMAL(38, 0) AS sent,
       (received - sent)::DECIMAL(38, 0) AS balance,
       first_overdraft
FROM totals WHERE received < sent
