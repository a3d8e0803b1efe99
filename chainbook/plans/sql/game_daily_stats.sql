, rounds AS (
  SELECT 'bet' AS kind, block_time::DATE AS day, sender AS wallet, coalesce(quantity, 0) AS q
  FROM nft, cfg WHERE contract = c_primary AND recipient = c_burn AND operator = c_game
  UNION ALL
  SELECT 'payout', block_time::DATE, recipient, coalesce(quantity, 0)
  FROM nft, cfg WHERE contract = c_reward AND sender = c_mint
),
daily AS (
  SELECT day,
         count(*) FILTER (WHERE kind = 'bet') AS bets,
         count(*) FILTER (WHERE kind = 'payout') AS payouts,
         count(DISTINCT wallet) FILTER (WHERE kind = 'bet') AS players,
         count(DISTINCT wallet) FILTER (WHERE kind = 'payout') AS winners,
         coalesce(sum(q) FILTER (WHERE kind = 'bet'), 0) AS burned,
         coalesce(sum(q) FILTER (WHERE kind = 'payout'), 0) AS paid_out
  FROM rounds GROUP BY day
)
SELECT day,
       bets::BIGINT AS bets,
       payouts::BIGINT AS payouts,
       players::BIGINT AS players,
       winners::BIGINT AS winners,
       burned::DECIMAL(38, 0) AS burned,
       paid_out::DECIMAL(38, 0) AS paid_out,
       CASE WHEN burned <> 0 THEN
         ((CASE WHEN (paid_out < 0) <> (burned < 0) THEN -1 ELSE 1 END)
          * ((20000 * abs(paid_out::HUGEINT) + abs(burned::HUGEINT)) // (2 * abs(burned::HUGEINT))))::DECIMAL(20, 0)
         * 0.0001
       END::DECIMAL(20, 4) AS payout_ratio
FROM daily
