, stakes AS (
  SELECT sender AS wallet, sum(coalesce(quantity, 0)) AS staked
  FROM nft, cfg WHERE contract = c_primary AND recipient = c_burn AND operator = c_game
  GROUP BY sender
),
wins AS (
  SELECT recipient AS wallet, sum(coalesce(quantity, 0)) AS received, count(*) AS rounds
  FROM nft, cfg WHERE contract = c_reward AND sender = c_mint
  GROUP BY recipient
)
SELECT '0x' || lower(hex(coalesce(s.wallet, w.wallet))) AS wallet,
       coalesce(s.staked, 0)::DECIMAL(38, 0) AS staked,
       coalesce(w.received, 0)::DECIMAL(38, 0) AS received,
       (coalesce(w.received, 0) - coalesce(s.staked, 0))::DECIMAL(38, 0) AS net_won,
       coalesce(w.rounds, 0)::BIGINT AS rounds
FROM stakes s FULL JOIN wins w ON s.wallet = w.wallet
