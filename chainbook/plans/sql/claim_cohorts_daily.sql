, cohorts AS (
  SELECT recipient AS wallet, min(block_time)::DATE AS cohort_day
  FROM nft, cfg WHERE contract = c_primary AND sender = c_mint GROUP BY recipient
),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM cohorts GROUP BY cohort_day),
activity AS (
  SELECT sender AS wallet, block_time::DATE AS day FROM nft, cfg WHERE contract = c_primary
  UNION
  SELECT recipient, block_time::DATE FROM nft, cfg WHERE contract = c_primary
),
weeks AS (
  SELECT DISTINCT c.cohort_day, floor((a.day - c.cohort_day) / 7)::INTEGER AS week_offset, c.wallet
  FROM activity a JOIN cohorts c USING (wallet)
  WHERE a.day >= c.cohort_day
)
SELECT w.cohort_day,
       w.week_offset,
       s.cohort_size::BIGINT AS cohort_size,
       count(*)::BIGINT AS active,
       ((20000 * count(*) + s.cohort_size) // (2 * s.cohort_size) * 0.01)::DECIMAL(5, 2) AS retained_pct
FROM weeks w JOIN sizes s USING (cohort_day)
GROUP BY w.cohort_day, w.week_offset, s.cohort_size
