, gifts AS (
  SELECT sender, block_time, amount, block_time::DATE AS day
  FROM tok, cfg WHERE contract = c_stable AND recipient = c_treasury
),
firsts AS (SELECT day, count(*) AS n FROM (
  SELECT sender, min(block_time)::DATE AS day FROM gifts GROUP BY sender
) GROUP BY day),
daily AS (
  SELECT day, count(*) AS donations, count(DISTINCT sender) AS donors, sum(amount) AS amount
  FROM gifts GROUP BY day
)
SELECT day,
       donations::BIGINT AS donations,
       donors::BIGINT AS donors,
       coalesce(f.n, 0)::BIGINT AS new_donors,
       amount::DECIMAL(38, 6) AS amount,
       (sum(amount) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(38, 6)
         AS running_amount
FROM daily LEFT JOIN firsts f USING (day)
