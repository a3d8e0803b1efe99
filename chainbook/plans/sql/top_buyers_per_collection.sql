, buys AS (
  SELECT n.contract, n.recipient AS buyer,
         sum(coalesce(n.quantity, 0)) AS items, sum(t.amount) AS paid, count(DISTINCT n.tx_hash) AS trades
  FROM nft n JOIN tok t ON n.tx_hash = t.tx_hash
  GROUP BY n.contract, n.recipient
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY contract ORDER BY items DESC, buyer) AS rnk FROM buys
)
SELECT '0x' || lower(hex(contract)) AS contract,
       '0x' || lower(hex(buyer)) AS buyer,
       rnk::BIGINT AS rank,
       items::DECIMAL(38, 0) AS items,
       paid::DECIMAL(38, 6) AS paid,
       trades::BIGINT AS trades
FROM ranked WHERE rnk <= 10
