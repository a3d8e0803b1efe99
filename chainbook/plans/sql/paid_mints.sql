, per_tx AS (
  SELECT tx_hash, count(*) AS legs, sum(amount) AS paid FROM tok GROUP BY tx_hash
),
mints AS (
  SELECT n.*, CASE WHEN n.contract = c_primary THEN 'primary' ELSE 'reward' END AS collection
  FROM nft n, cfg WHERE n.contract IN (c_primary, c_reward) AND n.sender = c_mint
)
SELECT '0x' || lower(hex(m.tx_hash)) AS tx,
       m.log_index::BIGINT AS log_index,
       m.collection,
       m.block_time,
       '0x' || lower(hex(m.recipient)) AS wallet,
       m.quantity::DECIMAL(38, 0) AS quantity,
       p.legs::BIGINT AS legs,
       p.paid::DECIMAL(38, 6) AS paid
FROM mints m JOIN per_tx p USING (tx_hash)
