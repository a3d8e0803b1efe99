, markets AS (
  SELECT DISTINCT unhex(hex) AS address FROM reg WHERE role = 'marketplace'
)
SELECT '0x' || lower(hex(n.tx_hash)) AS tx,
       n.log_index::BIGINT AS log_index,
       n.block_time AS block_time,
       '0x' || lower(hex(n.contract)) AS contract,
       '0x' || lower(hex(n.operator)) AS marketplace,
       '0x' || lower(hex(n.sender)) AS seller,
       '0x' || lower(hex(n.recipient)) AS buyer,
       n.quantity::DECIMAL(38, 0) AS quantity
FROM nft n
WHERE n.operator IN (SELECT address FROM markets)
  AND NOT EXISTS (SELECT 1 FROM token_transfers t WHERE t.tx_hash = n.tx_hash)
