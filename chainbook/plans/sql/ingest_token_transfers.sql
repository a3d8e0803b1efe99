SELECT block_time, block_number, tx_hash, log_index, contract, sender, recipient,
       raw_amount::HUGEINT::DECIMAL(38, 0) AS amount_raw,
       ingested_at, block_time::DATE AS block_date
FROM tok
WHERE regexp_full_match(raw_amount, '[0-9]{1,38}')
