-- Shared CTEs for the DuckDB cross-checks: the configured addresses from the
-- registry, the NFT log with one row per event, and the payment legs with
-- their amounts (base units x 10^-18, rounded half-up to 6 places, NULL
-- unless the raw amount has 1 to 38 digits).
WITH reg AS (
  SELECT lower(trim(role)) AS role,
         lower(regexp_replace(trim(address), '^0[xX]', '')) AS hex
  FROM known_addresses
),
cfg AS (
  SELECT
    unhex(max(hex) FILTER (WHERE role = 'primary')) AS c_primary,
    unhex(max(hex) FILTER (WHERE role = 'reward')) AS c_reward,
    unhex(max(hex) FILTER (WHERE role = 'stablecoin')) AS c_stable,
    unhex(max(hex) FILTER (WHERE role = 'treasury')) AS c_treasury,
    unhex(max(hex) FILTER (WHERE role = 'game_operator')) AS c_game,
    unhex(max(hex) FILTER (WHERE role = 'mint')) AS c_mint,
    unhex(max(hex) FILTER (WHERE role = 'burn')) AS c_burn,
    TIMESTAMP '2024-09-26 15:00:00' AS c_start
  FROM reg
),
nft AS (
  SELECT * FROM nft_transfers
  QUALIFY row_number() OVER (PARTITION BY tx_hash, log_index ORDER BY ingested_at) = 1
),
tok AS (
  SELECT *,
    CASE WHEN regexp_full_match(raw_amount, '[0-9]{1,38}')
      THEN ((raw_amount::HUGEINT + 500000000000) // 1000000000000)::DECIMAL(38, 0) * 0.000001
    END AS amount
  FROM token_transfers
  QUALIFY row_number() OVER (PARTITION BY tx_hash, log_index ORDER BY ingested_at) = 1
)
