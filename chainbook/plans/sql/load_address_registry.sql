, entries AS (
  SELECT lower(trim(role)) AS role,
         lower(regexp_replace(trim(address), '^0[xX]', '')) AS digits,
         trim(label) AS label, decimals, listed_at
  FROM known_addresses
),
valid AS (
  SELECT * FROM entries
  WHERE regexp_full_match(digits, '[0-9a-f]{40}') AND role IS NOT NULL AND role <> ''
)
SELECT role,
       '0x' || digits AS address,
       arg_min(label, (listed_at IS NULL, epoch_us(listed_at) * -1, label IS NULL, label)) AS label,
       max(decimals)::INTEGER AS decimals
FROM valid
GROUP BY role, digits
