SELECT '0x' || lower(hex(contract)) AS contract,
       count(*)::BIGINT AS events,
       count(*) FILTER (WHERE sender = recipient)::BIGINT AS self,
       count(*) FILTER (WHERE quantity = 0)::BIGINT AS zero_qty,
       count(*) FILTER (WHERE quantity IS NULL)::BIGINT AS null_qty,
       count(*) FILTER (WHERE recipient = c_mint)::BIGINT AS to_mint,
       count(*) FILTER (WHERE sender = c_mint AND recipient = c_burn)::BIGINT AS mint_to_burn
FROM nft, cfg
GROUP BY contract
