-- Mint and redeem logs with their repeats. Numbers are folded from their hex digits.
WITH words AS (
    SELECT *, if(octet_length(payload) >= 96, lower(hex(payload)), NULL) AS digits,
        CASE lower(hex(topic0))
            WHEN 'edca89b3ee18d44bc4cf38988fbb22e90c8cd11f6dc2d8564057b5f65d05dd48' THEN 'mint'
            WHEN '0f277572f44bdd712e14b7e291f4c82b09d39f4e64962ff4ba6f8a9f20859c35' THEN 'redeem'
        END AS event_name,
        [[('0x' || d)::INT FOR d IN string_split(w, '')]
            FOR w IN [digits[65:128], digits[129:192]]] AS numbers,
        [w < lpad(lower(hex(('1' || repeat('0', 38))::HUGEINT)), 64, '0')
            FOR w IN [digits[65:128], digits[129:192]]] AS fits
    FROM raw_logs
)
SELECT '0x' || lower(hex(tx_hash)) AS tx_hash, log_index,
    '0x' || lower(hex(contract_address)) AS contract_address, block_time, event_name,
    '0x' || digits[25:64] AS "user",
    list_reduce(if(fits[1], numbers[1], NULL)::HUGEINT[], lambda a, d: a * 16 + d)::DECIMAL(38, 0)
        AS amount,
    list_reduce(if(fits[2], numbers[2], NULL)::HUGEINT[], lambda a, d: a * 16 + d)::DECIMAL(38, 0)
        AS shares,
    list_reduce(numbers[1]::DOUBLE[], lambda a, d: a * 16 + d) AS amount_double,
    list_reduce(numbers[2]::DOUBLE[], lambda a, d: a * 16 + d) AS shares_double,
    CASE WHEN digits IS NULL THEN 'short' WHEN fits[1] AND fits[2] THEN 'ok' ELSE 'oversize' END
        AS status,
    block_number
FROM words
WHERE event_name IS NOT NULL
