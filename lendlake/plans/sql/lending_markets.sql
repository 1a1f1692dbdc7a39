SELECT *, vtoken_contract_address AS vtoken_address FROM markets WHERE vtoken <> 'SYNTH'
