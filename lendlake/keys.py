"""Key columns for the entities this library reports on.

Every key includes the blockchain, because the same address can exist on several blockchains.
"""

MARKET_KEY = ["blockchain", "vtoken_address"]
MARKET_DAY_KEY = [*MARKET_KEY, "day"]
POSITION_KEY = [*MARKET_KEY, "user"]
WALLET_KEY = ["blockchain", "user"]
# Collateral backs debt only within one pool, so risk is assessed per wallet and pool.
ACCOUNT_KEY = ["blockchain", "pool", "user"]
TOKEN_KEY = ["blockchain", "contract_address"]

# Deduplication keys: input rows that match on these columns are duplicates.
EVENT_KEY = ["blockchain", "source_family", "evt_tx_hash", "evt_index"]
TRANSFER_KEY = ["blockchain", "tx_hash", "evt_index"]
