"""Reports on markets, holders, wallets, loans and risk."""
