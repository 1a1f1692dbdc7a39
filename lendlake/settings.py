"""Deployment-specific protocol configuration and the reporting date."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from datetime import date, datetime, time, timedelta

ZERO_ADDRESS = "0x" + "0" * 40


@dataclass(frozen=True)
class PriceSeries:
    """A price feed series, identified by address and blockchain or by symbol alone."""

    name: str
    blockchain: str | None = None


@dataclass(frozen=True)
class SpikeRule:
    """A spike threshold and fallback series for a token whose price feed is known to spike."""

    blockchain: str
    symbol: str
    above: float
    benchmark: PriceSeries


# Contract allowlist per decoding family. A family's rows for any other contract are mismatches.
_FAMILY_CONTRACTS = {
    "delegate": (
        "0xd3c7a1e4baf80a425332f8a107f6bcff5f9c4166",
        "0xe4e40f883a00b7a958408bfcdf342b0522a86071",
        "0x83d2000939864f9f939890da58f12921e1eca14c",
    ),
    "delegator": (
        "0x650c8c59cbaef54d775bad2aa89f9752de788075",
        "0x7c2473762fc302fc509e530dffb22435baa7e4b3",
        "0xf207f4848206a8eea6b7b4d661b9110072034727",
    ),
}

# Event signatures (topic0) of the raw logs that can be decoded.
_LOG_SIGNATURES = {
    "mint": "0xedca89b3ee18d44bc4cf38988fbb22e90c8cd11f6dc2d8564057b5f65d05dd48",
    "redeem": "0x0f277572f44bdd712e14b7e291f4c82b09d39f4e64962ff4ba6f8a9f20859c35",
}

# Underlying asset symbol -> main feed series to fall back to when the asset has no price.
_PRICE_PROXIES = {
    "wMIRUSD": PriceSeries("0x7302731159ed0517bbc401e03e5fd379a88a4fc8", "arbitrum"),
    "xOrlBTC": PriceSeries("BTC"),
    "orlBTC": PriceSeries("BTC"),
    "zTavETH": PriceSeries("ETH"),
    "wKelETH": PriceSeries("ETH"),
}

# Canonical -> source column names, keyed by globs matching paths such as `user_events/core/borrow`.
_SOURCE_COLUMNS = {
    "*": {"blockchain": "chain"},
    "user_events/*/mint*": {"amount": "mintAmount", "shares": "mintTokens"},
    "user_events/*/mint": {"user_address": "minter"},
    "user_events/*/mint_behalf": {"user_address": "payer"},
    "user_events/*/redeem": {
        "user_address": "redeemer",
        "amount": "redeemAmount",
        "shares": "redeemTokens",
    },
    "user_events/*/borrow": {
        "user_address": "borrower",
        "amount": "borrowAmount",
        "account_borrows": "accountBorrows",
    },
    "user_events/*/repay": {
        "user_address": "borrower",
        "amount": "repayAmount",
        "account_borrows": "accountBorrows",
    },
    "accruals/*": {
        "total_borrows": "totalBorrows",
        "interest_accumulated": "interestAccumulated",
    },
    "token_transfers/*": {"from_address": "from", "to_address": "to"},
    "wallet_status/*": {"user_address": "user"},
    "wallet_status/stake/*": {"start_day": "day"},
    "wallet_status/emode/*": {"start_day": "block_date"},
    "wallet_status/multisig/*": {"user_address": "address", "blockchain": "blockchain"},
}


@dataclass(frozen=True)
class Settings:
    """Deployment configuration. No job reads the clock, so the same settings give the same results."""

    # Reporting period (inclusive). The CLI sets it from its arguments.
    first_day: date = date(2023, 10, 1)
    as_of: date = date(2023, 12, 31)

    # A nightly run starts at `nightly_hour` UTC and rewrites that day and the prior `lookback_days`.
    nightly_hour: int = 3
    lookback_days: int = 2

    # Sources without a blockchain column default to `home_chain`. Its `core_pool` is the only pool
    # with per-market liquidation incentives, and the only one that needs the raw-log backfill.
    home_chain: str = "bnb"
    core_pool: str = "Core"

    # Registry entries that are not lending markets, and default pools for markets without one.
    excluded_vtokens: Sequence[str] = ("SYNTH",)
    default_pools: Mapping[str, str] = field(default_factory=lambda: {"base": "core"})

    # Decoding families. Redeems, borrows and repays are deduplicated within `collapsed_families`.
    multichain_family: str = "multichain"
    family_contracts: Mapping[str, Sequence[str]] = field(
        default_factory=_FAMILY_CONTRACTS.copy
    )
    collapsed_families: Sequence[str] = ("native", "core")

    # Overrides keyed by source path glob (later patterns take precedence): column name mappings,
    # and the blockchain for sources that lack that column and are not on `home_chain`.
    source_columns: Mapping[str, Mapping[str, str]] = field(
        default_factory=_SOURCE_COLUMNS.copy
    )
    source_blockchains: Mapping[str, str] = field(default_factory=dict)

    # Mints and redeems before `backfill_cutoff` are backfilled from raw logs.
    backfill_cutoff: date = date(2023, 11, 3)
    backfill_excluded_vtokens: Sequence[str] = ("vNATV",)
    log_signatures: Mapping[str, str] = field(default_factory=_LOG_SIGNATURES.copy)

    # Price feed corrections.
    price_proxies: Mapping[str, PriceSeries] = field(
        default_factory=_PRICE_PROXIES.copy
    )
    last_resort_prices: Mapping[str, PriceSeries] = field(
        default_factory=lambda: {"xOrlBTC": PriceSeries("BTC")}
    )
    mispriced_extra_tokens: Sequence[str] = (
        "0x831580d1df40334e8bbfca7970be1cc1e7efd3e6",
    )
    spike_rules: Sequence[SpikeRule] = (
        SpikeRule("bnb", "xOrlBTC", 1e6, PriceSeries(ZERO_ADDRESS, "bitcoin")),
    )

    # Manipulated markets whose interest accrued on bad debt and is excluded from revenue.
    no_revenue_markets: Sequence[str] = ("0xe92992bbdf266f1315482cc3bfe10e17e0e37a37",)

    # Assets whose symbol contains this substring are classified as stablecoins.
    stable_mark: str = "USD"

    # Actions that mark a position as active for the day. Borrowing alone does not.
    active_actions: Sequence[str] = ("supply", "redeem", "repay")

    # A live alert is raised at the first loan-to-value threshold and cleared below the second.
    alert_loan_to_value: float = 0.8
    all_clear_loan_to_value: float = 0.75

    # Number of weekly snapshots of all wallets used to train the risk and churn classifiers.
    training_weeks: int = 3

    @property
    def refresh_start(self) -> date:
        """The first day that an incremental run rewrites."""
        return self.as_of - timedelta(days=self.lookback_days)

    @property
    def nightly_run_time(self) -> datetime:
        """The start time of the nightly run on the as-of date."""
        return datetime.combine(self.as_of, time(self.nightly_hour))

    def on(self, as_of: date) -> Settings:
        """Return a copy of these settings with the given as-of date."""
        return replace(self, as_of=as_of)

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse settings from TOML keyed by field name. Omitted fields keep their defaults."""
        values = tomllib.loads(text)
        if unknown_keys := values.keys() - {setting.name for setting in fields(cls)}:
            raise ValueError(f"unknown settings {sorted(unknown_keys)}")
        for name in ("price_proxies", "last_resort_prices"):
            if name in values:
                values[name] = {
                    symbol: PriceSeries(**series)
                    for symbol, series in values[name].items()
                }
        if "spike_rules" in values:
            values["spike_rules"] = [
                SpikeRule(**{**rule, "benchmark": PriceSeries(**rule["benchmark"])})
                for rule in values["spike_rules"]
            ]
        return cls(**values)


DEFAULTS = Settings()
