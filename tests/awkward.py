"""Randomized synthetic tables with a high rate of edge cases.

A small set of wallets, markets and timestamps is reused to produce ties, duplicates, overlaps and
boundary values. Nullable columns are often null, and one skewed wallet has a third of the rows.
"""

import random
from datetime import timedelta

from lendlake.settings import DEFAULTS, ZERO_ADDRESS
from lendlake.sources.schemas import SCHEMAS
from tests.build import (
    ASSET,
    OTHER_ASSET,
    RawDataBuilder,
    address,
    at,
    block_number_at,
    day,
    make_tx_hash,
)

_DELEGATE = DEFAULTS.family_contracts["delegate"][0]
_MISPRICED = DEFAULTS.mispriced_extra_tokens[0]
# Fields: blockchain, contract, pool, share token, symbol, underlying token, deployment day.
_REGISTRY = [
    ("bnb", address(1), "Core", "vUSD", "ORLUSD", ASSET, -2),
    ("bnb", _DELEGATE, "Core", "vBTC", "xOrlBTC", OTHER_ASSET, 2),
    ("bnb", address(3), "CORE", "", "zTavETH", _MISPRICED, 1),
    ("bnb", address(4), "Core", "vNATV", "NATV", address(0xD5), 31),
    ("bnb", address(5), "Core", "SYNTH", "SYNTH", ASSET, 1),
    ("bnb", address(6), "Core", None, "COIN", ASSET, 1),
    ("base", address(1), None, ' v"A",\\N\n', "wMIRUSD", ASSET, 1),
    ("base", DEFAULTS.no_revenue_markets[0], " Éther ", "vÉ", "COIN", OTHER_ASSET, 1),
    ("zksync", address(9), None, "vZ", "COIN", ASSET, 1),
]
_MARKETS = [entry[:2] for entry in _REGISTRY + _REGISTRY[:2] * 3] + [
    ("zksync", address(1))
]
_WALLETS = [address(0x100 + n) for n in range(12)] + [address(0x100)] * 5
_DAYS = [-1, 1, 2, 3, 8, 31, 32, 33, 34, 61, 62, 64, 65, 89, 90, 91, 92, 93]
_TIMES_OF_DAY = [
    "00:00",
    "00:00:00.5",
    "00:10",
    "00:30",
    "01:00",
    "01:00:01",
    "23:50",
    "23:59:59.999999",
]
_AMOUNTS = [0, 1, 10**6, 10**6, 2_500_001, 123_456_789, 10**24 + 7]
_SHARES = ["0", "0.00000001", "0.01", "0.01", "50", "50", "1234.56789012"]
# Exceeds double precision. Only used for mints: a transfer from a wallet without this balance would
# create huge offsetting USD balances, whose floating-point sum depends on row order.
_HUGE_SHARES = "467451800.00000003"
_FAMILIES = [
    "native",
    "core",
    "core",
    "multichain",
    "multichain",
    "delegate",
    "delegator",
]


class EdgeCaseDataBuilder(RawDataBuilder):
    """Populates all twelve input tables with seeded random data."""

    def __init__(self, seed: int) -> None:
        super().__init__()
        self._random = random.Random(seed)
        self._fill_markets_and_prices()
        self._fill_settings()
        self._fill_activity()
        self._fill_statuses()
        for name, rows in self.tables.items():
            if name != "markets":
                rows += self._random.choices(rows, k=len(rows) // 8)
                self._random.shuffle(rows)

    def _pick(self, *options):
        return self._random.choice(options)

    def _maybe(self, *options):
        return None if self._random.random() < 0.15 else self._pick(*options)

    def _time(self):
        return at(self._pick(*_DAYS), self._pick(*_TIMES_OF_DAY))

    def _arrival(self, ts):
        lag_seconds = self._pick(-1.5, 0, 0.5, 60, 60, 3 * 3600, 51 * 3600, 40 * 86400)
        return {"ingested_at": ts + timedelta(seconds=lag_seconds)}

    def _market(self):
        return dict(zip(("blockchain", "contract_address"), self._pick(*_MARKETS)))

    def _origin(self):
        return self._market() | {"source_family": self._pick(*_FAMILIES)}

    def _fill_markets_and_prices(self):
        for chain, contract, pool, vtoken, symbol, token, deploy_day in _REGISTRY:
            fields = {
                "blockchain": chain,
                "pool": pool,
                "vtoken": vtoken,
                "symbol": symbol,
            }
            self.market(
                contract,
                underlying_token_address=token,
                deployment_date=day(deploy_day),
                **fields,
            )
        series = [
            ("bnb", ASSET, "ORLUSD"),
            ("bnb", OTHER_ASSET, "xOrlBTC"),
            ("base", ASSET, None),
            ("base", OTHER_ASSET, "xOrlBTC"),
            ("zksync", ASSET, "BTC"),
            ("bitcoin", ZERO_ADDRESS, "BTC"),
            ("arbitrum", DEFAULTS.price_proxies["wMIRUSD"].name, None),
            (None, None, "BTC"),
            (None, _MISPRICED, "ETH"),
        ]
        tokens = [
            dict(zip(("blockchain", "contract_address", "symbol"), s)) for s in series
        ]
        prices = (0.0, 0.01, 0.97, 1.0, 1.0, 1.03, 2.37, 1e6, 3e6)
        for _ in range(450):
            day_number = self._pick(*_DAYS)
            feed = self._pick("main", "main", "extra", "last_resort")
            overrides = self._pick(*tokens) | self._arrival(at(day_number, "00:00"))
            self.price(day_number, self._maybe(*prices), feed=feed, **overrides)
        for token in tokens[:5]:
            for day_number in _DAYS:
                for minute in self._random.sample(
                    [-10, -2, -1, 0, 1, 9, 10, 11, 30, 60], 5
                ):
                    price = self._maybe(*prices, -1.0, float("nan"), float("inf"))
                    ts = at(day_number, "00:00") + timedelta(minutes=minute)
                    self.minute_price(ts, price, **token)

    def _fill_settings(self):
        comptrollers = [address(0xC0), address(0xC1)]
        for _ in range(90):
            name = self._pick("reserve_factor", "reserve_factor", "seize_share")
            ts = self._time()
            mantissa = self._maybe(0, 10**17, 10**18 // 4)
            self.parameter(ts, name, mantissa, **self._origin())
        for _ in range(40):
            ts = at(self._pick(*_DAYS[:7]), self._pick(*_TIMES_OF_DAY))
            fields = {
                "new_comptroller": self._maybe(*comptrollers),
                "evt_index": self._pick(0, 1),
            }
            self.parameter(ts, "comptroller", **fields, **self._origin())
        for _ in range(90):
            self.parameter(
                self._time(),
                "incentive",
                self._maybe(0, 108 * 10**16, 110 * 10**16, 1_123_456_789 * 10**9),
                blockchain=self._pick("bnb", "bnb", "base"),
                contract_address=self._pick(*comptrollers),
                source_family=self._pick("core_pool", "side_pool", "multichain"),
                vtoken_address=self._pick(
                    None, None, address(1), _DELEGATE, address(3)
                ),
                pool_id=self._pick(None, 0, 0, 2),
            )
        for _ in range(200):
            day_number = self._pick(*_DAYS)
            succeeded = self._pick(True, True, False)
            overrides = self._origin() | self._arrival(at(day_number))
            output = self._maybe(0, 2 * 10**14, 21 * 10**13, 223_456_789_012_345)
            self.rate(day_number, output, call_success=succeeded, **overrides)

    def _fill_activity(self):
        for _ in range(1200):
            ts = self._time()
            origin = self._origin()
            user = self._pick(*_WALLETS)
            tx_fields = origin | {
                "user_address": user,
                "evt_tx_hash": make_tx_hash(10**9 + block_number_at(ts)),
            }
            for _ in range(self._pick(1, 1, 3)):
                self.event(
                    ts,
                    self._pick(
                        "mint", "mint_behalf", "redeem", "borrow", "repay", "approve"
                    ),
                    self._pick(*_AMOUNTS),
                    receiver=self._maybe(*_WALLETS),
                    shares=self._maybe(*_AMOUNTS),
                    account_borrows=self._maybe(0, *_AMOUNTS),
                    **tx_fields | self._arrival(ts),
                )
        for _ in range(900):
            ts, market = self._time(), self._market()
            mint_burn_addresses = (ZERO_ADDRESS, market["contract_address"]) * 5
            parties = [self._maybe(*_WALLETS, *mint_burn_addresses) for _ in range(2)]
            overrides = (
                market
                | self._arrival(ts)
                | {"tx_hash": make_tx_hash(10**9 + block_number_at(ts))}
            )
            max_shares = (
                _HUGE_SHARES if parties[0] in mint_burn_addresses else _SHARES[-1]
            )
            self.transfer(ts, *parties, self._maybe(*_SHARES, max_shares), **overrides)
        for _ in range(250):
            ts = self._time()
            amounts = [self._pick(*_AMOUNTS[:-1]) for _ in range(2)]
            self.accrual(ts, *amounts, **self._origin() | self._arrival(ts))
        for _ in range(200):
            payload_values = [
                self._pick(*_AMOUNTS, 10**38, 2**256 - 1) for _ in range(2)
            ]
            name = self._pick("mint", "redeem")
            user = self._pick(*_WALLETS)
            log = self.raw_log(
                self._time(), name, *payload_values, user, self._pick(*_MARKETS)[1]
            )
            payload = log["payload"]
            log["payload"] = self._maybe(
                payload, payload, payload[:95], payload + b"\xff" * 9
            )
            log["topic0"] = self._maybe(log["topic0"], log["topic0"], bytes(32))
        for log, event in zip(self.tables["raw_logs"][::2], self.tables["user_events"]):
            log |= {"tx_hash": bytes.fromhex(event["evt_tx_hash"][2:])}
            log |= {"log_index": event["evt_index"]}
        for _ in range(200):
            ts, (chain, contract) = self._time(), self._pick(*_MARKETS)
            self.liquidation(
                ts,
                evt_tx_hash=make_tx_hash(10**9 + block_number_at(ts)),
                blockchain=chain,
                vtoken_address=contract,
                borrower=self._pick(*_WALLETS),
                repay_amount_usd=self._maybe(0.0, 12.5),
                liquidation_protocol_fee_usd=self._maybe(0.0, 0.75),
            )

    def _fill_statuses(self):
        days = [day(day_number) for day_number in _DAYS if day_number > 0]
        fee_cols = [
            name
            for name, dtype in SCHEMAS["borrower_fees"].items()
            if dtype == "double"
        ]
        for user in _WALLETS[:8]:
            for contract in (address(1), _DELEGATE):
                for day_number in self._random.sample(_DAYS, 5):
                    fees = {name: self._maybe(0.0, 0.5, 7.25) for name in fee_cols}
                    position_key = {"borrower": user, "contract_address": contract}
                    self.fee(
                        day_number,
                        next_update_day=self._maybe(*days),
                        **position_key,
                        **fees,
                    )
        kinds = (
            ["emode"] * 230
            + ["stake", "prime_grant", "prime_revoke"] * 70
            + ["multisig"] * 6
        )
        for kind in kinds:
            self.status(
                kind,
                user_address=self._pick(*_WALLETS),
                blockchain=self._maybe("bnb", "base"),
                evt_block_time=self._maybe(
                    at(self._pick(*_DAYS[1:]), self._pick(*_TIMES_OF_DAY[:2]))
                ),
                evt_index=self._maybe(0, 1),
                start_day=self._maybe(*days),
                next_update_day=self._maybe(*days),
                block_number=self._maybe(block_number_at(self._time())),
                next_update_block=self._maybe(block_number_at(self._time())),
                staked_amount=self._maybe(0.0, 5.0),
                emode_flag=self._maybe(0, 1, 1),
                pool_id=self._maybe(0, 1, 2),
                pool_name=self._maybe("", " Stable ", "Éther"),
            )
