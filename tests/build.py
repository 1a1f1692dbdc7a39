"""Builders for small test input tables. All addresses, hashes and amounts are synthetic."""

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lendlake.plans.datasets import Datasets
from lendlake.settings import DEFAULTS
from lendlake.sources.inputs import Inputs
from lendlake.sources.schemas import SCHEMAS, schema_to_ddl

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(38,0)": pa.decimal128(38, 0),
    "decimal(38,8)": pa.decimal128(38, 8),
    "decimal(30,8)": pa.decimal128(30, 8),
}


def address(number: int) -> str:
    return f"0x{number:040x}"


def make_tx_hash(number: int) -> str:
    return f"0x{number:064x}"


def day(number: int) -> date:
    """Return the date for a day number, where day 1 starts the default reporting period."""
    return DEFAULTS.first_day + timedelta(days=number - 1)


def at(number: int, time_of_day: str = "12:00") -> datetime:
    return datetime.combine(day(number), time.fromisoformat(time_of_day))


MARKET_A, MARKET_B = address(0xA), address(0xB)
ASSET = address(0xA5)
OTHER_ASSET = address(0xB5)
COMPTROLLER = address(0xC0)
ANN = address(0x101)
BEN = address(0x102)
CAT = address(0x103)


def make_arrow_table(schema: dict[str, str], rows: list[dict]) -> pa.Table:
    assert all(row.keys() <= schema.keys() for row in rows)
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()
    )
    return pa.Table.from_pylist(rows, arrow_schema)


def make_df(spark, schema_ddl: str, rows):
    """Create a DataFrame from tuples and a schema of the form 'name type, name type'."""
    schema = dict(column.split() for column in schema_ddl.split(", "))
    table = make_arrow_table(schema, [dict(zip(schema, row)) for row in rows])
    return spark.createDataFrame(table, schema_to_ddl(schema))


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


class RawDataBuilder:
    """Builds raw input tables, initially empty. Rows default to `ANN` in `MARKET_A` on bnb."""

    def __init__(self) -> None:
        self.tables = {name: [] for name in SCHEMAS}
        self._numbers = count(1)

    def add(self, table: str, defaults: dict, overrides: dict) -> dict:
        self.tables[table].append(defaults | overrides)
        return self.tables[table][-1]

    def market(self, contract=MARKET_A, **overrides):
        defaults = {
            "vtoken_contract_address": contract,
            "blockchain": "bnb",
            "pool": "Core",
            "vtoken": "vCOIN",
            "vtoken_decimals": 8,
            "symbol": "COIN",
            "underlying_token_address": ASSET,
            "decimals": 6,
            "deployment_date": day(1),
        }
        return self.add("markets", defaults, overrides)

    def price(self, number, price, **overrides):
        midnight = at(number, "00:00")
        defaults = self._quote(midnight, price) | {
            "feed": "main",
            "ingested_at": midnight,
        }
        return self.add("prices_day", defaults, overrides)

    def minute_price(self, ts, price, **overrides):
        return self.add("prices_minute", self._quote(ts, price), overrides)

    def rate(self, number, output, **overrides):
        defaults = {
            "contract_address": MARKET_A,
            "blockchain": "bnb",
            "source_family": "core",
            "call_block_date": day(number),
            "call_success": True,
            "output_0": output,
            "ingested_at": at(number, "00:00"),
        }
        return self.add("rate_calls", defaults, overrides)

    def parameter(self, ts, name, mantissa=None, **overrides):
        defaults = self._log(ts) | {"event_name": name, "new_mantissa": mantissa}
        return self.add("parameter_events", defaults, overrides)

    def event(self, ts, name, amount, **overrides):
        fields = {
            "event_name": name,
            "user_address": ANN,
            "amount": amount,
            "ingested_at": ts,
        }
        return self.add("user_events", self._log(ts) | fields, overrides)

    def accrual(self, ts, debt, interest, **overrides):
        fields = {
            "total_borrows": debt,
            "interest_accumulated": interest,
            "ingested_at": ts,
        }
        return self.add("accruals", self._log(ts) | fields, overrides)

    def transfer(self, ts, sender, recipient, amount, **overrides):
        log = self._log(ts)
        defaults = {
            "tx_hash": log["evt_tx_hash"],
            "blockchain": "bnb",
            "contract_address": MARKET_A,
            "block_time": ts,
            "block_number": log["evt_block_number"],
            "evt_index": log["evt_index"],
            "from_address": sender,
            "to_address": recipient,
            "amount": None if amount is None else Decimal(amount),
            "ingested_at": ts,
        }
        return self.add("token_transfers", defaults, overrides)

    def raw_log(
        self, ts, name, amount, shares, user=ANN, contract=MARKET_A, **overrides
    ):
        log = self._log(ts)
        defaults = {
            "block_time": ts,
            "block_date": ts.date(),
            "block_number": log["evt_block_number"],
            "tx_hash": bytes.fromhex(log["evt_tx_hash"][2:]),
            "log_index": log["evt_index"],
            "contract_address": bytes.fromhex(contract[2:]),
            "topic0": bytes.fromhex(DEFAULTS.log_signatures[name][2:]),
            "payload": b"".join(
                n.to_bytes(32, "big") for n in (int(user, 16), amount, shares)
            ),
        }
        return self.add("raw_logs", defaults, overrides)

    def liquidation(self, ts, **overrides):
        defaults = {
            "evt_tx_hash": make_tx_hash(next(self._numbers)),
            "blockchain": "bnb",
            "vtoken_address": MARKET_A,
            "borrower": ANN,
            "evt_block_time": ts,
            "evt_block_date": ts.date(),
        }
        return self.add("liquidations", defaults, overrides)

    def fee(self, number, **overrides):
        defaults = {
            "borrower": ANN,
            "contract_address": MARKET_A,
            "fee_day": day(number),
        }
        return self.add("borrower_fees", defaults, overrides)

    def status(self, kind, **overrides):
        return self.add("wallet_status", {"user_address": ANN, "kind": kind}, overrides)

    def inputs(self, spark) -> Inputs:
        """Return a snapshot of the current tables as `Inputs`."""
        tables = {
            name: make_arrow_table(SCHEMAS[name], rows)
            for name, rows in self.tables.items()
        }
        return Inputs(
            lambda name: spark.createDataFrame(
                tables[name], schema_to_ddl(SCHEMAS[name])
            )
        )

    def datasets(self, spark, as_of: date = DEFAULTS.as_of) -> Datasets:
        return Datasets(self.inputs(spark), DEFAULTS.on(as_of))

    def write(self, output_dir: Path) -> str:
        """Write the tables as Parquet files and return the output directory."""
        output_dir.mkdir(parents=True, exist_ok=True)
        for name, rows in self.tables.items():
            pq.write_table(
                make_arrow_table(SCHEMAS[name], rows), output_dir / f"{name}.parquet"
            )
        return str(output_dir)

    def _log(self, ts: datetime) -> dict:
        sequence_number = next(self._numbers)
        return {
            "evt_tx_hash": make_tx_hash(sequence_number),
            "blockchain": "bnb",
            "source_family": "core",
            "contract_address": MARKET_A,
            "evt_block_time": ts,
            "evt_block_date": ts.date(),
            "evt_block_number": block_number_at(ts),
            "evt_index": sequence_number,
        }

    @staticmethod
    def _quote(ts: datetime, price) -> dict:
        token = {"blockchain": "bnb", "contract_address": ASSET, "symbol": "COIN"}
        return token | {"price_time": ts, "price": price}


def block_number_at(ts: datetime) -> int:
    """Return the block number at a timestamp, assuming a three-second block time."""
    return (ts - at(-100)) // timedelta(seconds=3)
