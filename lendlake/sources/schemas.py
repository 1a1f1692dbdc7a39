"""Required schemas for the raw input tables.

Timestamps are timezone-naive UTC. Addresses and hashes are lowercase `0x`-prefixed strings, except
in `raw_logs`. `decimal(38,0)` amounts are in the token's base units.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lendlake.functions.amounts import RAW_AMOUNT_TYPE

Schema = Mapping[str, str]

_DECODED_EVENT_SCHEMA = {
    "evt_tx_hash": "string",
    "blockchain": "string",
    "source_family": "string",
    "contract_address": "string",
    "evt_block_time": "timestamp_ntz",
    "evt_block_date": "date",
    "evt_block_number": "bigint",
    "evt_index": "int",
}

SCHEMAS: Mapping[str, Schema] = {
    "markets": {
        "vtoken_contract_address": "string",
        "blockchain": "string",
        "pool": "string",
        "vtoken": "string",
        "vtoken_decimals": "int",
        "symbol": "string",
        "underlying_token_address": "string",
        "decimals": "int",
        "deployment_date": "date",
    },
    "parameter_events": {
        **_DECODED_EVENT_SCHEMA,
        "event_name": "string",
        "new_mantissa": RAW_AMOUNT_TYPE,
        "new_comptroller": "string",
        "vtoken_address": "string",
        "pool_id": "int",
    },
    "prices_day": {
        "price_time": "timestamp_ntz",
        "feed": "string",
        "blockchain": "string",
        "contract_address": "string",
        "symbol": "string",
        "price": "double",
        "ingested_at": "timestamp_ntz",
    },
    "user_events": {
        **_DECODED_EVENT_SCHEMA,
        "event_name": "string",
        "user_address": "string",
        "receiver": "string",
        "amount": RAW_AMOUNT_TYPE,
        "shares": RAW_AMOUNT_TYPE,
        "account_borrows": RAW_AMOUNT_TYPE,
        "ingested_at": "timestamp_ntz",
    },
    "accruals": {
        **_DECODED_EVENT_SCHEMA,
        "total_borrows": RAW_AMOUNT_TYPE,
        "interest_accumulated": RAW_AMOUNT_TYPE,
        "ingested_at": "timestamp_ntz",
    },
    "rate_calls": {
        "contract_address": "string",
        "blockchain": "string",
        "source_family": "string",
        "call_block_date": "date",
        "call_success": "boolean",
        "output_0": RAW_AMOUNT_TYPE,
        "ingested_at": "timestamp_ntz",
    },
    "raw_logs": {
        "block_time": "timestamp_ntz",
        "block_date": "date",
        "block_number": "bigint",
        "tx_hash": "binary",
        "log_index": "int",
        "contract_address": "binary",
        "topic0": "binary",
        "payload": "binary",
    },
    "token_transfers": {
        "tx_hash": "string",
        "blockchain": "string",
        "contract_address": "string",
        "block_time": "timestamp_ntz",
        "block_number": "bigint",
        "evt_index": "int",
        "from_address": "string",
        "to_address": "string",
        "amount": "decimal(30,8)",
        "ingested_at": "timestamp_ntz",
    },
    "prices_minute": {
        "price_time": "timestamp_ntz",
        "blockchain": "string",
        "contract_address": "string",
        "symbol": "string",
        "price": "double",
    },
    "liquidations": {
        "evt_tx_hash": "string",
        "blockchain": "string",
        "vtoken_address": "string",
        "borrower": "string",
        "evt_block_time": "timestamp_ntz",
        "evt_block_date": "date",
        "repay_amount_usd": "double",
        "liquidation_protocol_fee_usd": "double",
    },
    "borrower_fees": {
        "borrower": "string",
        "contract_address": "string",
        "fee_day": "date",
        "next_update_day": "date",
        "interest_paid": "double",
        "interest_paid_usd": "double",
        "reserve_fee_usd": "double",
        "liquidation_fee_usd": "double",
        "cum_interest_paid": "double",
        "cum_interest_paid_usd": "double",
        "cum_reserve_fee_usd": "double",
        "cum_liquidation_fee_usd": "double",
    },
    "wallet_status": {
        "user_address": "string",
        "kind": "string",
        "blockchain": "string",
        "evt_block_time": "timestamp_ntz",
        "evt_index": "int",
        "start_day": "date",
        "next_update_day": "date",
        "block_number": "bigint",
        "next_update_block": "bigint",
        "staked_amount": "double",
        "emode_flag": "int",
        "pool_id": "int",
        "pool_name": "string",
    },
}

# Column used for date filters. Date types are preferred for Parquet pushdown and partition pruning.
DATE_COLUMN_BY_TABLE = {
    "parameter_events": "evt_block_date",
    "prices_day": "price_time",
    "user_events": "evt_block_date",
    "accruals": "evt_block_date",
    "rate_calls": "call_block_date",
    "raw_logs": "block_date",
    "token_transfers": "block_time",
    "prices_minute": "price_time",
    "liquidations": "evt_block_date",
}
# Optional date partition column for inputs that are otherwise filtered by timestamp.
DAY_PARTITION = "day"


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def schema_to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def check_schema(df: DataFrame, schema: Schema, source: str) -> None:
    """Raise `SchemaError` if a required column is missing (ignoring case) or has the wrong type.

    Passing the schema to the Parquet reader is not enough: it fills missing columns with nulls.
    """
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    errors = [
        (
            f"{name} is {actual_types[name]}, not {dtype}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, dtype in schema.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{source}: " + "; ".join(errors))
