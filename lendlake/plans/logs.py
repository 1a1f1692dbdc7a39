"""Decode mint and redeem events from raw logs with a three-word payload: user, amount, shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, substring, when

from lendlake.functions import binary
from lendlake.keys import MARKET_KEY
from lendlake.plans.registry import in_home_core_pool
from lendlake.settings import Settings

_PAYLOAD_BYTES = 3 * binary.WORD_BYTES


def decode_logs(raw_logs: DataFrame, settings: Settings) -> DataFrame:
    """Deduplicate and decode the mint and redeem logs of all contracts, adding a decode `status`.

    The status is 'short' if the payload is incomplete, 'oversize' if a number exceeds 38 digits
    and is only available as a double, and 'ok' otherwise.
    """
    return _with_decoded_payload(
        _filter_known_logs(raw_logs, settings).distinct()
    ).select(
        "tx_hash",
        "log_index",
        "contract_address",
        "block_time",
        "event_name",
        "user",
        "amount",
        "shares",
        "amount_double",
        "shares_double",
        "status",
    )


def backfill_logs(
    raw_logs: DataFrame, registry: DataFrame, settings: Settings
) -> DataFrame:
    """Decode raw logs for the markets and days that the decoded event sources do not cover."""
    is_excluded = col("vtoken").isin([*settings.backfill_excluded_vtokens])
    in_scope = in_home_core_pool(settings) & col("vtoken").isNotNull() & ~is_excluded
    markets = registry.filter(in_scope).select(
        "blockchain",
        binary.from_hex(col("vtoken_contract_address")).alias("contract_address"),
        "deployment_date",
    )
    logs = (
        _filter_known_logs(
            raw_logs.filter(col("block_date") < settings.backfill_cutoff), settings
        )
        .join(markets, "contract_address")
        .filter(col("block_date") >= col("deployment_date"))
    )
    return _with_decoded_payload(logs).select(
        "blockchain",
        col("contract_address").alias("vtoken_address"),
        "event_name",
        col("block_time").alias("evt_block_time"),
        col("block_number").alias("evt_block_number"),
        "tx_hash",
        "log_index",
        "user",
        "amount",
        "shares",
        "status",
        "payload",
    )


def recovered_events(backfill: DataFrame) -> DataFrame:
    """Return the backfilled logs that decoded successfully with no loss of precision."""
    return backfill.filter(col("status") == "ok").drop("status", "payload")


def get_rejected_logs(backfill: DataFrame) -> DataFrame:
    """Return the incomplete or oversize backfilled logs, with their payloads for debugging."""
    return backfill.filter(col("status") != "ok").select(
        *MARKET_KEY,
        "event_name",
        "evt_block_time",
        "tx_hash",
        "log_index",
        "status",
        "payload",
    )


def _filter_known_logs(raw_logs: DataFrame, settings: Settings) -> DataFrame:
    """Keep logs with a known signature and drop the unused, possibly large, tail of the payload."""
    topics = {
        name: bytes.fromhex(signature[2:])
        for name, signature in settings.log_signatures.items()
    }
    event_name = coalesce(
        *[when(col("topic0") == topic, name) for name, topic in topics.items()]
    )
    payload = substring("payload", 1, _PAYLOAD_BYTES)
    return (
        raw_logs.filter(col("topic0").isin([*topics.values()]))
        .withColumns({"event_name": event_name, "payload": payload})
        .drop("topic0")
    )


def _with_decoded_payload(logs: DataFrame) -> DataFrame:
    complete_payload = when(length("payload") == _PAYLOAD_BYTES, col("payload"))
    user, amount, shares = (
        binary.word_at(complete_payload, index) for index in range(3)
    )
    status = (
        when(complete_payload.isNull(), "short")
        .when(binary.fits_decimal(amount) & binary.fits_decimal(shares), "ok")
        .otherwise("oversize")
    )
    return logs.withColumns(
        {
            "tx_hash": binary.to_hex(col("tx_hash")),
            "contract_address": binary.to_hex(col("contract_address")),
            "user": binary.word_to_address(user),
            "amount": binary.word_to_decimal(amount),
            "shares": binary.word_to_decimal(shares),
            "amount_double": binary.word_to_double(amount),
            "shares_double": binary.word_to_double(shares),
            "status": status,
        }
    )
