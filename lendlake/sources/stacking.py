"""Read and union the sources of an input table, each of which has a subset of its columns.

A decoder writes one source per contract family and event, and transfers arrive per blockchain. A
source's directory names encode its partition column values, as in `core/borrow`.
Sources can use canonical column names or the aliases in the settings, both case-insensitive.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, lower

from lendlake.functions.binary import to_hex
from lendlake.operators.rows import union_by_name
from lendlake.settings import Settings
from lendlake.sources.families import DEBT_EVENTS, SHARE_EVENTS, drop_family_mismatches
from lendlake.sources.schemas import SCHEMAS, Schema, check_schema, schema_to_ddl
from lendlake.storage.files import Location

# Partition columns of each input, one per directory level.
SOURCE_PARTITION_COLUMNS = {
    "user_events": ("source_family", "event_name"),
    "parameter_events": ("source_family", "event_name"),
    "accruals": ("source_family",),
    "rate_calls": ("source_family",),
    "token_transfers": ("blockchain",),
    "wallet_status": ("kind", "source_family"),
}

_EVENTS_WITH_COLUMN = {
    "receiver": ["mint_behalf"],
    "shares": SHARE_EVENTS,
    "account_borrows": DEBT_EVENTS,
    "new_mantissa": ["reserve_factor", "seize_share", "incentive"],
    "new_comptroller": ["comptroller"],
}
_PRIME_COLUMNS = ["evt_block_time", "evt_index", "block_number"]
_PERIOD_COLUMNS = ["start_day", "next_update_day"]
_STATUS_COLUMNS = {
    "prime_grant": _PRIME_COLUMNS,
    "prime_revoke": _PRIME_COLUMNS,
    "stake": [*_PERIOD_COLUMNS, "staked_amount"],
    "emode": [
        *_PERIOD_COLUMNS,
        "block_number",
        "next_update_block",
        "emode_flag",
        "pool_id",
        "pool_name",
    ],
}
# Only some comptrollers support incentives per market or e-mode group.
_OPTIONAL_COLUMNS = {"vtoken_address", "pool_id"}
_HEX_SUFFIXES = ("_address", "tx_hash", "receiver", "new_comptroller")


def get_source_schema(
    table: str, partition_spec: Mapping[str, str], settings: Settings
) -> Schema:
    """Return the required schema for a source with the given partition values."""
    event = partition_spec.get("event_name")
    excluded_cols = {
        name for name, events in _EVENTS_WITH_COLUMN.items() if event not in events
    }
    excluded_cols |= {*partition_spec, *_OPTIONAL_COLUMNS}
    if table == "wallet_status":
        required_cols = [
            "user_address",
            "blockchain",
            *_STATUS_COLUMNS.get(partition_spec["kind"], []),
        ]
        excluded_cols = SCHEMAS[table].keys() - required_cols
    if partition_spec.get("source_family") != settings.multichain_family:
        excluded_cols.add("blockchain")
    return {
        name: dtype
        for name, dtype in SCHEMAS[table].items()
        if name not in excluded_cols
    }


def get_source_column_mapping(
    table: str, partition_spec: Mapping[str, str], settings: Settings
) -> dict[str, str]:
    """Return a mapping from canonical column names to the aliases a source may use."""
    mappings = _match_source_patterns(settings.source_columns, table, partition_spec)
    return {
        canonical: alias for mapping in mappings for canonical, alias in mapping.items()
    }


def read_sources(
    spark: SparkSession, folder: str, table: str, settings: Settings
) -> DataFrame:
    """Union an input's sources into its declared schema, keeping duplicates but dropping family mismatches.

    An empty directory returns an empty DataFrame; a missing one raises `FileNotFoundError`.
    """
    if not Location(spark, folder).exists():
        raise FileNotFoundError(f"no sources of {table} in {folder}")
    source_dfs = [
        _read_source(source, table, partition_spec, settings)
        for source, partition_spec in _find_sources(
            Location(spark, folder), SOURCE_PARTITION_COLUMNS[table]
        )
    ]
    df = (
        union_by_name(source_dfs)
        if source_dfs
        else spark.createDataFrame([], schema_to_ddl(SCHEMAS[table]))
    )
    return drop_family_mismatches(df, settings) if "source_family" in df.columns else df


def normalize_addresses(df: DataFrame) -> DataFrame:
    """Normalize binary or mixed-case addresses and hashes to lowercase hex strings for comparison."""
    converters = {"binary": to_hex, "string": lower}
    return df.withColumns(
        {
            name: converters[dtype](col(name))
            for name, dtype in df.dtypes
            if name.lower().endswith(_HEX_SUFFIXES) and dtype in converters
        }
    )


def _find_sources(
    folder: Location, partition_cols: Sequence[str]
) -> Iterator[tuple[Location, dict[str, str]]]:
    if not partition_cols:
        yield folder, {}
        return
    for child in folder.children():
        for source, partition_spec in _find_sources(child, partition_cols[1:]):
            yield source, {partition_cols[0]: child.name, **partition_spec}


def _read_source(
    source: Location, table: str, partition_spec: Mapping[str, str], settings: Settings
) -> DataFrame:
    df = source.spark.read.parquet(source.path)
    source_cols = set(map(str.lower, df.columns))
    column_mapping = get_source_column_mapping(table, partition_spec, settings)
    renames = {
        alias.lower(): canonical
        for canonical, alias in column_mapping.items()
        if canonical not in source_cols
    }
    df = normalize_addresses(df.toDF(*(renames.get(c.lower(), c) for c in df.columns)))
    optional_cols = _OPTIONAL_COLUMNS.intersection(
        map(str.lower, df.columns), SCHEMAS[table]
    )
    schema = {name: SCHEMAS[table][name] for name in optional_cols}
    schema |= get_source_schema(table, partition_spec, settings)
    check_schema(df, schema, source.path)
    *_, blockchain = settings.home_chain, *_match_source_patterns(
        settings.source_blockchains, table, partition_spec
    )
    return df.select(
        *[
            (
                name
                if name in schema
                else lit(partition_spec.get(name)).cast(dtype).alias(name)
            )
            for name, dtype in SCHEMAS[table].items()
        ]
    ).withColumn("blockchain", coalesce("blockchain", lit(blockchain)))


def _match_source_patterns(
    values_by_pattern: Mapping, table: str, partition_spec: Mapping[str, str]
) -> list:
    path = "/".join([table, *partition_spec.values()])
    return [
        value
        for pattern, value in values_by_pattern.items()
        if fnmatchcase(path, pattern)
    ]
