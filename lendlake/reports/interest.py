"""Interest that has accrued on debts since they were last reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, expr, isnotnull, log1p

from lendlake.functions.amounts import flag
from lendlake.functions.times import HOUR, time_bucket
from lendlake.keys import EVENT_KEY, MARKET_KEY, POSITION_KEY
from lendlake.operators.ordered import ordered_scan
from lendlake.operators.rows import get_latest_per_key, union_by_name
from lendlake.plans.positions import DEBT_ORDER


def compute_accrued_debts(debt_events: DataFrame, accruals: DataFrame) -> DataFrame:
    """Compound each open debt by all accruals in its market since the debt was last reported.

    Debts and accruals are unioned and scanned in order per market, avoiding a join between positions
    and accruals. Log growth factors are summed as decimals so the sums are exact, which guarantees
    that a debt reported earlier never shows less growth than one reported later.
    """
    open_debts = get_latest_per_key(debt_events, POSITION_KEY, DEBT_ORDER).filter(
        "account_borrows > 0"
    )
    rate = expr(
        "double(interest_accumulated) / double(total_borrows - interest_accumulated)"
    )
    log_factors = (
        accruals.filter(
            "total_borrows > interest_accumulated AND interest_accumulated > 0"
        )
        .withColumnRenamed("contract_address", "vtoken_address")
        .withColumn("log_factor", log1p(rate).cast("decimal(24,20)"))
        .select(*EVENT_KEY, "vtoken_address", "evt_block_time", "log_factor")
        .distinct()
    )
    sum_exprs = {"log": col("log_factor"), "count": flag(isnotnull("log_factor"))}
    scanned = ordered_scan(
        union_by_name([open_debts, log_factors.drop("source_family", "evt_tx_hash")]),
        MARKET_KEY,
        # Accruals have a null user, so they sort before debt events with the same time and index.
        order=["evt_block_time", "evt_index", "user"],
        chunk=time_bucket(col("evt_block_time"), HOUR),
        running={f"{name}_before": value for name, value in sum_exprs.items()},
        overall={f"{name}_overall": value for name, value in sum_exprs.items()},
    )
    growth = exp(expr("double(log_overall - log_before)"))
    return scanned.filter(isnotnull("user")).select(
        *POSITION_KEY,
        col("evt_block_time").alias("reported_at"),
        col("account_borrows").alias("reported_debt"),
        expr("count_overall - count_before AS accruals_applied"),
        growth.alias("growth"),
        (col("account_borrows") * growth).alias("accrued_debt"),
    )
