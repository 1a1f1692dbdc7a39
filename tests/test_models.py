"""Test the ML models, using the weeks after the training cutoff as a holdout set."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lendlake.definitions import build_definition_sql
from lendlake.keys import MARKET_KEY
from lendlake.ml import anomalies, queries
from lendlake.ml.behaviour import COUNT_COLUMNS, assign_clusters
from lendlake.ml.recommendation import recommend_markets
from lendlake.plans.datasets import Datasets
from tests.build import ANN, BEN, CAT, address, at, day, make_df, collect_sorted_rows
from tests.compare import assert_same_rows, run_sql

CUTOFF = day(65)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def actions(large_dir):
    actions_pdf = run_sql(
        build_definition_sql("lending_actions"), large_dir
    ).to_pandas()
    market_key = actions_pdf.blockchain + actions_pdf.vtoken_address
    return actions_pdf.assign(day=actions_pdf.evt_block_time.dt.date, market=market_key)


def get_wallet_keys(pdf):
    return set(zip(pdf.blockchain, pdf.user))


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_liquidation_risk_ranks_liquidated_wallets_higher(spark, large_dir):
    risks = queries.liquidation_risk_model(spark, large_dir).toPandas()
    debts = run_sql(build_definition_sql("user_debt_history"), large_dir).to_pandas()
    latest_debts = (
        debts[debts.day < CUTOFF]
        .sort_values("day")
        .groupby([*debts.columns[:3]])
        .tail(1)
    )
    liquidations_sql = f"SELECT *, borrower AS user FROM liquidations WHERE evt_block_date >= '{CUTOFF}'"
    borrowers = get_wallet_keys(latest_debts[latest_debts.account_borrows > 0])

    assert get_wallet_keys(risks) == borrowers
    liquidated = get_wallet_keys(run_sql(liquidations_sql, large_dir).to_pandas())
    assert get_wallet_keys(risks[risks.liquidated]) == borrowers & liquidated
    assert risks.risk.between(0, 1).all()
    assert compute_roc_auc(risks.risk, risks.liquidated) >= 0.7


def test_churn_auc_is_comparable_to_idle_days_baseline(spark, large_dir, actions):
    scores = queries.wallet_churn_model(spark, large_dir).toPandas()
    last_active = (
        actions[actions.day < CUTOFF].groupby(["blockchain", "user"]).day.max()
    )
    idle_days = {
        wallet: (CUTOFF - date).days
        for wallet, date in last_active.items()
        if (CUTOFF - date).days <= 28
    }

    assert scores.set_index(["blockchain", "user"]).idle_days.to_dict() == idle_days
    retained_wallets = get_wallet_keys(actions[actions.day >= CUTOFF])
    assert (
        get_wallet_keys(scores[scores.churned]) == idle_days.keys() - retained_wallets
    )
    baseline_auc = compute_roc_auc(scores.idle_days, scores.churned)
    assert compute_roc_auc(scores.churn_score, scores.churned) >= baseline_auc - 0.03


def test_behaviour_groups_are_converged_kmeans_clusters(spark, large_dir, actions):
    clusters = queries.wallet_behaviour_groups(spark, large_dir).toPandas()
    assert clusters[COUNT_COLUMNS[:4]].to_numpy().sum() == len(actions)
    assert clusters.active_days.sum() == len(
        actions.drop_duplicates(["blockchain", "user", "day"])
    )
    assert clusters.market_count.sum() == len(
        actions.drop_duplicates(["user", "market"])
    )

    features = np.log1p(clusters[COUNT_COLUMNS].to_numpy())
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(clusters.group_no) == set(range(6))
    centroids = np.array(
        [features[clusters.group_no == i].mean(axis=0) for i in range(6)]
    )
    nearest_cluster = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_cluster == clusters.group_no).mean() >= 0.99


def test_debt_forecast_error_is_comparable_to_naive_baseline(spark, large_dir):
    forecasts = queries.market_debt_forecast(spark, large_dir).toPandas()
    assert (
        forecasts.groupby(["blockchain", "vtoken_address"]).day.nunique() == 7
    ).all()
    assert forecasts.forecast_borrows.between(0, 1e40).all()
    observed = forecasts[forecasts.actual_borrows > 0]
    forecast_error, naive_error = (
        ((predicted - observed.actual_borrows).abs() / observed.actual_borrows).median()
        for predicted in (observed.forecast_borrows, observed.last_borrows)
    )
    assert forecast_error <= 1.2 * naive_error


def test_debt_forecast_learns_constant_growth_rate(spark, world):
    for day_no in range(1, 93):
        world.accrual(at(day_no), int(1e20 * 1.02**day_no), 0)
    forecasts = queries.market_debt_forecast(spark, world.datasets(spark)).toPandas()
    assert list(forecasts.forecast_borrows) == pytest.approx(
        list(forecasts.actual_borrows)
    )


def test_recommendations_outperform_popularity_baseline(spark, large_dir, actions):
    recs = (
        queries.next_market_recommendation(spark, large_dir)
        .toPandas()
        .sort_values("place")
    )
    recs_by_user = (recs.blockchain + recs.vtoken_address).groupby(recs.user).agg(set)
    assert recs.groupby("user").score.is_monotonic_decreasing.all()
    markets = run_sql(build_definition_sql("lending_markets"), large_dir).to_pandas()
    listed_actions = actions[
        actions.market.isin(markets.blockchain + markets.vtoken_address)
    ]
    train_markets = (
        listed_actions[listed_actions.day < CUTOFF].groupby("user").market.agg(set)
    )
    holdout_markets = (
        listed_actions[listed_actions.day >= CUTOFF].groupby("user").market.agg(set)
    )
    popular_markets = [
        market for market, _ in Counter(train_markets.explode()).most_common()
    ]

    hits = baseline_hits = 0
    for user, user_markets in train_markets.items():
        candidates = [
            market for market in popular_markets if market not in user_markets
        ]
        assert recs_by_user.get(user, set()) <= set(candidates)
        assert len(recs_by_user.get(user, ())) == len(candidates[:3])
        hits += bool(recs_by_user.get(user, set()) & holdout_markets.get(user, set()))
        baseline_hits += bool(set(candidates[:3]) & holdout_markets.get(user, set()))
    assert hits > baseline_hits


@pytest.mark.parametrize(
    ("model", "cutoff", "hindsight"),
    [
        (queries.liquidation_risk_model, CUTOFF, "liquidated"),
        (queries.wallet_churn_model, CUTOFF, "churned"),
        (queries.market_debt_forecast, CUTOFF + timedelta(weeks=3), "actual_borrows"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, sample_dir, model, cutoff, hindsight
):
    data = Datasets.open(spark, sample_dir)
    full_df, pre_cutoff_df = (
        model(spark, source, cutoff=cutoff).drop(hindsight)
        for source in (data, data.known_before(cutoff))
    )
    assert_same_rows(full_df, pre_cutoff_df)


def test_recommendation_scores_match_brute_force(spark, awkward_dir):
    actions = run_sql(build_definition_sql("lending_actions"), awkward_dir).to_pandas()
    markets = run_sql(build_definition_sql("lending_markets"), awkward_dir).to_pandas()
    cutoff = day(2)
    history = actions[actions.evt_block_time.dt.date < cutoff].merge(
        markets[MARKET_KEY]
    )
    market_users = history.groupby(MARKET_KEY).user.agg(set).to_dict()
    all_users = set(history.user)

    def compute_affinity(used, candidate):
        prior = len(market_users[candidate]) / len(all_users)
        return (len(market_users[used] & market_users[candidate]) + 10 * prior) / (
            len(market_users[used]) + 10
        )

    actual = sorted(
        queries.next_market_recommendation(spark, awkward_dir, cutoff).collect()
    )
    assert actual
    for user in all_users:
        used_markets = [
            market for market in market_users if user in market_users[market]
        ]
        scores = {
            candidate: np.mean(
                [compute_affinity(used, candidate) for used in used_markets]
            )
            for candidate in market_users.keys() - used_markets
        }
        rows = [row for row in actual if row.user == user]
        assert [row.score for row in rows] == pytest.approx(
            sorted(scores.values())[::-1][:3]
        )
        assert [row.score for row in rows] == pytest.approx(
            [scores[row[2:4]] for row in rows]
        )


def test_markets_without_shared_users_are_recommended_by_popularity(spark):
    rows = [
        (f"{size}-{n}", "bnb", f"market{size}")
        for size in range(1, 8)
        for n in range(size)
    ]
    history_df = make_df(
        spark, "user string, blockchain string, vtoken_address string", rows
    )
    actual = collect_sorted_rows(
        recommend_markets(history_df), "user", "place", "vtoken_address"
    )
    for user, sizes in {"1-0": (7, 6, 5), "6-0": (7, 5, 4), "7-0": (6, 5, 4)}.items():
        assert [row[2] for row in actual if row[0] == user] == [
            f"market{size}" for size in sizes
        ]
    assert recommend_markets(history_df.limit(0)).isEmpty()


def test_liquidation_risk_scores_unpriced_and_unregistered_debts(spark, awkward_dir):
    risks = queries.liquidation_risk_model(spark, awkward_dir).toPandas()
    assert "zksync" in set(risks.blockchain)
    assert not risks.duplicated(["blockchain", "user"]).any()
    assert risks.risk.between(0, 1).all()


def test_identical_wallets_share_cluster_with_few_distinct_points(
    spark, world, tmp_path
):
    for user, event_type, count in (
        (ANN, "mint", 1),
        (BEN, "mint", 1),
        (CAT, "borrow", 9),
    ):
        for _ in range(count):
            world.event(at(1), event_type, 1, user_address=user)
    clusters_df = queries.wallet_behaviour_groups(
        spark, world.datasets(spark), str(tmp_path)
    )
    cluster_by_user = dict(collect_sorted_rows(clusters_df, "user", "group_no"))
    assert cluster_by_user[ANN] == cluster_by_user[BEN] != cluster_by_user[CAT]
    (model_path,) = tmp_path.glob("behaviour_groups/*")
    assert collect_sorted_rows(
        assign_clusters(clusters_df.drop("group_no"), str(model_path))
    ) == collect_sorted_rows(clusters_df)


def test_churn_model_returns_scores_without_training_data(spark, world):
    world.event(at(60), "mint", 1)
    scores_df = queries.wallet_churn_model(spark, world.datasets(spark))
    assert collect_sorted_rows(scores_df) == [("bnb", ANN, 5, True, pytest.approx(0.5))]


def test_large_borrow_is_anomalous_only_for_wallet_with_low_baseline(spark):
    baseline_usd = {address(i): 100.0 for i in range(20)} | {
        ANN: 100.0,
        address(999): 1e7,
    }
    rows = [
        ("bnb", user, day(n), usd)
        for user, usd in baseline_usd.items()
        for n in range(1, 21)
    ]
    rows += [("bnb", ANN, day(21), 1e7), ("bnb", address(999), day(21), 1e7)]
    constant_measures = {
        name: lit(1.0) for name in anomalies.MEASURES if name != "borrow_usd"
    }
    measures_df = make_df(
        spark, "blockchain string, user string, day date, borrow_usd double", rows
    )
    scores_df = anomalies.score_wallet_days(measures_df.withColumns(constant_measures))
    assert scores_df.count() == len(rows)
    assert collect_sorted_rows(
        scores_df.where("unusual"), "user", "day", "leading_measure"
    ) == [(ANN, day(21), "borrow_usd")]


def test_anomaly_score_uses_full_history_without_lookahead(spark):
    def score_on_day_200(*extra_wallet_days):
        rows = [("bnb", BEN, day(n), 100.0 + n) for n in range(1, 200)]
        rows += [
            ("bnb", user, day(n), 1e7) for user, n in [(ANN, 200), *extra_wallet_days]
        ]
        constant_measures = {
            name: lit(1.0) for name in anomalies.MEASURES if name != "borrow_usd"
        }
        measures_df = make_df(
            spark, "blockchain string, user string, day date, borrow_usd double", rows
        )
        scores_df = anomalies.score_wallet_days(
            measures_df.withColumns(constant_measures)
        )
        return scores_df.where(col("day") == day(200)).first().score

    assert score_on_day_200((CAT, 201), (ANN, 300)) == pytest.approx(score_on_day_200())
    assert score_on_day_200((ANN, 1)) < 0.9 * score_on_day_200((CAT, 1))


def test_every_ledger_wallet_day_has_finite_anomaly_score(spark, data, data_dir):
    scores = queries.unusual_wallet_days(spark, data).toPandas()
    entries = run_sql(build_definition_sql("ledger_entries"), data_dir).to_pandas()
    keys = ["blockchain", "user", "day"]
    tx_counts = entries.groupby(keys).tx_hash.nunique()
    assert scores.set_index(keys).transactions.to_dict() == tx_counts.to_dict()
    assert np.isfinite(scores.score).all()
