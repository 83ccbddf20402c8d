"""The demand models beat naive forecasts on days they have not seen, and the store keeps them as they were."""

from __future__ import annotations

import math
from datetime import date, timedelta
from functools import partial
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_sql, values
from tests.rows import TODAY
from tillhouse.jobs import forecast, tables
from tillhouse.ml import revenue
from tillhouse.ml.revenue import Boosting
from tillhouse.ml.store import ModelStore
from tillhouse.plans import demand
from tillhouse.queries import analytics_sql, forecasting, forecasting_sql
from tillhouse.queries.replay import build_sales_chain
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import materialize

MODEL_QUERIES = (
    forecasting.demand_model_train,
    forecasting.demand_model_promote,
    forecasting.demand_forecast_score,
    forecasting.demand_boosting_curve,
    forecasting.demand_model_backtest,
    forecasting.demand_forecast_week,
    forecasting.product_demand_model,
)
# For tests of how models are stored and applied, where their accuracy plays no part.
FAST_BOOSTING_PARAMS = Boosting(trees=3)


@pytest.fixture(scope="module")
def results(spark, sample_archive):
    """Every model query with its full settings. A training keeps one core busy, so they run side by side."""

    def run(query):
        return query.__name__, query(spark, sample_archive).collect()

    return dict(
        run_concurrently(spark, [partial(run, query) for query in MODEL_QUERIES])
    )


@pytest.fixture(scope="module")
def revenue_up_to(sample_archive):
    features = run_sql(sample_archive, forecasting_sql.REVENUE_FEATURES).to_pylist()
    return lambda cut: [
        float(row["receita_dia"]) for row in features if row["data"] <= cut
    ]


@pytest.fixture(scope="module")
def daily_kpis(spark, odd_archive):
    return materialize(build_sales_chain(spark, odd_archive, TODAY).daily_kpis)


def mean_absolute_error(rows, guess):
    return fmean(abs(guess(row) - float(row.receita_dia)) for row in rows)


def test_training_reports_true_errors_below_those_of_the_mean(results, revenue_up_to):
    rows = results["demand_model_train"]
    training = revenue_up_to(date(2026, 6, 28))
    assert {(row.n_treino, row.n_teste) for row in rows} == {
        (len(training), len(revenue_up_to(TODAY)) - len(training))
    }
    assert rows[0].mae == pytest.approx(
        mean_absolute_error(rows, lambda row: row.previsao)
    )
    assert rows[0].mape == pytest.approx(
        fmean(abs(row.previsao / float(row.receita_dia) - 1) for row in rows)
    )
    assert rows[0].mae < mean_absolute_error(rows, lambda row: fmean(training))


def test_the_champion_is_the_numerically_greatest_version(results):
    versions = sorted(
        (row.versao, row.corte, row.campeao) for row in results["demand_model_promote"]
    )
    assert versions == [(9, date(2026, 5, 29), False), (10, date(2026, 6, 28), True)]


def test_the_loaded_champion_predicts_what_training_did(results, revenue_up_to):
    rows = results["demand_forecast_score"]
    mean = fmean(revenue_up_to(date(2026, 6, 28)))
    assert len(rows) == len(revenue_up_to(TODAY))
    assert (
        mean_absolute_error(rows, lambda row: row.previsao)
        < mean_absolute_error(rows, lambda row: mean) / 2
    )
    held_out = {
        (row.data, row.regiao): row.previsao for row in rows if row.conjunto == "teste"
    }
    assert held_out == pytest.approx(
        {(row.data, row.regiao): row.previsao for row in results["demand_model_train"]}
    )


def test_training_error_falls_with_every_tree(results):
    curve = sorted(results["demand_boosting_curve"])
    training = [row.rmse_treino for row in curve]
    assert [row.arvores for row in curve] == list(range(201))
    assert training == sorted(training, reverse=True)
    assert training[-1] < training[0] / 2
    assert [row for row in curve if row.melhor] == [
        min(curve, key=lambda row: row.rmse_teste)
    ]
    misses = [
        (row.previsao - float(row.receita_dia)) ** 2
        for row in results["demand_model_train"]
    ]
    assert curve[-1].rmse_teste == pytest.approx(math.sqrt(fmean(misses)))


def test_the_backtest_beats_the_mean_without_same_day_features(results, revenue_up_to):
    rows = results["demand_model_backtest"]
    training = {
        TODAY - timedelta(days): revenue_up_to(TODAY - timedelta(days))
        for days in (84, 56, 28)
    }
    means = {cut: fmean(revenues) for cut, revenues in training.items()}
    assert {(row.corte, row.n_treino) for row in rows} == {
        (cut, len(revenues)) for cut, revenues in training.items()
    }
    assert all(1 <= (row.data - row.corte).days <= 28 for row in rows)
    assert mean_absolute_error(rows, lambda row: row.previsao) < mean_absolute_error(
        rows, lambda row: means[row.corte]
    )


def test_each_forecast_day_takes_its_lags_from_the_days_before(results, sample_archive):
    series, last_day = {}, {}
    for day in run_sql(
        sample_archive, f"{analytics_sql.DAILY_KPIS} ORDER BY data"
    ).to_pylist():
        series.setdefault(day["regiao"], []).append(float(day["receita_dia"]))
        last_day[day["regiao"]] = day["data"]
    ceiling = 2 * max(map(max, series.values()))
    rows = sorted(results["demand_forecast_week"])
    assert [row[:2] for row in rows] == [
        (region, step) for region in sorted(series) for step in range(1, 8)
    ]
    for row in rows:
        known = series[row.regiao]
        assert row.data == last_day[row.regiao] + timedelta(row.passo)
        assert (row.receita_d1, row.receita_d7) == (known[-1], known[-7])
        assert row.media_movel_7 == pytest.approx(fmean(known[-7:]))
        assert 0 <= row.previsao <= ceiling
        known.append(row.previsao)


def test_the_product_model_beats_yesterday_as_a_forecast(results):
    rows = results["product_demand_model"]
    assert min(row.data for row in rows) == TODAY - timedelta(27)
    assert all(0 <= row.previsao < math.inf for row in rows)
    model, naive = (
        fmean((row[guess] - row.unidades) ** 2 for row in rows)
        for guess in ("previsao", "unidades_d1")
    )
    assert model < naive


def test_nothing_to_train_on_gives_no_rows(spark, empty_archive):
    counts = run_concurrently(
        spark,
        [
            lambda query=query: query(spark, empty_archive).count()
            for query in MODEL_QUERIES
        ],
    )
    assert counts == [0] * len(MODEL_QUERIES)


def test_no_backtest_prediction_depends_on_its_own_day(daily_kpis):
    def predictions(days):
        return revenue.backtest(
            demand.build_revenue_features(days), 1, 28, FAST_BOOSTING_PARAMS
        ).drop(demand.REVENUE_COL)

    tripled = {
        name: F.col(name) * F.when(F.col("data") == TODAY, 3).otherwise(1)
        for name in daily_kpis.columns[2:]
    }
    assert_same_rows(
        predictions(daily_kpis.withColumns(tripled)), predictions(daily_kpis)
    )


def test_retraining_keeps_earlier_versions_to_fall_back_on(lake, daily_kpis):
    store = ModelStore(lake, forecast.REVENUE_MODEL)
    lake.table(tables.DAILY_KPIS).replace(daily_kpis)
    forecast.retrain(lake, Boosting(trees=1))
    first_forecast = lake.read(tables.DEMAND_FORECAST)
    assert values(
        forecast.retrain(lake, FAST_BOOSTING_PARAMS), "versao", "campeao"
    ) == [(1, False), (2, True)]
    assert (store.record(2)["parameters"]["trees"], store.record(2)["features"]) == (
        3,
        list(demand.ALL_FEATURES),
    )
    store.point(forecast.CHAMPION_ALIAS, 1)
    forecast.score(lake, store, lake.read(tables.DEMAND_FEATURES))
    assert_same_rows(lake.read(tables.DEMAND_FORECAST), first_forecast)
    with pytest.raises(LookupError):
        store.point(forecast.CHAMPION_ALIAS, 3)
