"""Validate models and sketches against brute-force NumPy references or by their accuracy on held-out years."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col, explode, expr, sequence, when

from tests import building
from tests.building import at, make_df, make_observation, rows_of
from yearbook.errors import ConvergenceError
from yearbook.model import MEASURES
from yearbook.models import (
    clusters,
    development,
    effects,
    imputation,
    neighbours,
    outlook,
)
from yearbook.models.profiles import PROFILE_MEASURES
from yearbook.operators import distributions
from yearbook.operators.figures import figure_panel
from yearbook.plans import distributions as distribution_plans
from yearbook.plans import models as plans
from yearbook.sources.tables import TableDirectory

KEYS = ["country_code", "year"]


def first_figures(input_dir) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{input_dir}/observations.parquet").sort_values("seq")
    pdf = pdf[np.isfinite(pdf["value"]) & pdf["year"].between(2000, 2024)]
    return pdf.groupby([*KEYS, "indicator_name"])["value"].first().unstack()


def stored_figures(input_dir) -> pd.DataFrame:
    pdf = (
        pd.read_parquet(f"{input_dir}/stored_panel.parquet")
        .drop_duplicates(KEYS)
        .set_index(KEYS)[list(MEASURES)]
    )
    return pdf.where(np.isfinite(pdf) & (pdf != 0)).sort_index()


def load_development_features(input_dir) -> pd.DataFrame:
    pdf = stored_figures(input_dir).query("gdp_per_capita > 0")
    return pdf.assign(log_income=np.log(pdf["gdp_per_capita"]))[
        list(development.DEVELOPMENT_FEATURES)
    ].dropna()


def standardise(pdf: pd.DataFrame) -> pd.DataFrame:
    return (pdf - pdf.mean()) / pdf.std(ddof=0)


def load_profiles(input_dir) -> pd.DataFrame:
    return standardise(
        stored_figures(input_dir)[list(PROFILE_MEASURES)]
        .groupby("country_code")
        .median()
        .dropna()
    )


def to_indexed_pandas(df, keys=KEYS) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(keys).sort_index()


def make_profiles_df(spark, points: pd.DataFrame):
    return make_df(
        spark,
        "country_code string, profile array<double>",
        zip(points.index, points.to_numpy().tolist()),
    )


def generate_points(num_distinct: int, num_duplicates: int = 0) -> pd.DataFrame:
    points = np.random.default_rng(3).standard_t(2, size=(num_distinct, 5)).round(1)
    points = np.vstack([points, np.repeat(points[:1], num_duplicates, axis=0)])
    return pd.DataFrame(points, index=[f"C{i:05}" for i in range(len(points))])


def assert_nearest_neighbours(result_df, points: pd.DataFrame):
    actual = to_indexed_pandas(result_df, ["country_code", "peer_no"])
    distances = np.linalg.norm(points.to_numpy()[:, None] - points.to_numpy(), axis=2)
    np.fill_diagonal(distances, np.inf)
    nearest = np.argsort(distances, axis=1, kind="stable")[:, : min(5, len(points) - 1)]
    assert actual["peer_code"].tolist() == points.index[nearest.ravel()].tolist()
    assert_allclose(
        actual["distance"], np.take_along_axis(distances, nearest, 1).ravel(), atol=1e-9
    )


def assert_valid_clustering(result_df, points: pd.DataFrame):
    actual = to_indexed_pandas(result_df, "country_code")
    centroids = points.groupby(actual["cluster_no"]).mean()
    assert centroids.index.tolist() == list(
        range(1, min(5, len(points.drop_duplicates())) + 1)
    )
    assigned_dist = np.linalg.norm(
        points.to_numpy() - centroids.loc[actual["cluster_no"]].to_numpy(), axis=1
    )
    assert_allclose(actual["distance"], assigned_dist, atol=1e-9)
    nearest_dist = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    assert np.mean(assigned_dist <= nearest_dist + 1e-9) >= 0.98
    by_life_expectancy = points.to_numpy()[
        np.argsort(points.iloc[:, 1].to_numpy(), kind="stable")
    ]
    baseline_sse = sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum()
        for bucket in np.array_split(by_life_expectancy, 5)
        if len(bucket)
    )
    assert (assigned_dist**2).sum() <= baseline_sse + 1e-9


def test_similar_economies_match_exact_nearest_neighbours(spark, any_dir):
    assert_nearest_neighbours(
        plans.approx_similar_economies(spark, any_dir), load_profiles(any_dir)
    )


@pytest.mark.parametrize(
    ("distinct", "copies"), [(1, 0), (3, 0), (1, 20), (2400, 1200)]
)
def test_neighbours_handle_small_inputs_ties_and_many_duplicates(
    spark, cluster_like, distinct, copies
):
    points = generate_points(distinct, copies)
    assert_nearest_neighbours(
        neighbours.find_similar_economies(make_profiles_df(spark, points)), points
    )


def test_clusters_converge_and_beat_quantile_baseline(spark, any_dir):
    assert_valid_clustering(
        plans.economy_clusters(spark, any_dir), load_profiles(any_dir)
    )


@pytest.mark.parametrize(("distinct", "copies"), [(1, 0), (3, 30), (6, 100)])
def test_clusters_with_few_distinct_profiles(spark, distinct, copies):
    points = generate_points(distinct, copies)
    assert_valid_clustering(
        clusters.cluster_economies(make_profiles_df(spark, points)), points
    )


def test_clustering_raises_when_not_converged(spark):
    profiles_df = make_df(
        spark,
        "country_code string, profile array<double>",
        [(f"C{n}", [float(n)]) for n in range(9)],
    )
    with pytest.raises(ConvergenceError):
        clusters.cluster_economies(
            profiles_df, dimensions=1, seed_dimension=0, max_steps=1
        )


def test_clusters_do_not_depend_on_partitioning(spark):
    profiles_df = make_profiles_df(spark, generate_points(200))
    assert rows_of(clusters.cluster_economies(profiles_df.coalesce(1))) == rows_of(
        clusters.cluster_economies(profiles_df.repartition(7))
    )


def test_fixed_effects_have_zero_mean_residual_per_country_and_year(spark, any_dir):
    growth = first_figures(any_dir)["gdp_growth_pct"].dropna().reset_index()
    fitted = to_indexed_pandas(
        plans.country_year_effects(spark, any_dir), ["effect_kind", "entity"]
    )
    by_country = fitted.loc["country"]
    by_year = fitted.loc["year"]
    growth["year_effect"] = by_year["effect"][growth["year"].map(str)].to_numpy()
    country_groups = growth.groupby("country_code")[["gdp_growth_pct", "year_effect"]]
    # Demean by country before computing residuals: next to a huge value, the year effect is lost to double rounding.
    demeaned = growth[["gdp_growth_pct", "year_effect"]] - country_groups.transform(
        "mean"
    )
    assert_allclose(
        demeaned.eval("gdp_growth_pct - year_effect").groupby(growth["year"]).mean(),
        0,
        atol=1e-10,
    )
    assert_allclose(
        by_country["effect"],
        country_groups.mean().eval("gdp_growth_pct - year_effect"),
        rtol=1e-15,
        atol=1e-10,
    )
    assert by_country["points"].tolist() == country_groups.size().tolist()
    assert by_year["points"].tolist() == growth.groupby("year").size().tolist()
    assert by_year["effect"].sum() == pytest.approx(0, abs=1e-9)


def test_year_effects_sum_to_zero_per_connected_component(spark):
    rows = [
        ("A", 2000, 1),
        ("A", 2001, 3),
        ("B", 2001, 5),
        ("B", 2002, 9),
        ("C", 2010, 7),
        ("C", 2011, 8),
        ("D", 2024, 4),
    ]
    fitted_df = effects.fit_country_year_effects(
        building.make_panel(spark, "gdp_growth_pct", rows)
    )
    year_effects = {
        "2000": -8 / 3,
        "2001": -2 / 3,
        "2002": 10 / 3,
        "2010": -0.5,
        "2011": 0.5,
        "2024": 0,
    }
    assert dict(rows_of(fitted_df, "entity", "effect")) == pytest.approx(
        {**year_effects, "A": 11 / 3, "B": 17 / 3, "C": 7.5, "D": 4}
    )


def test_gdp_trend_matches_penalised_least_squares(spark, any_dir):
    actual = to_indexed_pandas(plans.gdp_trend_cycle(spark, any_dir))
    gdp = (
        first_figures(any_dir)
        .query("gdp_usd > 0")["gdp_usd"]
        .groupby("country_code")
        .filter(lambda series: len(series) >= 5)
    )
    assert set(actual.index.unique("country_code")) == set(
        gdp.index.unique("country_code")
    )
    for code in gdp.index.unique("country_code"):
        levels = gdp[code].reindex(
            range(gdp[code].index.min(), gdp[code].index.max() + 1)
        )
        identity = np.eye(len(levels))
        design = np.vstack(
            [identity[levels.notna()], 10 * np.diff(identity, 2, axis=0)]
        )
        trend = np.exp(
            np.linalg.lstsq(
                design, np.append(np.log(gdp[code]), np.zeros(len(levels) - 2))
            )[0]
        )
        assert actual.loc[code].index.tolist() == levels.index.tolist()
        assert_allclose(
            actual.loc[code],
            np.column_stack([levels, trend, levels / trend]),
            rtol=1e-9,
        )


def test_income_mobility_matches_empirical_markov_chain(spark, any_dir):
    income = stored_figures(any_dir).query("gdp_per_capita > 0")["gdp_per_capita"]
    bands = dict(zip(income.index, np.digitize(income, [1000, 4000, 12000])))
    transition_counts = np.zeros((4, 4))
    for (code, year), band in bands.items():
        if (code, year + 1) in bands:
            transition_counts[band, bands[code, year + 1]] += 1
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    last_year = max(year for _, year in bands)
    initial_counts = np.bincount(
        [band for (_, year), band in bands.items() if year == last_year], minlength=4
    )
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    expected = [
        initial_counts
        / initial_counts.sum()
        @ np.linalg.matrix_power(transition_matrix, horizon)
        for horizon in range(26)
    ]
    actual = to_indexed_pandas(
        plans.income_mobility_outlook(spark, any_dir), ["years_ahead", "income_band"]
    )
    assert_allclose(actual["country_share"].unstack(), expected, atol=1e-12)


def test_development_index_matches_first_principal_component(spark, any_dir):
    features = standardise(load_development_features(any_dir))
    _, singular_values, components = np.linalg.svd(features, full_matrices=False)
    actual = to_indexed_pandas(plans.development_index(spark, any_dir))
    assert_allclose(
        actual["score"],
        features @ (components[0] * np.sign(components[0, 0])),
        atol=1e-9,
    )
    assert_allclose(
        actual["explained_share"], singular_values[0] ** 2 / (singular_values**2).sum()
    )


DEVELOPMENT_COLUMNS = (
    "gdp_per_capita life_expectancy internet_users_pct health_expenditure_pct_gdp"
)


def test_development_index_ignores_constant_features(spark):
    rows = [("A", 2000, 0.1, 60, 0.1, 0.1), ("B", 2000, 0.1, 80, 0.1, 0.1)]
    scores = [
        development.compute_development_index(
            building.make_panel(spark, DEVELOPMENT_COLUMNS, subset)
        )
        for subset in (rows, rows[:1])
    ]
    assert list(map(rows_of, scores)) == [
        [("A", 2000, -1, 1), ("B", 2000, 1, 1)],
        [("A", 2000, None, None)],
    ]


def test_life_expectancy_fit_matches_ordinary_least_squares(spark, any_dir):
    actual = to_indexed_pandas(plans.life_expectancy_drivers(spark, any_dir), "year")
    year_groups = load_development_features(any_dir).groupby("year")
    assert actual["countries"].to_dict() == year_groups.size().to_dict()
    for year, pdf in year_groups:
        design = pdf.assign(one=1.0)[
            ["one", "log_income", "health_expenditure_pct_gdp", "internet_users_pct"]
        ]
        coefficients = np.linalg.lstsq(design, pdf["life_expectancy"])[0]
        expected = [
            *coefficients,
            (design @ coefficients).var() / pdf["life_expectancy"].var(),
        ]
        assert_allclose(
            actual.loc[year].iloc[1:],
            expected if len(pdf) >= 10 else np.nan,
            rtol=1e-8,
            atol=1e-9,
        )


def test_life_expectancy_fit_is_null_for_degenerate_years(spark):
    collinear = [
        (str(i), 2000, 1 + i, 60 + i % 3, 0.3 * i * i + 0.7, 0.1 * i * i)
        for i in range(12)
    ]
    constant_feature = [
        (str(i), 2001, 1 + i, 60 + i % 3, i * i, 0.1) for i in range(12)
    ]
    constant_target = [(str(i), 2002, 1 + i, 70.1, i * i, i % 5) for i in range(12)]
    fits_df = development.fit_life_expectancy(
        building.make_panel(
            spark, DEVELOPMENT_COLUMNS, collinear + constant_feature + constant_target
        )
    )
    assert rows_of(fits_df) == [(year, 12, *[None] * 5) for year in (2000, 2001, 2002)]


def compute_expected_outlook(input_dir):
    growth = first_figures(input_dir)["gdp_growth_pct"].dropna()
    lagged_growth = growth.rename(lambda year: year + 1, level="year").loc[:, 2022:]
    return growth, lagged_growth, growth.reindex(lagged_growth.index)


def load_outlook_panel(spark, input_dir):
    return figure_panel(
        TableDirectory(spark, str(input_dir)).observations, outlook.OUTLOOK_MEASURES
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_naive_baselines_and_reports_mae(
    spark, data_root, scale, tmp_path
):
    growth, lagged_growth, actual = compute_expected_outlook(data_root / scale)
    result = outlook.forecast_growth(
        load_outlook_panel(spark, data_root / scale), str(tmp_path / "model")
    )
    forecast = to_indexed_pandas(result.predictions)["forecast_pct"]
    maes = [
        (actual - prediction).abs().mean()
        for prediction in (forecast, growth.loc[:, :2021].mean(), lagged_growth)
    ]
    assert maes[0] < min(maes[1:])
    assert list(result.report.first()) == pytest.approx([actual.count(), *maes])


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.6), ("sf0.1", 0.68)])
def test_recession_risk_meets_threshold_and_reports_auc(
    spark, data_root, scale, least_area, tmp_path
):
    _, _, actual = compute_expected_outlook(data_root / scale)
    result = outlook.recession_risk(
        load_outlook_panel(spark, data_root / scale), str(tmp_path / "model")
    )
    risk = to_indexed_pandas(result.predictions)["risk"]
    auc = (
        np.sign(
            np.subtract.outer(risk[actual < 0].to_numpy(), risk[actual >= 0].to_numpy())
        ).mean()
        + 1
    ) / 2
    assert auc >= least_area
    assert result.report.first().area_under_roc == pytest.approx(auc)


def test_predictions_cover_every_year_with_lagged_growth(spark, any_dir):
    _, _, actual = compute_expected_outlook(any_dir)
    forecasts = to_indexed_pandas(plans.growth_forecast(spark, any_dir))
    risks = to_indexed_pandas(plans.recession_risk_model(spark, any_dir))
    assert forecasts.index.tolist() == risks.index.tolist() == actual.index.tolist()
    assert (
        np.isfinite(forecasts["forecast_pct"]).all()
        and risks["risk"].between(0, 1).all()
    )
    assert_allclose(forecasts["actual_pct"], actual)
    assert risks["shrank"].tolist() == [
        None if np.isnan(value) else value < 0 for value in actual
    ]


@pytest.mark.parametrize("model", [outlook.forecast_growth, outlook.recession_risk])
def test_no_data_leakage_from_target_year_or_later(spark, data_dir, model, tmp_path):
    panel_df = load_outlook_panel(spark, data_dir)
    before = to_indexed_pandas(
        model(panel_df, str(tmp_path / "before")).predictions
    ).iloc[:, 0]
    for year in (2022, 2023):
        perturbed_df = panel_df.withColumns(
            {
                name: expr(f"if(year >= {year}, -{name}, {name})")
                for name in outlook.OUTLOOK_MEASURES
            }
        )
        after = to_indexed_pandas(
            model(perturbed_df, str(tmp_path / str(year))).predictions
        ).iloc[:, 0]
        assert after.loc[:, :year].equals(before.loc[:, :year])
        assert not after.equals(before)


def test_literacy_estimates_cover_every_year_with_income(spark, any_dir):
    literacy_rate = first_figures(any_dir).query("gdp_per_capita > 0")["literacy_rate"]
    actual = to_indexed_pandas(plans.literacy_imputation(spark, any_dir))
    assert actual.index.tolist() == literacy_rate.index.tolist()
    assert actual["estimate"].between(0, 100).all()
    assert_allclose(
        actual["literacy_rate"], literacy_rate.where(literacy_rate.between(0, 100))
    )


def test_literacy_estimates_are_accurate_on_held_out_years(spark, data_dir):
    panel_df = figure_panel(
        TableDirectory(spark, data_dir).observations, imputation.IMPUTATION_MEASURES
    )
    imputed = to_indexed_pandas(imputation.impute_literacy(panel_df))
    masked_df = panel_df.withColumn(
        "literacy_rate", when(col("year") % 5 != 0, col("literacy_rate"))
    )
    assert to_indexed_pandas(imputation.impute_literacy(masked_df))["estimate"].equals(
        imputed["estimate"]
    )
    holdout = imputed[imputed["held_out"]]
    train_median = imputed.loc[~imputed["held_out"], "literacy_rate"].median()
    mae, baseline_mae = (
        (holdout["literacy_rate"] - prediction).abs().mean()
        for prediction in (holdout["estimate"], train_median)
    )
    assert mae < 0.5 * baseline_mae


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_root, awkward_dir
):
    for input_dir in (str(data_root / "sf0.1"), awkward_dir):
        actual = to_indexed_pandas(
            distribution_plans.approx_indicator_quantiles(spark, input_dir),
            ["indicator_name", "year"],
        )
        groups = first_figures(input_dir).stack().groupby(["indicator_name", "year"])
        assert actual["countries"].to_dict() == groups.size().to_dict()
        for key, values in groups:
            for name, quantile in distributions.BENCHMARK_QUANTILES.items():
                estimate = actual.at[key, name]
                assert (values == estimate).any()
                assert (values < estimate).sum() <= (quantile + 0.01) * len(values) + 1
                assert (values <= estimate).sum() >= (quantile - 0.01) * len(values) - 1


def test_country_counts_are_exact_at_low_cardinality(spark, any_dir):
    pdf = pd.read_parquet(f"{any_dir}/observations.parquet")
    pdf = pdf[np.isfinite(pdf["value"])].assign(
        month=pdf["fetched_at"].map(lambda timestamp: timestamp.date().replace(day=1))
    )
    expected, seen = [], {}
    for (indicator_code, month), country_codes in pdf.groupby(
        ["indicator_code", "month"]
    )["country_code"]:
        seen[indicator_code] = seen.get(indicator_code, set()) | set(country_codes)
        expected.append(
            (
                indicator_code,
                month,
                len(country_codes),
                country_codes.nunique(),
                len(seen[indicator_code]),
            )
        )
    assert (
        rows_of(distribution_plans.approx_reporting_countries(spark, any_dir))
        == expected
    )


def test_high_cardinality_country_counts_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    months_df = building.table(
        spark,
        "observations",
        [make_observation(n, 1.0, fetched_at=at(n * 3e6)) for n in (0, 1)],
    )
    country_id = explode(sequence(col("seq") * 30_000, col("seq") * 30_000 + 59_999))
    df = months_df.withColumn("number", country_id).withColumn(
        "country_code", col("number").cast("string")
    )
    counts, counts_with_duplicates = (
        rows_of(
            distributions.estimate_reporting_countries(
                distributions.build_monthly_sketches(input_df)
            ),
            "countries_to_date",
            "countries",
        )
        for input_df in (df, df.union(df).repartition(5))
    )
    assert counts == counts_with_duplicates
    assert_allclose(counts, [(60_000, 60_000), (90_000, 60_000)], rtol=0.05)
