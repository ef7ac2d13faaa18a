"""Operator tests covering worked examples and parameters that the built-in jobs leave at their defaults."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests import building
from tests.building import make_observation, make_panel, rows_of
from yearbook.model import Period
from yearbook.operators import blocs, dashboard, quality, rankings, scores, trends
from yearbook.operators import panel as shaping
from yearbook.operators.briefs import build_insight_briefs
from yearbook.operators.figures import unpivot_panel, stored_figures
from yearbook.plans.dashboard import country_insight_briefs
from yearbook.sources.catalog import IndicatorCatalog
from yearbook.sources.tables import TableDirectory

# Published data for five large economies. GDP is in trillions, trade is in billions, and 0 means missing.
PUBLISHED_MEASURES = (
    "gdp_usd life_expectancy exports_usd imports_usd unemployment_pct debt_pct_gdp"
)
PUBLISHED_ROWS = [
    ("BRA", 2000, 0.66, 69.6),
    ("BRA", 2024, 2.19, 76.0, 392.1, 385.7, 6.8, 81.9),
    ("CHN", 2000, 1.22, 72.3),
    ("CHN", 2024, 18.74, 78.0, 3753.1, 3219.3, 4.59, 0),
    ("IND", 2000, 0.47, 62.7),
    ("IND", 2024, 3.91, 72.2, 827.4, 918.3, 4.17, 0),
    ("RUS", 2000, 0.26, 65.5),
    ("RUS", 2024, 2.17, 73.4, 476.4, 382.4, 2.43, 18.0),
    ("ZAF", 2000, 0.15, 58.4),
    ("ZAF", 2024, 0.4, 66.3, 127.5, 119.8, 32.28, 0),
]


@pytest.fixture
def published(spark):
    return shaping.restore_missing(
        make_panel(spark, PUBLISHED_MEASURES, PUBLISHED_ROWS), ["debt_pct_gdp"]
    )


def approx_published(value):
    return pytest.approx(value, abs=0.05)


def test_growth_and_shares_match_published_data(published):
    assert rows_of(
        blocs.compute_bloc_growth(published),
        "first_gdp_usd",
        "last_gdp_usd",
        "growth_pct",
    ) == [approx_published((2.76, 27.41, 893.1))]
    growth = dict(
        rows_of(
            trends.compute_period_growth(unpivot_panel(published, ["gdp_usd"])),
            "country_code",
            "growth_pct",
        )
    )
    assert growth == approx_published(
        {"BRA": 231.8, "CHN": 1436.1, "IND": 731.9, "RUS": 734.6, "ZAF": 166.7}
    )
    leader_df = blocs.bloc_share(published).filter("year = 2024 AND rank = 1")
    assert rows_of(leader_df, "country_code", "share_pct") == [
        ("CHN", approx_published(68.37))
    ]


def test_rankings_match_published_data(spark, published):
    balances = rows_of(
        rankings.rank_by_trade_balance(published),
        "balance_rank",
        "country_code",
        "balance_usd",
    )
    assert (balances[0], balances[-1]) == (
        (1, "CHN", approx_published(533.8)),
        (5, "IND", approx_published(-90.9)),
    )
    gains_df = rankings.rank_by_period_change(
        unpivot_panel(published, ["life_expectancy"])
    )
    assert rows_of(gains_df, "gain_rank", "country_code") == [
        (1, "IND"),
        (2, "RUS"),
        (2, "ZAF"),
        (4, "BRA"),
        (5, "CHN"),
    ]
    countries_df = building.countries(
        spark, **{row[0]: row[0] for row in PUBLISHED_ROWS}
    )
    latest_df = rankings.rank_by_latest_value(
        published, countries_df, ["unemployment_pct", "debt_pct_gdp"]
    )
    assert rows_of(
        latest_df.filter("1 IN (low_rank, high_rank)"),
        "indicator_name",
        "low_rank",
        "country_code",
    ) == [
        ("debt_pct_gdp", 1, "RUS"),
        ("debt_pct_gdp", 2, "BRA"),
        ("unemployment_pct", 1, "RUS"),
        ("unemployment_pct", 5, "ZAF"),
    ]


cell_strategy = st.tuples(
    st.sampled_from(["AA", "aa"]),
    st.integers(2023, 2025),
    st.sampled_from(["gdp_usd", "population"]),
    st.sampled_from([None, math.nan, 0.0, -1.0, 7.0, math.inf]),
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(cell_strategy, min_size=5, max_size=30), st.randoms(), st.integers(1, 5)
)
def test_pivot_keeps_first_value_regardless_of_order_and_partitioning(
    spark, cells, rng, num_partitions
):
    rows, first_values = [], {}
    for seq, (code, year, name, value) in enumerate(cells):
        rows.append(
            make_observation(
                seq, value, country_code=code, year=year, indicator_name=name
            )
        )
        if value is not None and not math.isnan(value) and year <= 2024:
            first_values.setdefault((code, year, name), value)
    rng.shuffle(rows)
    pivoted_df = shaping.pivot_panel(
        building.table(spark, "observations", rows).repartition(num_partitions)
    )
    assert rows_of(unpivot_panel(pivoted_df)) == sorted(
        (*key, value) for key, value in first_values.items()
    )


def test_scope_filter_distinguishes_unset_from_empty_selection(spark):
    observations_df = building.table(
        spark,
        "observations",
        [
            make_observation(1, 1.0),
            make_observation(2, 1.0, indicator_code="X", year=1990),
        ],
    )
    assert shaping.filter_by_scope(observations_df).count() == 2
    assert shaping.filter_by_scope(observations_df, country_codes=[]).count() == 0
    assert rows_of(
        shaping.filter_by_scope(observations_df, ["AA"], ["X"], Period(1990, 1990)),
        "seq",
    ) == [(2,)]


def test_missing_year_breaks_streaks_and_year_over_year_change(spark):
    panel_df = make_panel(
        spark,
        "exports_usd imports_usd",
        [("A", 2000, 1, 2), ("A", 2001, 2, 3), ("A", 2003, 4, 5)],
    )
    assert rows_of(trends.deficit_streaks(panel_df)) == [("A", 3, 3, 2, 2000, True)]
    assert rows_of(
        trends.compute_yearly_trend(panel_df, "exports_usd"),
        "year",
        "change_pct",
        "index",
    ) == [
        (2000, None, 100),
        (2001, 100, 200),
        (2003, None, 400),
    ]


def test_shock_impact_accepts_custom_shock_year(spark):
    rows = [
        ("A", 2008, 100, 3),
        ("A", 2009, 75, -5),
        ("A", 2010, 99, 4),
        ("A", 2012, 100, 1),
    ]
    assert rows_of(
        trends.compute_shock_impact(
            make_panel(spark, "gdp_usd gdp_growth_pct", rows), 2009
        )
    ) == [("A", -8, -25, 2012)]


def test_rankings_can_be_computed_as_of_earlier_year(spark):
    panel_df = make_panel(
        spark,
        "exports_usd imports_usd",
        [("A", 2000, 1, 2), ("A", 2001, 9, 3), ("B", 2000, 4, 2)],
    )
    assert rows_of(
        rankings.rank_by_trade_balance(panel_df, year=2000),
        "country_code",
        "balance_rank",
    ) == [("A", 2), ("B", 1)]
    latest_df = rankings.rank_by_latest_value(
        panel_df, building.countries(spark, A="A", B="B"), ["exports_usd"], as_of=2000
    )
    assert rows_of(latest_df, "country_code", "high_rank") == [("A", 2), ("B", 1)]


def test_investor_score_applies_custom_weights_and_rejects_unknown_keys(spark):
    measures = "gdp_growth_pct inflation_pct fdi_inflows_usd gdp_usd unemployment_pct debt_pct_gdp"
    panel_df = make_panel(
        spark, measures, [("Fast", 2020, 9, 30), ("Calm", 2020, 1, 2)]
    )
    scored_df = scores.investor_score(panel_df, weights={"growth": 3})
    assert rows_of(scored_df, "score_rank", "country_code", "score") == [
        (1, "Fast", 0.75),
        (2, "Calm", 0.25),
    ]
    with pytest.raises(ValueError, match="grwoth"):
        scores.investor_score(panel_df, weights={"grwoth": 3})


def test_dashboard_filters_apply_to_bloc_rows(spark):
    rows = [
        ("A", 2020, 3, 1, 8),
        ("B", 2020, 5, None, 100),
        ("C", 2020, 7, 7, 7),
        ("A", 2021, 1, 1, 1),
    ]
    kpis_df = dashboard.trade_kpis(
        make_panel(spark, "exports_usd imports_usd gdp_usd", rows),
        None,
        ["A", "B"],
        Period(2020, 2020),
    )
    assert rows_of(kpis_df.filter("row_level = 'bloc'")) == [
        ("bloc", "none", 2020, "none", 2, 8, 1, 2, 50)
    ]


def test_finds_coverage_gaps_in_period_longer_than_64_years(spark):
    observations_df = building.table(
        spark,
        "observations",
        [make_observation(year, 0.0, year=year) for year in (1900, 1963, 1964, 2030)],
    )
    catalog = IndicatorCatalog.load(building.indicators(spark, GDP="gdp_usd"))
    gaps_df = quality.find_coverage_gaps(
        observations_df,
        building.countries(spark, AA="Aland"),
        catalog,
        Period(1900, 2031),
    )
    assert rows_of(gaps_df, "gap_start", "gap_end", "gap_kind") == [
        (1901, 1962, "inner"),
        (1965, 2029, "inner"),
        (2031, 2031, "trailing"),
    ]
    assert rows_of(quality.profile_panel(observations_df, Period(1900, 2031))) == [
        (1, 1, 1900, 2030, 4, 4)
    ]


def test_brief_reports_sustained_differences_and_ignores_entry_errors(spark):
    def make_row(code, year, **overrides):
        return {
            "country_code": code,
            "year": year,
            "gdp_growth_pct": 2.0,
            "unemployment_pct": 5.0,
            **overrides,
        }

    years = range(2010, 2025)
    panel_rows = [
        *(
            make_row(
                "A",
                year,
                gdp_growth_pct=4.0,
                unemployment_pct=9.0 if year >= 2016 else 5.0,
            )
            for year in years
        ),
        *(
            make_row("B", year, unemployment_pct=50.0 if year == 2022 else 5.0)
            for year in years
        ),
        *(make_row("C", year) for year in years),
    ]
    figures_df = stored_figures(building.table(spark, "stored_panel", panel_rows))
    countries_df = building.countries(spark, A="Aland", B="Bland", C="C").withColumn(
        "bloc", lit("North")
    )
    assert rows_of(build_insight_briefs(figures_df, countries_df), "brief") == [
        (
            "Aland. Strengths: real growth was 4.0% in the years to 2024, against 2.0% for its peers."
            " Weaknesses: unemployment was 9.0% in the years to 2024, against 5.0% for its peers."
            " Turning points: unemployment rose from 5.0% to 9.0% around 2016.",
        ),
        ("Bland. Nothing in its figures stands out.",),
        ("C. Nothing in its figures stands out.",),
    ]


def test_brief_compares_matching_years_and_falls_back_to_world_without_bloc(spark):
    def make_series(code, years, share_fn):
        return [
            {"country_code": code, "year": year, "internet_users_pct": share_fn(year)}
            for year in years
        ]

    def baseline_share(year):
        return 2.0 + 3.5 * (year - 2000)

    panel_rows = [
        *make_series("Early", range(2000, 2003), baseline_share),
        *make_series("Peer", range(2000, 2025), baseline_share),
        *make_series("Alone", range(2020, 2025), lambda year: 9.0),
        *make_series("Apart", range(2020, 2025), lambda year: 9.0),
    ]
    country_rows = [
        {"country_code": code, "bloc": bloc}
        for code, bloc in [("Early", "A"), ("Peer", "A"), ("Alone", None)]
    ]
    briefs_df = build_insight_briefs(
        stored_figures(building.table(spark, "stored_panel", panel_rows)),
        building.table(spark, "countries", country_rows),
    )
    weakness = "internet use was 9.0% of people in the years to 2024, against 44.0% of people for the rest of the world"
    assert rows_of(briefs_df, "country_code", "strengths", "weaknesses") == [
        ("Alone", None, weakness),
        ("Apart", None, weakness),
        ("Early", None, None),
        ("Peer", weakness.replace("was 9.0", "was 79.0").replace("44.0", "9.0"), None),
    ]


def test_every_stored_country_gets_one_brief(spark, any_dir):
    briefs_df = country_insight_briefs(spark, any_dir).filter("length(brief) > 0")
    assert rows_of(briefs_df, "country_code") == rows_of(
        TableDirectory(spark, any_dir).stored_panel.select("country_code").distinct()
    )


def test_suggests_fixes_for_entry_errors_but_not_level_shifts(spark):
    values = [100, 1020, 104, 106, -108, 110, 112, 1100, 1120]
    figures_df = unpivot_panel(
        make_panel(
            spark, "population", [("A", 2000 + n, x) for n, x in enumerate(values)]
        ),
        ["population"],
    )
    assert rows_of(
        quality.suggest_entry_error_fixes(figures_df), "year", "slip", "repaired_value"
    ) == [
        (2001, "ten_times_too_large", 102),
        (2004, "wrong_sign", 108),
    ]


def test_detects_entry_errors_at_series_boundaries_and_next_to_gaps(spark):
    series = {
        "Ends": {2000: 1000, 2001: 102, 2002: 104, 2003: 106, 2004: 108, 2005: 11},
        "Gaps": {2000: 96, 2001: 100, 2004: 1200, 2009: 140, 2010: 144},
        "Steep": {2000: 4, 2001: 5, 2002: -20, 2003: 90, 2004: 99},
        "Short": {2000: 10, 2001: 100},
    }
    panel_df = make_panel(
        spark,
        "population",
        [(code, *point) for code in series for point in series[code].items()],
    )
    fixes_df = quality.suggest_entry_error_fixes(
        unpivot_panel(panel_df, ["population"])
    )
    assert rows_of(fixes_df, "country_code", "year", "repaired_value") == [
        ("Ends", 2000, 100),
        ("Ends", 2005, 110),
        ("Gaps", 2004, 120),
        ("Steep", 2002, 20),
    ]


def test_adoption_milestone_requires_confirming_year(spark):
    series = {"Slip": [7, 7.5, 8, 85], "Real": [8, 90, 9, 12, 55, 60, 76]}
    panel_df = make_panel(
        spark,
        "online",
        [(code, *point) for code in series for point in enumerate(series[code], 2000)],
    )
    assert rows_of(trends.find_adoption_milestones(panel_df, "online")) == [
        ("Real", 2000, 76, 2003, 2004, None),
        ("Slip", 2000, 85, None, None, None),
    ]


@pytest.mark.parametrize("size", [1e9, 1e17, 1e30])
def test_growth_synchrony_is_null_for_constant_peer_despite_large_values(spark, size):
    rows = [
        row
        for year in range(1, 8)
        for row in (("Huge", year, size * 1.37**year), ("Flat", year, 2.1))
    ]
    countries_df = building.countries(spark, Huge="Huge", Flat="Flat").withColumn(
        "bloc", lit("North")
    )
    synchrony_df = blocs.compute_growth_synchrony(
        make_panel(spark, "gdp_growth_pct", rows), countries_df
    )
    assert (
        rows_of(synchrony_df, "points", "correlation", "sensitivity")
        == [(7, None, None)] * 2
    )
