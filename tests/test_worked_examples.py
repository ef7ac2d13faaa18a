"""Test each job against hand-calculated results, using synthetic inputs with ties, gaps and nulls."""

from __future__ import annotations

import datetime

import pytest

from tests import building
from tests.building import at, make_observation, make_panel, rows_of
from yearbook.operators import (
    blocs,
    dashboard,
    findings,
    quality,
    rankings,
    revisions,
    scopes,
    scores,
    trends,
)
from yearbook.operators.figures import (
    first_figures,
    first_series,
    unpivot_panel,
    stored_figures,
)


def make_gdp_observations(spark, **series):
    """Build GDP observations from a year-to-value mapping for each country."""
    records = [
        (code, year, value)
        for code, values in series.items()
        for year, value in values.items()
    ]
    rows = [
        make_observation(seq, value, country_code=code, year=year)
        for seq, (code, year, value) in enumerate(records)
    ]
    return building.table(spark, "observations", rows)


def stored(spark, measures, rows):
    """Build stored panel figures from rows of country code, year and the space-separated ``measures``."""
    columns = ["country_code", "year", *measures.split()]
    return stored_figures(
        building.table(spark, "stored_panel", [dict(zip(columns, row)) for row in rows])
    )


def make_countries(spark, column, **values):
    return building.table(
        spark,
        "countries",
        [{"country_code": code, column: value} for code, value in values.items()],
    )


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


def test_trend_slope(spark):
    observations_df = make_gdp_observations(
        spark,
        Gap={2000: 1, 2001: 3, 2002: None, 2005: 11},
        Down={2000: 4, 2001: 0, 2002: 2},
        Flat={2000: 7e15, 2009: 7e15},
        Lone={2000: 5, 2001: None},
    )
    assert rows_of(
        trends.trend_slope(first_series(observations_df)).drop("indicator_name")
    ) == [
        ("Down", 3, -1, "falling"),
        ("Flat", 2, 0, "flat"),
        ("Gap", 3, 2, "rising"),
        ("Lone", 1, None, None),
    ]


def test_stability_stats(spark):
    observations_df = make_gdp_observations(
        spark,
        Gap={2000: 0, 2001: 0, 2002: None, 2007: 0, 2008: 8},
        Lone={2000: -3},
        Empty={2000: None},
    )
    assert rows_of(
        trends.compute_stability_stats(first_figures(observations_df)).drop(
            "indicator_name"
        )
    ) == [
        ("Gap", 4, 2, 4, 0, 8),
        ("Lone", 1, -3, None, -3, -3),
    ]


@pytest.mark.parametrize("top", [3, None])
def test_cumulative_ranking(spark, top):
    rows = [
        ("A", 2000, 50),
        ("A", 2001, None),
        ("A", 2009, -20),
        ("B", 2000, 20),
        ("C", 2000, 10.25),
        ("D", 2003, 10),
    ]
    inflows_df = make_panel(spark, "fdi", [*rows, ("E", 2000, 9), ("F", 2000, None)])
    ranked_df = rankings.rank_by_cumulative_total(inflows_df, None, "fdi", top)
    expected_top = [
        ("A", 30, 2, 1),
        ("B", 20, 1, 2),
        ("C", 10.25, 1, 3),
        ("D", 10, 1, 3),
    ]
    assert rows_of(ranked_df.drop("bloc")) == (
        expected_top if top else [*expected_top, ("E", 9, 1, 5)]
    )


def test_growth_ranking(spark):
    rows = [
        *[("A", 2000, 10, 8), ("A", 2010, 30, 2), ("A", 2011, None, None)],
        *[("B", 2004, None, 1), ("B", 2005, 1, 3), ("B", 2006, 3, None)],
        *[("C", 2000, 5, None), ("D", 2000, -1, 5), ("D", 2001, 4, 5)],
    ]
    assert rows_of(
        rankings.growth_ranking(make_panel(spark, "gdp_usd gdp_growth_pct", rows)).drop(
            "bloc"
        )
    ) == [
        ("A", 200, 5, 2, 1, 1, 3),
        ("B", 200, 2, 3, 1, 3, 2),
        ("C", 0, None, None, 3, None, None),
        ("D", None, 5, 5, None, 1, 1),
    ]


def test_peak_decline(spark):
    rows = [
        ("A", 2001, 80),
        ("A", 2008, 80),
        ("A", 2020, -20),
        ("A", 2021, None),
        ("B", 2000, -1),
        ("B", 2001, -4),
    ]
    assert rows_of(
        trends.compute_peak_decline(
            make_panel(spark, "fdi_inflows_usd", [*rows, ("C", 2000, None)])
        )
    ) == [
        ("A", 2001, 80, 2020, -20, 100, 125),
        ("B", 2000, -1, 2001, -4, 3, None),
    ]


def test_fiscal_health_ranking(spark):
    rows = [
        *[("A", 2000, 60, 10), ("A", 2015, 40, None), ("A", 2020, None, 12)],
        *[
            ("B", 2010, 40, None),
            ("C", 2012, 40, 9),
            ("D", 2000, 41, 9),
            ("E", 2000, None, 30),
        ],
    ]
    assert rows_of(
        rankings.rank_by_fiscal_health(
            make_panel(spark, "debt_pct_gdp govt_expenditure_pct_gdp", rows)
        )
    ) == [
        ("A", "none", 2015, 40, -20, 12, 1),
        ("B", "none", 2010, 40, 0, None, 2),
        ("C", "none", 2012, 40, 0, 9, 2),
        ("D", "none", 2000, 41, 0, 9, 4),
        ("E", "none", None, None, None, 30, None),
    ]


def test_growth_potential(spark):
    rows = [
        *[
            ("A", 2014, 99, 99, 99, 1),
            ("A", 2015, 2, 1, 4, 100),
            ("A", 2024, 6, None, None, 100),
        ],
        *[
            ("B", 2020, 0, 1, 1, 50),
            ("C", 2020, 2, None, 5, 0),
            ("D", 2020, None, 1),
            ("E", 2014, 5),
        ],
    ]
    scored_df = scores.growth_potential(
        make_panel(
            spark, "gdp_growth_pct population_growth_pct fdi_inflows_usd gdp_usd", rows
        )
    )
    expected = approx_rows(
        ("A", 3, 2.5 / 3, 1), ("B", 3, 0.5 / 3, 4), ("C", 1, 0.5, 2), ("D", 1, 0.5, 2)
    )
    assert rows_of(scored_df.drop("bloc")) == expected


def test_peer_comparison(spark):
    panel_df = make_panel(
        spark,
        "x",
        [
            ("A", 2024, 7),
            ("B", 2024, 7),
            ("C", 2024, 1),
            ("D", 2023, 9),
            ("E", 2024, 3),
        ],
    )
    countries_df = make_countries(spark, "bloc", A="N", B="N", C="N", D="N", E=None)
    assert rows_of(
        blocs.compare_with_peers(unpivot_panel(panel_df, ["x"]), countries_df).drop(
            "indicator_name"
        )
    ) == [
        ("A", "N", 7, 3, 5, 2, 1),
        ("B", "N", 7, 3, 5, 2, 1),
        ("C", "N", 1, 3, 5, -4, 3),
        ("E", "none", 3, 1, 3, 0, 1),
    ]


def test_overview_kpis(spark):
    rows = [("A", 2020, 300, 10, 2, 8, 5)] * 2 + [
        ("B", 2020, 100, 0, 6, None, -1),
        ("C", 2020, 0, 40, 9, 9, 0),
    ]
    panel_df = stored(
        spark, "gdp_usd population gdp_growth_pct inflation_pct fdi_inflows_usd", rows
    )
    assert rows_of(dashboard.overview_kpis(panel_df).drop("year", "bloc")) == [
        ("bloc", "none", 3, 400, 4, 30, 3, 8),
        ("country", "A", 1, 300, 5, 30, 2, 8),
        ("country", "B", 1, 100, -1, None, 6, None),
        ("country", "C", 1, None, None, None, None, None),
    ]


def test_people_kpis(spark):
    rows = [
        ("A", 2020, 30, 80, 50, 4),
        ("B", 2020, 10, 60, 0, 4),
        ("C", 2020, None, 20, 20, 20),
        ("C", 2022, 5, 70),
    ]
    kpis_df = dashboard.people_kpis(
        stored(
            spark,
            "population life_expectancy internet_users_pct unemployment_pct",
            rows,
        )
    )
    assert rows_of(
        kpis_df.filter("row_level = 'bloc'").drop("row_level", "entity", "bloc")
    ) == [
        (2020, 3, 40, 75, 50, 4),
        (2022, 1, 5, 70, None, None),
    ]


def test_kpi_cube(spark):
    rows = [
        ("A", 2020, 1, 2),
        ("B", 2020, 2, 2),
        ("C", 2020, 4, 9),
        ("D", 2020, 0, 5),
        ("E", 2020, None, 0),
    ]
    countries_df = make_countries(
        spark, "world_region", A="North", B="North", C="North", D=None
    )
    assert rows_of(
        dashboard.kpi_cube(
            stored(spark, "gdp_usd gdp_growth_pct", rows), countries_df
        ).drop("year")
    ) == [
        ("both", "North", "unknown", 3, 7, None, 2),
        ("both", "unknown", "unknown", 2, None, None, 5),
        ("income", "all", "unknown", 5, 7, None, 3.5),
        ("region", "North", "all", 3, 7, None, 2),
        ("region", "unknown", "all", 2, None, None, 5),
        ("world", "all", "all", 5, 7, None, 3.5),
    ]


def test_investor_shortlists(spark):
    rows = [
        ("A", 2020, 9, 1),
        ("B", 2020, 9, 5),
        ("C", 2019, 99, 1),
        ("C", 2022, 5, 3),
        ("D", 2020, 5),
        ("E", 2020, 1),
    ]
    scope = {
        "scope_id": 1,
        "country_codes": [*"AABCDE", None],
        "start_year": 2020,
        "weights": {"growth": 3.0},
    }
    panel_df = stored(spark, "gdp_growth_pct inflation_pct", rows)
    assert rows_of(
        scopes.build_investor_shortlists(
            building.table(spark, "report_scopes", [scope]), panel_df
        )
    ) == [
        (1, "A", 1, 1),
        (1, "B", 0.75, 2),
        (1, "C", 0.5, 3),
        (1, "D", 0.5, 3),
    ]


def test_question_leaders(spark):
    rows = [
        ("A", 2000, 2, 30),
        ("A", 2024, 8, 0),
        ("B", 2024, 8, 50),
        ("C", 2010, 1, None),
        ("C", 2023, 9, None),
    ]
    assert rows_of(
        findings.find_question_leaders(
            stored(spark, "gdp_usd debt_pct_gdp", rows)
        ).drop("bloc")
    ) == [
        ("debt", "A", 30, 2),
        ("growth", "C", 800, 3),
        ("size", "A", 8, 2),
        ("size", "B", 8, 2),
    ]


def test_economic_problem_flags(spark):
    measures = "unemployment_pct fdi_inflows_usd exports_usd imports_usd debt_pct_gdp gdp_growth_pct"
    rows = [
        *[
            ("A", 2010, 5, 10, 1, 2, 40, 3),
            ("A", 2020, 20, 4, 9, 0, 41, -1),
            ("A", 2021, 0, 0, 0, 0, 0, 0),
        ],
        *[
            ("B", 2010, 30, 10, 1, 2, 40, -3),
            ("B", 2021, 19, 5, 2, 2, 40, -3),
            ("C", 2020),
        ],
    ]
    assert rows_of(findings.flag_economic_problems(stored(spark, measures, rows))) == [
        ("A", True, True, True, True, True, 5),
        ("B", False, False, False, False, None, 0),
        ("C", None, None, None, None, None, 0),
    ]


def test_panel_as_of(spark):
    seconds_per_day = 86_400
    fetches = [
        (1, 1.0, -1),
        (2, 2.0, -1),
        (9, 9.0, -seconds_per_day),
        (3, 3.0, 0),
        (4, None, 1),
        (5, 5.0, 2 * seconds_per_day),
    ]
    rows = [
        make_observation(seq, value, fetched_at=at(seconds))
        for seq, value, seconds in fetches
    ]
    dates = [
        building.BASE_TIMESTAMP.date() + datetime.timedelta(days)
        for days in (-1, 0, 1, 2)
    ]
    snapshots_df = revisions.panel_as_of(
        building.table(spark, "observations", rows), dates, ["gdp_usd", "population"]
    )
    expected = [(dates[1], 2, None), (dates[2], 3, None), (dates[3], 3, None)]
    assert rows_of(snapshots_df, "as_of", "gdp_usd", "population") == expected


def test_world_share(spark):
    rows = [
        ("A", 2020, 30, 1),
        ("B", 2020, 30, 1),
        ("C", 2020, 20, 6),
        ("D", 2020, 99, None),
        ("A", 2022, 5, 5),
    ]
    shares_df = blocs.compute_world_share(
        make_panel(spark, "gdp_usd population", rows),
        make_countries(spark, "bloc", A="N", B="N", D="N"),
    )
    assert rows_of(shares_df) == [
        ("N", 2020, 2, 2, 50, 75, 25),
        ("N", 2022, 1, 1, 100, 100, 100),
        ("none", 2020, 1, 1, 100, 25, 75),
    ]


def test_name_conflicts(spark):
    names = ["Aland", "ALAND", "Aland", "ALAND"]
    rows = [
        make_observation(seq, None, country_name=name) for seq, name in enumerate(names)
    ]
    unmatched_row = make_observation(9, 1.0, country_code="ZZ")
    conflicts_df = quality.find_name_conflicts(
        building.table(spark, "observations", [*rows, unmatched_row]),
        building.countries(spark, AA="Aland"),
    )
    assert rows_of(conflicts_df) == [("AA", "Aland", "ALAND", 2, at(1), at(3))]


def test_current_account_classification(spark):
    rows = [
        ("A", 2000, 6, 100),
        ("A", 2005, -2, None),
        ("A", 2006, None, 9),
        ("B", 2000, 1, 0),
        ("C", 2000, -4, 50),
    ]
    assert rows_of(
        trends.classify_current_accounts(
            make_panel(spark, "current_account_pct_gdp gdp_usd", rows)
        )
    ) == [
        ("A", 2, 1, 2, -2, 6, "lender"),
        ("B", 1, 0, 1, 1, None, "balanced"),
        ("C", 1, 1, -4, -4, -2, "borrower"),
    ]
