"""Executive briefs: short text summaries of each country's most notable findings."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    format_number,
    format_string,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    trim,
    try_divide,
    when,
)

from yearbook.functions.numeric import median_of_sorted, round_for_comparison
from yearbook.functions.years import year_window
from yearbook.model import NO_BLOC
from yearbook.operators.figures import with_bloc
from yearbook.operators.groups import with_group_stats
from yearbook.storage import materialize


class Topic(NamedTuple):
    """A brief topic. ``figure`` is the SQL expression for its yearly value; ``notable`` is the minimum difference to report."""

    label: str
    figure: str
    unit: str
    notable: float
    higher_is_better: bool = True


TOPICS = (
    Topic("real growth", "gdp_growth_pct", "%", 1.5),
    Topic("inflation", "inflation_pct", "%", 3, higher_is_better=False),
    Topic("unemployment", "unemployment_pct", "%", 2.5, higher_is_better=False),
    Topic("government debt", "debt_pct_gdp", "% of GDP", 15, higher_is_better=False),
    Topic(
        "foreign investment",
        "if(gdp_usd > 0, 100 * fdi_inflows_usd / gdp_usd, null)",
        "% of GDP",
        1.5,
    ),
    Topic(
        "the trade balance",
        "if(gdp_usd > 0, 100 * (exports_usd - imports_usd) / gdp_usd, null)",
        "% of GDP",
        4,
    ),
    Topic("life expectancy", "life_expectancy", " years", 3),
    Topic("internet use", "internet_users_pct", "% of people", 20),
)

# Number of reported values used for the recent level, and for the level on each side of a turning point.
RECENT_WINDOW_SIZE = 5
TURNING_POINT_WINDOW_SIZE = 3

COMPARISON_TEMPLATE = "%s was %s in the years to %d, against %s for %s"
TURNING_POINT_TEMPLATE = "%s %s from %s to %s around %d"


def build_insight_briefs(
    panel_df: DataFrame,
    countries_df: DataFrame,
    topics: Sequence[Topic] = TOPICS,
    max_per_category: int = 2,
) -> DataFrame:
    """Return one row per country with its top strengths, weaknesses and turning points, and the brief text.

    A strength or weakness is a gap between the country's level in its last reported years and the mean of
    its bloc peers in those same years. A country without a bloc, or whose peers lack most of those years, is
    benchmarked against the rest of the world. A turning point is the year with a topic's largest level shift.
    Levels are medians over years, so that a single data entry error does not produce a finding, and gaps are
    normalised by their topic's ``notable`` threshold.
    """
    topic_values = array(*(expr(topic.figure) for topic in topics)).alias("values")
    yearly_df = materialize(
        with_bloc(panel_df.select("country_code", "year", topic_values), countries_df)
    )
    figures_df = yearly_df.select(
        "country_code", "bloc", "year", posexplode("values").alias("topic", "value")
    ).dropna()
    topic = inline(F.slice(_topic_lookup_array(topics), col("topic") + 1, 1))
    benchmarked_df = _with_benchmark(
        _summarise_topics(_with_leave_one_out_means(figures_df))
    ).select("*", topic)
    all_countries_df = (
        panel_df.select("country_code")
        .distinct()
        .join(countries_df, "country_code", "left")
        .select(
            "country_code",
            coalesce("country_name", "country_code").alias("country_name"),
            "bloc",
        )
        .fillna({"bloc": NO_BLOC})
    )
    return _format_briefs(
        all_countries_df.join(
            _select_top_findings(benchmarked_df, max_per_category),
            "country_code",
            "left",
        )
    )


def _select_top_findings(benchmarked_df: DataFrame, max_per_category: int) -> DataFrame:
    """Return each country's top findings per category as sentences, ordered by descending score."""

    def format_value(name: str) -> Column:
        return concat(format_number(F.round(name, 1), 1), "unit")

    def top_sentences(score: Column, sentence: Column) -> Column:
        candidates = collect_list(
            when(score >= 1, struct(-score, sentence.alias("sentence")))
        )
        return F.slice(sort_array(candidates), 1, max_per_category)["sentence"]

    benchmark_score = round_for_comparison(
        (col("level") - col("benchmark")) / col("notable")
    ) * col("sign")
    shift = col("turn.after") - col("turn.before")
    verb = when(shift > 0, "rose").otherwise("fell")
    comparison_text = format_string(
        COMPARISON_TEMPLATE,
        "label",
        format_value("level"),
        "as_of",
        format_value("benchmark"),
        "compared_with",
    )
    turning_point_text = format_string(
        TURNING_POINT_TEMPLATE,
        "label",
        verb,
        format_value("turn.before"),
        format_value("turn.after"),
        "turn.year",
    )
    return benchmarked_df.groupBy("country_code").agg(
        top_sentences(benchmark_score, comparison_text).alias("strengths"),
        top_sentences(-benchmark_score, comparison_text).alias("weaknesses"),
        top_sentences(F.abs(shift) / col("notable"), turning_point_text).alias(
            "turning_points"
        ),
    )


def _topic_lookup_array(topics: Sequence[Topic]) -> Column:
    def to_struct(topic: Topic) -> Column:
        sign = 1 if topic.higher_is_better else -1
        fields = {
            "label": topic.label,
            "unit": topic.unit,
            "notable": float(topic.notable),
            "sign": sign,
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    return array(*map(to_struct, topics))


def _with_leave_one_out_means(figures_df: DataFrame) -> DataFrame:
    """Add ``bloc_mean`` and ``world_mean``: the mean of the other countries in the same year, or null if none report."""
    for scope, group_keys in (
        ("bloc", ["bloc", "topic", "year"]),
        ("world", ["topic", "year"]),
    ):
        group_aggs = {"total": (F.sum, "value"), "reporting": (F.sum, lit(1))}
        mean = try_divide(col("total") - col("value"), col("reporting") - 1)
        figures_df = (
            with_group_stats(figures_df, group_keys, group_aggs)
            .withColumn(f"{scope}_mean", mean)
            .drop(*group_aggs)
        )
    return figures_df.withColumn(
        "bloc_mean", when(col("bloc") != NO_BLOC, col("bloc_mean"))
    )


def _summarise_topics(figures_df: DataFrame) -> DataFrame:
    """Aggregate each country and topic into ``recent`` (values with bloc and world means) and ``turn`` (largest level shift)."""
    series_window = year_window("country_code", "topic")

    def sorted_window_values(start_offset: int, end_offset: int) -> Column:
        return sort_array(
            array(
                *(
                    lead("value", offset).over(series_window)
                    for offset in range(start_offset, end_offset + 1)
                )
            )
        )

    def median_if_complete(array_col: str) -> Column:
        """Return the median, or null for an incomplete window at either end of a series (nulls sort first)."""
        return when(isnotnull(col(array_col)[0]), median_of_sorted(array_col))

    windowed_df = figures_df.withColumns(
        {
            "before": sorted_window_values(-TURNING_POINT_WINDOW_SIZE, -1),
            "after": sorted_window_values(0, TURNING_POINT_WINDOW_SIZE - 1),
            "is_recent": lead("year", RECENT_WINDOW_SIZE).over(series_window).isNull(),
            "step": F.abs(col("value") - lag("value").over(series_window)),
        }
    )
    medians_df = windowed_df.withColumns(
        {"before": median_if_complete("before"), "after": median_if_complete("after")}
    )
    # A step change gives the same median shift in several adjacent years, so break ties by the largest step.
    shift = F.abs(col("after") - col("before"))
    turning_point = when(
        shift.isNotNull(),
        struct(shift.alias("shift"), "step", "year", "before", "after"),
    )
    recent_values = collect_list(
        when(col("is_recent"), struct("year", "value", "bloc_mean", "world_mean"))
    )
    return medians_df.groupBy("country_code", "topic").agg(
        recent_values.alias("recent"), F.max(turning_point).alias("turn")
    )


def _with_benchmark(summaries_df: DataFrame) -> DataFrame:
    """Add the country's ``level`` and its ``benchmark``, computed over the recent years in which both are available."""

    def comparable_entries(mean_field: str) -> Column:
        return F.filter("recent", lambda entry: entry[mean_field].isNotNull())

    def build_comparison(mean_field: str, benchmark_label: str) -> Column:
        entries = comparable_entries(mean_field)
        return struct(
            median_of_sorted(sort_array(entries["value"])).alias("level"),
            round_for_comparison(
                median_of_sorted(sort_array(entries[mean_field]))
            ).alias("benchmark"),
            array_max(entries["year"]).alias("as_of"),
            lit(benchmark_label).alias("compared_with"),
        )

    has_peer_coverage = 2 * size(comparable_entries("bloc_mean")) >= size("recent")
    peer_comparison = build_comparison("bloc_mean", "its peers")
    world_comparison = build_comparison("world_mean", "the rest of the world")
    return summaries_df.select(
        "*",
        inline(
            array(when(has_peer_coverage, peer_comparison).otherwise(world_comparison))
        ),
    )


def _format_briefs(findings_df: DataFrame) -> DataFrame:
    headings = {
        "strengths": "Strengths",
        "weaknesses": "Weaknesses",
        "turning_points": "Turning points",
    }
    sections_df = findings_df.withColumns(
        {category: nullif(array_join(category, "; "), lit("")) for category in headings}
    )
    body = concat_ws(
        " ",
        *(
            concat(lit(f"{heading}: "), category, lit("."))
            for category, heading in headings.items()
        ),
    )
    text = when(body != "", body).otherwise("Nothing in its figures stands out.")
    brief = format_string("%s. %s", trim("country_name"), text)
    return sections_df.select(
        "country_code", "country_name", "bloc", *headings, brief.alias("brief")
    )
