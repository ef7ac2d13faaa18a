"""Classify page captures against the blocklists and allowlists in effect at their fetch time.

Lists change over time as domains are sold, cleaned up or hijacked. Dated entries are converted to validity intervals,
and an as-of join matches each capture to the entries active when it was fetched. Only DataFrame functions are used.

An entry has ``list_name``, ``pattern``, ``action`` and the date ``effective_on``. A pattern is a domain (including its
subdomains) with an optional path prefix (including its subpaths): ``example.org`` or ``blog.example.org/ads``. A
``block`` or ``allow`` action applies from the start of that day in UTC until the same list's next entry for the
pattern; ``remove`` only closes the previous interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    date_from_unix_date,
    element_at,
    explode,
    flatten,
    floor,
    lag,
    lead,
    least,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    struct,
    transform,
    unix_seconds,
    when,
)

from yearbook.llm.columns import index_range, let, split_words
from yearbook.operators.groups import salted_join
from yearbook.storage import materialize

# In ascending priority, used to resolve entries with the same list, pattern and date.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = (
    r"^\s*+(?:[a-z][a-z0-9+.-]*://|//)?+"  # scheme
    r"(?:[^/?#]*@)?+"  # user
    r"(\[[0-9a-f:.]+\]|[^/?#:\s]++)"  # host
    r"(?::\d*+)?"  # port
    r"(?:(/[^?#\s]*+)|[?#]|\s*+$)"  # path
)
_NUMERIC_HOST_PATTERN = r"^(\[.*\]|[0-9.]+)$"
_SECONDS_PER_DAY = 86_400


def build_validity_intervals(entries_df: DataFrame) -> DataFrame:
    """Return ``list_name``, ``pattern``, ``action``, ``valid_from`` and ``valid_to`` (exclusive; null while active).

    Patterns are normalised like URLs. An entry that repeats the current action does not start a new interval.
    Entries without a date, a parseable pattern or a known action are dropped; those with a null list name are treated
    as a separate list. Entries are first deduplicated to one per day, which bounds the size of each window partition.
    """
    normalised_df = entries_df.select(
        "list_name",
        let(
            _parts("pattern"),
            lambda parts: _build_pattern(parts.labels, parts.segments),
        ).alias("pattern"),
        col("effective_on").cast("date").alias("valid_from"),
        array_position(lit(list(ACTIONS)), lower("action"))
        .cast("int")
        .alias("strength"),
    ).filter(
        (col("pattern") != "") & col("valid_from").isNotNull() & (col("strength") > 0)
    )
    action = element_at(lit(list(ACTIONS)), F.max("strength"))
    daily_df = normalised_df.groupBy("list_name", "pattern", "valid_from").agg(
        action.alias("action")
    )

    window = Window.partitionBy("list_name", "pattern").orderBy("valid_from")
    changes_df = daily_df.withColumn(
        "is_new", ~lag("action").over(window).eqNullSafe(col("action"))
    ).filter("is_new")
    valid_to = lead("valid_from").over(window).alias("valid_to")
    return changes_df.select(
        "list_name", "pattern", "action", "valid_from", valid_to
    ).filter(col("action") != "remove")


def classify_captures(captures_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Classify each distinct capture (``page_id``, ``url``, ``fetched_at``) against the list entries.

    Adds ``host``, ``kept``, ``reason`` and the matched ``list_name``, ``pattern``, ``valid_from`` and ``valid_to``.
    Active entries are ranked by longest domain, then longest path, then ``block`` before ``allow``, then list name.
    ``reason`` is ``blocked``, ``allowed`` or ``unlisted``. A capture that cannot be classified is not kept; its reason
    is ``invalid_url`` if no host can be parsed, or ``undated`` if it has no fetch time. A null ``page_id`` is treated
    like any other value. If there are no entries, all classifiable captures are unlisted.
    """
    intervals_df = materialize(
        build_validity_intervals(entries_df).withColumn(
            "depth", let(_parts("pattern"), _pattern_depth)
        )
    )
    max_labels, max_segments = intervals_df.agg(
        F.max("depth.labels"), F.max("depth.segments")
    ).first()
    capture = struct(
        "page_id", "url", col("fetched_at").cast("timestamp").alias("fetched_at")
    )
    parsed_df = captures_df.select(
        capture.alias("capture"), _parts("url").alias("parts")
    )

    candidates_df = parsed_df.select(
        "capture",
        explode(_candidate_patterns(max_labels or 0, max_segments or 0)).alias(
            "pattern"
        ),
    )
    fetch_date = date_from_unix_date(
        floor(unix_seconds("capture.fetched_at") / _SECONDS_PER_DAY).cast("int")
    )
    is_active = (col("valid_from") <= fetch_date) & coalesce(
        fetch_date < col("valid_to"), lit(True)
    )
    precedence = struct(
        -col("depth.labels"), -col("depth.segments"), col("action") != "block"
    )
    entry = struct(
        precedence.alias("precedence"),
        "list_name",
        "pattern",
        "action",
        "valid_from",
        "valid_to",
    )
    active_df = salted_join(candidates_df, intervals_df, ["pattern"], "capture").filter(
        is_active
    )

    matches_df = active_df.select("capture", entry.alias("entry")).unionByName(
        parsed_df.select("capture"), True
    )
    best_match_df = (
        matches_df.groupBy("capture")
        .agg(F.min("entry").alias("entry"))
        .select("capture.*", "entry.*")
    )
    reason = (
        when(col("host").isNull(), "invalid_url")
        .when(col("fetched_at").isNull(), "undated")
        .when(col("action") == "block", "blocked")
        .when(col("action") == "allow", "allowed")
        .otherwise("unlisted")
    )
    classified_df = best_match_df.withColumn("host", extract_host("url")).withColumn(
        "reason", reason
    )
    is_kept = col("reason").isin("allowed", "unlisted").alias("kept")
    return classified_df.select(
        "page_id",
        "url",
        "fetched_at",
        "host",
        is_kept,
        "reason",
        "list_name",
        "pattern",
        "valid_from",
        "valid_to",
    )


def extract_host(url_col: str) -> Column:
    """Return the URL's lowercase host without user info, port or trailing dot, or null if it has no host."""
    return nullif(array_join(_parts(url_col).labels, "."), lit(""))


def _parts(url_col: str) -> Column:
    """Parse a URL into lowercase host ``labels`` and path ``segments``. An IP address is a single label."""
    host, path = (
        regexp_extract(lower(url_col), _URL_PATTERN, group) for group in (1, 2)
    )
    labels = let(
        host,
        lambda name: when(name.rlike(_NUMERIC_HOST_PATTERN), array(name)).otherwise(
            split_words(name, r"[^.]+")
        ),
    )
    return struct(labels.alias("labels"), split_words(path, "[^/]+").alias("segments"))


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _pattern_depth(parts: Column) -> Column:
    return struct(
        size(parts.labels).alias("labels"), size(parts.segments).alias("segments")
    )


def _candidate_patterns(max_labels: int, max_segments: int) -> Column:
    """Return every pattern that matches the URL in ``parts``, up to the maximum depth of the listed patterns."""
    labels = col("parts.labels")
    segments = col("parts.segments")

    def build_domain_patterns(index: Column) -> Column:
        domain = F.slice(labels, -index - 1, index + 1)
        depths = index_range(least(size(segments), lit(max_segments)) + 1)
        return transform(
            depths, lambda depth: _build_pattern(domain, F.slice(segments, 1, depth))
        )

    return flatten(
        transform(
            index_range(least(size(labels), lit(max_labels))), build_domain_patterns
        )
    )
