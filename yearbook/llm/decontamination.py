"""Detect benchmark contamination in a corpus with SimHash over item-sized windows, using only DataFrame functions.

Each benchmark item is compared with document windows of the same length, as weighted sets of word shingles. Windows
and items are fingerprinted, a multi-index Hamming search generates candidate pairs, and each pair is verified by its
exact weighted Jaccard similarity.

Fingerprinting every window for every item length would cost thousands of operations per word. A window can pass
verification only if enough of its shingles occur in items of its length, so all other windows are pruned first. This
does not affect the results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log1p,
    lower,
    min_by,
    pmod,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from yearbook.llm.columns import let, shingle_hashes, split_words
from yearbook.llm.frames import (
    Stage,
    deduplicate_by_doc_id,
    join_lookup_table,
    staging,
    select_texts,
)
from yearbook.llm.simhash import HammingIndex, simhash
from yearbook.storage import materialize

# Maximum size, in 64-bit words, of the broadcast Bloom filter of benchmark shingles.
FILTER_WORDS = 1 << 21

_ALPHANUMERIC_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria: a weighted Jaccard similarity of at least ``threshold`` over shingles of ``width`` words.

    Only pairs within the Hamming radius of ``index`` are verified. An exact copy has distance 0. The default radius
    gives about 95% recall for pairs right at the default threshold, and over 99% at a similarity of 0.9 or more.
    """

    width: int = 5
    threshold: float = 0.8
    index: HammingIndex = HammingIndex()

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    def shingles(self, text: str) -> Column:
        return shingle_hashes(
            split_words(lower(upper(text)), _ALPHANUMERIC_PATTERN), self.width
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best matching window for each document and each benchmark item (``item_id``, ``text``) it contains.

    The columns are ``doc_id``, ``item_id``, ``first_word`` (zero-based), ``n_words``, ``similarity`` and the Hamming
    ``distance``. Ties go to the earliest window. Words are runs of letters and digits, compared case-insensitively.

    Null text is treated as empty. A document shorter than an item is compared with it as a whole. An item shorter than
    one shingle never matches. Items with the same words are deduplicated, keeping the smallest id. Rows with a null
    id are ignored in both tables, and documents are deduplicated by ``doc_id``.
    """
    return _compute_leaks(select_texts(deduplicate_by_doc_id(docs)), benchmark, config)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Aggregate ``find_leaks`` to one row per document: ``contaminated``, ``n_items``, and the best match or nulls."""
    texts = select_texts(deduplicate_by_doc_id(docs))
    match = struct("item_id", "first_word", "n_words", "similarity", "distance")
    best_match = min_by(match, struct(-col("similarity"), "item_id"))
    doc_leaks = (
        _compute_leaks(texts, benchmark, config)
        .groupBy("doc_id")
        .agg(count("*").alias("n_items"), best_match.alias("best"))
    )
    return (
        texts.select("doc_id")
        .join(doc_leaks, "doc_id", "left")
        .select(
            "doc_id",
            isnotnull("best").alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            "best.*",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the documents for which ``find_leaks`` reports no match, keeping all their columns."""
    docs = deduplicate_by_doc_id(docs)
    return docs.join(
        _compute_leaks(select_texts(docs), benchmark, config).select("doc_id"),
        "doc_id",
        "left_anti",
    )


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Deduplicated items and their shingle weights. ``n_shingles`` bounds the size of every table derived from them."""

    items: DataFrame
    weights: DataFrame
    unseen_weight: Column
    n_shingles: int

    @classmethod
    def prepare(
        cls, benchmark: DataFrame, config: MatchConfig, stage: Stage
    ) -> _BenchmarkIndex:
        """Build the index with IDF weights over items. ``length`` is an item's shingle count, including duplicates."""
        items_by_sequence = benchmark.filter(col("item_id").isNotNull()).groupBy(
            config.shingles("text").alias("sequence")
        )
        items = stage(
            items_by_sequence.agg(F.min("item_id").alias("item_id")).select(
                "item_id",
                xxhash64("sequence").alias("item"),
                size("sequence").alias("length"),
                array_distinct("sequence").alias("shingles"),
            )
        ).filter(col("length") > 0)
        n_items, n_shingles = items.agg(count("*"), zeroifnull(F.sum("length"))).first()

        def idf_weight(item_frequency: Column) -> Column:
            # Integer sums do not depend on order, so equal sets get equal fingerprints.
            return F.round(1000 * log1p(n_items / item_frequency)).cast("long")

        items_by_shingle = items.select(explode("shingles").alias("shingle")).groupBy(
            "shingle"
        )
        weights = stage(items_by_shingle.agg(idf_weight(count("*")).alias("weight")))
        return cls(items, weights, idf_weight(lit(1)), n_shingles)

    def sift(self, df: DataFrame) -> DataFrame:
        """Drop nearly all rows whose ``shingle`` is in no item. A Bloom filter avoids a shuffle at any benchmark size."""
        word_index = pmod(shiftright("shingle", 18), lit(FILTER_WORDS)).alias("word")
        mask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
                for shift in (0, 6, 12)
            )
        )
        bloom_filter = self.weights.groupBy(word_index).agg(bit_or(mask).alias("bits"))
        joined = df.select("*", word_index).join(broadcast(bloom_filter), "word")
        return joined.filter(col("bits").bitwiseAND(mask) == mask).select(df.columns)

    def weighted(self, df: DataFrame) -> DataFrame:
        """Explode ``shingles`` into one row per element, replacing that column with ``shingle`` and ``weight``."""
        exploded = df.withColumn("shingle", explode("shingles")).drop("shingles")
        with_weights = join_lookup_table(
            exploded, self.weights, ["shingle"], self.n_shingles, "left"
        )
        return with_weights.withColumn("weight", coalesce("weight", self.unseen_weight))

    def fingerprinted(self, df: DataFrame, total: str) -> DataFrame:
        """Replace ``shingles`` with their SimHash ``fingerprint`` and their summed weight, in the column ``total``."""
        grouped = self.weighted(df).groupBy(
            *(name for name in df.columns if name != "shingles")
        )
        return grouped.agg(
            simhash("shingle", "weight").alias("fingerprint"),
            F.sum("weight").alias(total),
        )


def _compute_leaks(
    texts: DataFrame, table: DataFrame, config: MatchConfig
) -> DataFrame:
    with staging(texts.sparkSession, "decontamination") as stage:
        benchmark = _BenchmarkIndex.prepare(table, config, stage)
        doc_shingles = texts.select(
            "doc_id", posexplode(config.shingles("text")).alias("at", "shingle")
        )
        starts = stage(
            _find_candidate_starts(
                stage(benchmark.sift(doc_shingles)), benchmark, config
            )
        )
        windows = stage(_extract_windows(texts, starts, config))
        candidates = config.index.search(
            stage(benchmark.fingerprinted(windows, "window_weight")),
            stage(benchmark.fingerprinted(benchmark.items, "item_weight")),
            same=["length"],
        )
        matches = _with_similarity(candidates, windows, benchmark).filter(
            col("similarity") >= config.threshold
        )
        match = struct(
            col("start").alias("first_word"), "n_words", "similarity", "distance"
        )
        best_match = min_by(
            match, struct(-col("similarity"), "start", "length", "distance")
        )
        leaks = matches.groupBy("doc_id", "item_id").agg(best_match.alias("best"))
        return materialize(leaks.select("doc_id", "item_id", "best.*"))


def _find_candidate_starts(
    doc_shingles: DataFrame, benchmark: _BenchmarkIndex, config: MatchConfig
) -> DataFrame:
    """Return each document's ``places``: the (start, length) of windows with enough shingles from items of that length.

    A match must cover the threshold fraction of the item's weight, which takes at least ``needed`` of its shingles.
    """
    item_shingles = benchmark.weighted(
        benchmark.items.select("item", "length", "shingles")
    )
    min_hits = greatest(
        floor(config.threshold * F.sum("weight") / F.max("weight")).cast("int"), lit(1)
    )
    required_hits = item_shingles.groupBy("item", "length").agg(
        min_hits.alias("needed")
    )
    required_hits = required_hits.groupBy("length").agg(F.min("needed").alias("needed"))
    lookup = join_lookup_table(
        item_shingles.select("shingle", "length").distinct(),
        required_hits,
        ["length"],
        benchmark.n_shingles,
    )

    grouped_hits = join_lookup_table(
        doc_shingles, lookup, ["shingle"], benchmark.n_shingles
    ).groupBy("doc_id", "length", "needed")
    doc_hits = grouped_hits.agg(sort_array(collect_list("at")).alias("hits")).filter(
        size("hits") >= col("needed")
    )

    # A window whose first hit is hit i starts after hit i - 1 and must reach hit i + needed - 1.
    hits, length = col("hits"), col("length")

    def starts_for_hit(position: Column, index: Column) -> Column:
        last_required_hit = get(hits, index + col("needed") - 1)
        min_start = greatest(
            last_required_hit - length + 1, get(hits, index - 1) + 1, lit(0)
        )
        return when(
            last_required_hit.isNotNull() & (min_start <= position),
            F.sequence(min_start, position),
        )

    starts = explode(flatten(array_compact(transform(hits, starts_for_hit))))
    spans = doc_hits.select("doc_id", "length", starts.alias("start"))
    return spans.groupBy("doc_id").agg(
        collect_list(struct("start", "length")).alias("places")
    )


def _extract_windows(
    texts: DataFrame, starts: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``length``, ``n_words`` and the distinct ``shingles`` of each candidate window.

    Windows that run past the end of the text are dropped, but a text shorter than the window is used as a whole.
    """

    def slice_windows(sequence: Column) -> Column:
        def is_in_bounds(span: Column) -> Column:
            return span.start <= greatest(size(sequence) - span.length, lit(0))

        def build_window(span: Column) -> Column:
            window = span.withField(
                "n_words", least(span.length, size(sequence)) + config.width - 1
            )
            return window.withField(
                "shingles",
                array_distinct(F.slice(sequence, span.start + 1, span.length)),
            )

        return transform(F.filter("places", is_in_bounds), build_window)

    return texts.join(starts, "doc_id").select(
        "doc_id", inline(let(config.shingles("text"), slice_windows))
    )


def _with_similarity(
    candidates: DataFrame, windows: DataFrame, benchmark: _BenchmarkIndex
) -> DataFrame:
    """Add the weighted Jaccard ``similarity`` to each candidate pair, dropping pairs that share no shingle."""
    item_sets = benchmark.items.select("item", col("shingles").alias("item_shingles"))
    with_shingles = candidates.join(
        windows.drop("n_words"), ["doc_id", "start", "length"]
    )
    pairs = join_lookup_table(with_shingles, item_sets, ["item"], benchmark.n_shingles)
    intersections = pairs.select(
        *candidates.columns,
        array_intersect("shingles", "item_shingles").alias("shingles"),
    )
    shared_weight = F.sum("weight")
    similarity = shared_weight / (
        col("window_weight") + col("item_weight") - shared_weight
    )
    return (
        benchmark.weighted(intersections)
        .groupBy(*candidates.columns)
        .agg(similarity.alias("similarity"))
    )
