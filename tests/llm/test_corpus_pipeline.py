from __future__ import annotations

import collections
import itertools

import corpus_pipeline
from tests.building import make_df, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    replace_random_words,
    generate_words,
    text,
)
from yearbook.llm.tables import SCHEMAS
from yearbook.llm.token_files import TokenStore
from yearbook.storage import materialize

BENCHMARK_ITEM = text(7, 30)
CLEAN_DOCS = [(i, text(1000 + i, 60 + i), "web") for i in range(80)]
LOW_QUALITY_DOCS = [
    (100 + i, text(i, 60 + 4 * i).replace(" ", "$$$ "), "web") for i in range(20)
]


def write_tables(spark, data_dir, **tables) -> str:
    for name in ("documents", "labels", "benchmark"):
        make_df(spark, SCHEMAS[name], tables.get(name, [])).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    labels = [(row[0], int(row in CLEAN_DOCS)) for row in CLEAN_DOCS + LOW_QUALITY_DOCS]
    sf_dir = write_tables(
        spark,
        tmp_path,
        documents=CLEAN_DOCS + LOW_QUALITY_DOCS,
        labels=labels,
        benchmark=[(1, BENCHMARK_ITEM)],
    )
    duplicates = [
        (200, CLEAN_DOCS[5][1], "web"),
        (201, replace_random_words(generate_words(1070, 130), 1, 1), None),
    ]
    contaminated_doc = (300, f"{text(8, 40)} {BENCHMARK_ITEM}", "web")
    rare_source_doc = (400, text(9, 100), None)
    edge_cases = [
        (500 + i, doc_text, "web")
        for i, doc_text in enumerate([*EDGE_CASE_TEXTS, text(10, 3000)])
    ]
    docs = corpus(
        spark,
        [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            *duplicates,
            contaminated_doc,
            rare_source_doc,
            *edge_cases,
            CLEAN_DOCS[0],
            (None, text(11, 90), "web"),
        ],
    )

    columns, id_counts = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, sf_dir))
        id_counts[name] = collections.Counter(
            doc_id for (doc_id,) in rows_of(docs, "doc_id")
        )

    assert {*range(80), 200, 201, 300, 400} <= id_counts["quality_classifier"].keys()
    assert (
        id_counts["quality_classifier"]
        .keys()
        .isdisjoint(row[0] for row in LOW_QUALITY_DOCS)
    )
    assert id_counts["quality_classifier"] - id_counts["jaccard_join"] == {
        0: 1,
        None: 1,
        200: 1,
        201: 1,
    }
    assert id_counts["jaccard_join"] - id_counts["decontamination"] == {300: 1}
    assert (
        id_counts["source_mixing"].keys() < id_counts["decontamination"].keys()
        and id_counts["source_mixing"][400] == 3
    )
    assert id_counts["token_output"] == id_counts["source_mixing"]


def test_run_stores_documents_contiguously(spark, data_root, tmp_path):
    result = corpus_pipeline.run(spark, str(data_root / "sf0.001"), str(tmp_path))
    rows = rows_of(result, "doc_id", "copy", "start", "n_tokens")
    store = TokenStore.open(f"{tmp_path}/tokens")
    assert len(rows) > 100 and all(
        len(store.get(doc_id, copy)) == n_tokens for doc_id, copy, _, n_tokens in rows
    )
    assert [row[2] for row in rows] == list(
        itertools.accumulate((row[3] for row in rows[:-1]), initial=0)
    )


def test_run_on_empty_tables_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).isEmpty()
