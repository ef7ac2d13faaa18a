"""From raw documents to a token store: filter by quality, deduplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the previous stage's output, and the directory containing the corpus tables. All
stages except the last preserve the document schema.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from yearbook.llm import jobs
from yearbook.llm.decontamination import drop_contaminated
from yearbook.llm.jaccard_join import drop_near_duplicates
from yearbook.llm.mixing import apply_mix
from yearbook.llm.quality_classifier import drop_low_quality
from yearbook.llm.tables import read_corpus_table
from yearbook.session import build_session
from yearbook.storage import new_run_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels table in ``sf_dir``."""
    return drop_low_quality(docs, jobs.quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled copies keep their ``doc_id``."""
    return apply_mix(docs, jobs.weighted_mix(docs))


def store_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Write every row to a new token store, then read back and return each row's location and checksum."""
    return jobs.stored_as_tokens(docs, store)


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", store_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next.

    Stage outputs and the token store (``tokens``) are written to the new directory ``output_dir``, which defaults to
    a run directory under the shared folder.
    """
    output_dir = output_dir or new_run_folder(spark, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = (
            {"store": f"{output_dir}/tokens"} if stage is store_tokens else {}
        )
        result = stage(spark, docs, sf_dir, **stage_kwargs)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output", help="new folder for the result of every stage and the token store"
    )
    args = parser.parse_args()
    run(build_session(), args.corpus, args.output).show()


if __name__ == "__main__":
    main()
