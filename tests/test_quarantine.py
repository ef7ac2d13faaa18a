"""Tests for splitting rows into passed and quarantined outputs."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.building import rows_of
from yearbook.sinks.folders import save_with_quarantine


def test_writes_both_outputs_while_task_is_still_reading_input(spark, tmp_path):
    def append_output_file_count(batches):
        for batch in batches:
            yield batch.append_column(
                "files", pa.repeat(len(list(tmp_path.rglob("part-*"))), batch.num_rows)
            )

    input_df = spark.range(4_000_000, numPartitions=1).mapInArrow(
        append_output_file_count, "id long, files long"
    )
    written_df = save_with_quarantine(input_df, col("id") % 4 > 0, str(tmp_path))
    assert rows_of(written_df.groupBy("outcome").agg(count("*"), F.max("files"))) == [
        ("passed", 3_000_000, 2),
        ("quarantined", 1_000_000, 2),
    ]
