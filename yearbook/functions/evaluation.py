"""Helpers that avoid repeated evaluation and compilation of expensive expressions."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, lit, parse_json


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so downstream steps do not recompute it. Use at most once per ``select``.

    Predicate pushdown inlines projected expressions into the filter, which repeats expensive work
    such as a regex or a sort. Spark cannot push a filter on a generator's output below the generator.
    """
    return explode(array(value))


def typed_literal(value: object, data_type: str) -> Column:
    """Build a typed literal from a list or dict in a single call, regardless of the number of entries."""
    return parse_json(lit(json.dumps(value))).cast(data_type)
