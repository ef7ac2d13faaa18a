"""Operators that prepare a corpus of documents for training language models.

A corpus is a DataFrame with an integer ``doc_id`` column, a ``text`` column and, for operators that group by
source, a ``source`` column. Cross-document operators follow ``frames.deduplicate_by_doc_id``: rows with a null ID
are ignored, and rows that share an ID count as one document. Per-document operators return one output row per
input row. Null text is treated as an empty string, and extra columns never affect an operator's result.
"""

from yearbook.session import register_pickle_by_value

register_pickle_by_value(__name__)
