"""Operators that turn raw text into training data for language models.

Operators read a table of documents with the columns `doc_id` and `text`; some also use `lang` and
`source`. All other columns are ignored, so column names cannot collide. Filtering operators return
one narrow decision row per input row, keyed by `doc_id` and `text_hash`. Use `decisions.apply` to
apply those decisions to the documents.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
