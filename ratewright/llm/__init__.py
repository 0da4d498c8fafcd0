"""Text corpus preparation for LLM training: extract, filter, deduplicate, scan, search, seal and pack.

Nothing else in the library depends on this package. Operators read documents from the columns
``doc_id`` (a 64-bit integer) and ``text``. Columns added by an operator overwrite any of the same name.
"""

from ratewright.runtime.parallel import register_pickle_by_value

register_pickle_by_value(__name__)
