"""Prepare a text corpus for training language models: filter, deduplicate, pseudonymise, mix, tokenise and shard.

Nothing else in the library imports this package. Its operators follow these conventions:

- A document is a row with an integer id and a text, by default ``doc_id`` and ``text``. Null text is treated as empty.
- Other columns pass through, regardless of name, unless an output column of the same name overwrites them.
- Texts are never truncated, and empty input produces an empty result with the usual schema.
- Results are independent of row order and partitioning, so task retries are deterministic.
"""

import sys

from pyspark import cloudpickle

# Pickle the code that runs in Python workers by value, so the library doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
