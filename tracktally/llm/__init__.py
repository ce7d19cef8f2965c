"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame with ``doc_id`` and ``text`` and, unless documented otherwise,
returns every row with result columns added. All operators follow these conventions:

- Null text is treated as empty, and empty input produces empty output.
- Rows with duplicate or null ids are processed as regular documents. Where order matters, ties
  are broken by text and null ids sort last.
- Other columns pass through, unless a result column of the same name overwrites them.
- The input may be scanned more than once, so materialize it if it is expensive to compute.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
