"""Operators that prepare a text corpus for training a language model. `README.md` in this folder lists them.

All operators follow these conventions:

- Null text is treated as an empty string. Each text is processed whole, so task memory grows with the longest one.
- Operators that read characters treat invalid UTF-8 bytes as replacement characters.
- IDs are integers and may be null or duplicated. Null IDs sort last, and rows with the same ID and text get the same
  results.
- Empty input produces an empty result.
- Operators that add columns overwrite input columns of the same name and leave all others unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
