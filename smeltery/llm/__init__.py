"""Text preprocessing operators for language model training. Nothing else in the library depends on them.

Unless an operator documents otherwise, input rows have an integer `doc_id` and a `text` column, and:

- each input row produces one output row, so duplicates are preserved and empty input produces empty output;
- null text is treated as an empty string, and text is never truncated;
- other columns are ignored or passed through, and an output column overwrites an input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
