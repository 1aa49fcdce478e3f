"""XML transaction files.

This is the only place where rows pass through Python. `from_xml` matches tags case-insensitively, cannot list
children of unknown tags, ignores a second top-level element and does not report error locations. Tasks therefore
parse each document with expat, while all logic on the extracted values stays in Spark.
"""

from pyspark import cloudpickle

from smeltery.sources.xml import mending, parsing

# Pickle both helper modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(parsing)
cloudpickle.register_pickle_by_value(mending)
