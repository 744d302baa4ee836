"""Operators that turn a text corpus into training data: filter, deduplicate, mix and pack."""

from pyspark import cloudpickle

import tillhouse

# Serialize this package's code with each task so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(tillhouse)
