"""Operators that prepare text for training language models.

They read their input by column name (``doc_id``, ``text`` and so on) and ignore every other column. Reused results
are materialized under ``spark.checkpoint.dir``, so losing an executor only reruns its active tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
