"""Operators that prepare text for training language models.

Functions of this package that run on executors travel with the job, so that a
cluster needs no installed copy of it.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
