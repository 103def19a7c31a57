"""Preparing text corpora for language-model training.

Each module is one operator over DataFrames: near-duplicate search on vectors
and on word shingles, exact deduplication, personal data, secrets and toxicity
in texts, tokenising, packing, sharding and web archives. Operators take the
names of the columns they read, ignore all other columns of their input, and
return the identifier beside what they found.

The functions that run in Spark's Python workers are shipped by value, so the
package need not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
