"""Operations that prepare text corpora for training language models.

Each module holds one operator with its own interface; ``queries`` applies
them to a folder of tables. The functions that run in tasks travel with the
tasks, so the package need not be installed on the executors; they need numpy,
pyarrow, xxhash, zstandard and tokenizers there.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
