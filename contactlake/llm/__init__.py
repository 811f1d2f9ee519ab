"""Jobs over text corpora: scoring, deduplication, tokenisation, packing and search for training data.

Functions that run on executors are sent with their code, so the package
needs installing only where the job is started.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
