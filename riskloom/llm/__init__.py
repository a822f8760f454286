"""Text preprocessing for language model training: extraction, filtering, deduplication and tokenization.

Helpers that run inside tasks are pickled by value, so the library does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
