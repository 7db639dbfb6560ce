"""Text corpus preprocessing for language model training.

A documents table has an integer ``doc_id`` column and a ``text`` column. Operators read only the
columns they declare, so extra columns may have any name and pass through filters unchanged. Null
text is treated as empty, texts are never truncated, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
