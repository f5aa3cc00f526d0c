"""PySpark jobs for event snapshots, web access logs and API documents.

Each layer depends only on those listed above it:

- ``functions``: column expressions.
- ``sources``: files, persisted tables and temporary storage.
- ``operators``: DataFrame transformations.
- ``jobs`` and ``streaming``: batch and streaming jobs that read and write persisted tables.
- ``plans``: named queries over a directory of tables.
- ``llm``: optional operators on text corpora.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
