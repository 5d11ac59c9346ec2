"""Operators that turn a web crawl into training data for language models.

They expect documents with an integer ``doc_id`` column and a ``text`` column. Nothing else in the
library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
