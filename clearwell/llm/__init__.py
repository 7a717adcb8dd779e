"""Prepare text corpora for language-model training: filter, repair, deduplicate, mix, tokenise.

All operators follow the same conventions. Null text is treated as an empty string, and text is
always read in full. Empty input produces an empty result. Operators that add columns overwrite
existing columns of the same name and preserve all other input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
