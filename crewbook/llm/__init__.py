"""Text corpus preparation for language-model training. Nothing else in crewbook depends on this.

Unless documented otherwise, operators read the `doc_id` (integer) and `text` columns and ignore
all others, regardless of name. Null text is treated as empty. Each text is processed in full by a
single task, however long it is. A word is a sequence of characters other than space, tab, line
feed, vertical tab, form feed and carriage return.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
