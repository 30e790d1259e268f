"""An optimization barrier that prevents Catalyst from duplicating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def optimization_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator that yields it unchanged and that the optimizer cannot inline.

    Without it, predicate pushdown duplicates an expensive parse in every condition that reads a field of its result.
    """
    return explode(array(value))
