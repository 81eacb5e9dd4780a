"""Predicates that Spark can push down to the scan."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull


def has(*columns: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, each predicate is pushed down individually."""
    return reduce(operator.and_, map(isnotnull, columns))
