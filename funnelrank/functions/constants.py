"""Array and map literals."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: list | tuple | dict, data_type: str) -> Column:
    """Build a single literal of the given SQL type from a nested value.

    ``F.lit`` makes one JVM call per element and inlines the elements in the generated code. This passes the value
    in one call and lets jobs that differ only in that value reuse the same compiled code.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)
