"""Constant expressions for query plans."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def constant_array(values: list, array_type: ArrayType | str) -> Column:
    """Build a constant array column. Unlike ``lit``, this supports structs and avoids a JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), array_type)
