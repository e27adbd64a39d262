"""Normalisation of change-stream operation names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operation names of a change stream and the one-letter code each becomes.
# Anything else (drop, rename, invalidate, other case, NULL) becomes "U".
OP_NAMES = {"insert": "I", "update": "U", "replace": "R", "delete": "D"}
FALLBACK_OP = "U"


def op_code(operation_type: Column) -> Column:
    """Map an operation name to its code; exact, case-sensitive, never NULL."""
    result = None
    for name, code in OP_NAMES.items():
        matches = operation_type == F.lit(name)
        result = F.when(matches, F.lit(code)) if result is None else result.when(matches, F.lit(code))
    return result.otherwise(F.lit(FALLBACK_OP))
