"""Column expressions shared by the operators.

Each function takes and returns a Column and uses only Spark's native
expressions, so it stays inside whole-stage code generation and runs the same
on batch and streaming DataFrames.
"""
from changelake.functions.json_text import only_object, unwrap_extended, utf8_text
from changelake.functions.ops import op_code
from changelake.functions.positions import event_position, position_order

__all__ = [
    "event_position",
    "only_object",
    "op_code",
    "position_order",
    "unwrap_extended",
    "utf8_text",
]
