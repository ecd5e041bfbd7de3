"""Column expressions shared by the operators. All are Spark built-ins, so they stay
inside whole-stage code generation."""

from reckon.functions.keys import integer_value, is_integer_text, required_integer, space_text
from reckon.functions.deltas import any_nonzero, nz

__all__ = ["integer_value", "is_integer_text", "required_integer", "space_text", "any_nonzero", "nz"]
