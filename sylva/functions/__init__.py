"""Column expressions shared by the operators. All run inside the JVM."""

from sylva.functions.text import label_text, normal_form, parse_decimal, trim_spaces_tabs, trim_unicode
from sylva.functions.hashing import hashed_normal, hashed_order, hashed_uniform
from sylva.functions.vectors import argmax_index, vector_sum

__all__ = [
    "argmax_index",
    "hashed_normal",
    "hashed_order",
    "hashed_uniform",
    "label_text",
    "normal_form",
    "parse_decimal",
    "trim_spaces_tabs",
    "trim_unicode",
    "vector_sum",
]
