"""Column expressions shared by the operators; all of them run inside the JVM."""

from basketry.functions.lists import (
    label_list,
    numbers_from_labels,
    parse_int_list,
    render_double,
    render_int_list,
    split_tokens,
    strip_prefix,
)

__all__ = [
    "label_list",
    "numbers_from_labels",
    "parse_int_list",
    "render_double",
    "render_int_list",
    "split_tokens",
    "strip_prefix",
]
