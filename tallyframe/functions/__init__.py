"""Column expressions: splitting, strict parsing, formatting and text keys."""

from tallyframe.functions.fields import (
    field_count,
    first_field,
    known_second_field,
    require_two_fields,
    second_field,
    split_fields,
)
from tallyframe.functions.numbers import (
    decimal_text,
    exact_double_sum,
    exact_double_sum_if,
    exact_sum_parts,
    finish_exact_sum,
    java_double_text,
    merge_exact_sum_parts,
    parse_double,
    parse_int32,
)
from tallyframe.functions.text import glob_regex, path_segment, strip_quotes, upper_key, utf16_length

__all__ = [
    "decimal_text",
    "exact_double_sum",
    "exact_double_sum_if",
    "exact_sum_parts",
    "finish_exact_sum",
    "field_count",
    "first_field",
    "glob_regex",
    "known_second_field",
    "java_double_text",
    "merge_exact_sum_parts",
    "parse_double",
    "parse_int32",
    "path_segment",
    "require_two_fields",
    "second_field",
    "split_fields",
    "strip_quotes",
    "upper_key",
    "utf16_length",
]
