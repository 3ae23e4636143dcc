"""Column functions: ``Column -> Column`` building blocks evaluated in the JVM.

None of them is a Python UDF; each compiles into Spark's generated code."""

from quarry.functions.bits import (
    bit_slice, bit_slice_sum, jaccard, pack_bits, rule_score, valid_bits,
)
from quarry.functions.nested import (
    first_entry_key, first_entry_value, first_nested, first_path_label,
    map_list, nested_size,
)
from quarry.functions.text import (
    contains_any, fill_text, format_label, is_missing, matching_terms,
    strip_outer, tokenize,
)

__all__ = [
    "bit_slice", "bit_slice_sum", "jaccard", "pack_bits", "rule_score", "valid_bits",
    "first_entry_key", "first_entry_value", "first_nested", "first_path_label",
    "map_list", "nested_size",
    "contains_any", "fill_text", "format_label", "is_missing", "matching_terms",
    "strip_outer", "tokenize",
]
