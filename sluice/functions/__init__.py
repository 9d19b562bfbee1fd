"""Column-level helpers."""

from sluice.functions.casts import safe_cast, strict_cast, to_boolean, to_double, to_timestamp, violates
from sluice.functions.json import is_json_object, scalar_text, schema_for_paths, variant_scalar
from sluice.functions.labels import default_if_null, flag_label, fold_category
from sluice.functions.text import trim_key
from sluice.functions.time import duration_minutes, format_api_time, local_datetime, open_end

__all__ = [
    "default_if_null",
    "duration_minutes",
    "flag_label",
    "fold_category",
    "format_api_time",
    "is_json_object",
    "local_datetime",
    "open_end",
    "safe_cast",
    "scalar_text",
    "schema_for_paths",
    "strict_cast",
    "to_boolean",
    "to_double",
    "to_timestamp",
    "trim_key",
    "variant_scalar",
    "violates",
]
