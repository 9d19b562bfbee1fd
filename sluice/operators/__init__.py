"""DataFrame-level operators."""

from sluice.operators.checks import check_not_null, check_unique, key_checks, quality_report
from sluice.operators.dedup import latest_by, newest_first
from sluice.operators.filters import ingest_lookback, recency_filter, require_key
from sluice.operators.flatten import explode_json_array, flatten_json, join_array_field, parse_documents

__all__ = [
    "check_not_null",
    "check_unique",
    "explode_json_array",
    "flatten_json",
    "ingest_lookback",
    "join_array_field",
    "key_checks",
    "latest_by",
    "newest_first",
    "parse_documents",
    "quality_report",
    "recency_filter",
    "require_key",
]
