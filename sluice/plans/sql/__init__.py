"""Reference SQL (DuckDB) for reports whose result SQL can state, as independent checks.

Each ``<query>.sql`` reads the feeds' tables registered as views under their names. Files in
``reports`` hold only the report itself; the blocks in ``shared`` come before it.
"""

from __future__ import annotations

from importlib import resources

# Streams whose state after all rows equals a batch query's result.
SAME_RESULT_AS = {
    "stream_latest_transactions": "stage_transactions",
    "stream_latest_boxes": "stage_boxes",
    "stream_daily_box_volume": "daily_box_volume",
}


def _files(folder) -> dict[str, str]:
    return {f.name[: -len(".sql")]: f.read_text(encoding="utf-8") for f in folder.iterdir() if f.name.endswith(".sql")}


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    folder = resources.files(__name__)
    shared, out = _files(folder / "shared"), _files(folder)
    out["enriched_transactions"] = shared["staged_tables"] + out["enriched_transactions"]
    for name, report in _files(folder / "reports").items():
        out[name] = shared["staged_tables"] + shared["reporting_rows"] + report
    out.update({stream: out[batch] for stream, batch in SAME_RESULT_AS.items()})
    return out
