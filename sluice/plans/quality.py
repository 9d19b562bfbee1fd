"""Quarantine and drift checks on the raw feeds."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.casts import violates
from sluice.functions.json import is_json_object, scalar_text
from sluice.operators.flatten import DOC, parse_documents
from sluice.plans import specs


def malformed_payloads(raw_by_feed: dict) -> DataFrame:
    """Raw envelopes of every feed whose payload is not a JSON object."""
    out = None
    for feed, raw in raw_by_feed.items():
        part = raw.where(~is_json_object(F.col("payload"))).select(
            F.lit(feed).alias("feed"), "payload", "ingested_at"
        )
        out = part if out is None else out.unionByName(part)
    return out


def partner_strict_violations(raw: DataFrame) -> DataFrame:
    """One row per partner raw row and strictly converted field whose text would not convert.

    Lets a team see and quarantine the values that would fail the partner build.
    """
    strict = [f for f in specs.PARTNER_FIELDS if f.mode == "strict"]
    parsed = parse_documents(raw, strict)
    checks = F.array(
        *[
            F.struct(
                F.lit(f.column).alias("column"),
                scalar_text(F.col(DOC), F.col("payload"), f.path).alias("value"),
                F.lit(f.kind).alias("kind"),
            )
            for f in strict
        ]
    )
    kinds = {f.column: f.kind for f in strict}
    exploded = parsed.select("payload", "ingested_at", F.inline(checks))
    bad = None
    for kind in sorted(set(kinds.values())):
        cond = (F.col("kind") == kind) & violates(F.col("value"), kind)
        bad = cond if bad is None else bad | cond
    return exploded.where(bad).select("payload", "ingested_at", "column", "value")


def known_paths(feed: str) -> set[str]:
    """Key paths the staging field lists read, their prefixes, and the stripped image field."""
    if feed == "transactions":
        paths = [f.path for f in specs.TRANSACTION_FIELDS + specs.USER_DOCUMENT_FIELDS]
        paths += [f"{specs.USER_ARRAY_PATH}[].{f.path}" for f in specs.USER_ELEMENT_FIELDS]
        paths += ["extraData.image"]
    elif feed == "boxes":
        paths = [f.path for f in specs.BOX_FIELDS]
        paths += [f"{specs.BOX_ERROR_ARRAY_PATH}[].message", f"{specs.BOX_ERROR_ARRAY_PATH}[].code"]
    else:
        paths = [f.path for f in specs.PARTNER_FIELDS]
    known = set()
    for path in paths:
        steps = path.split(".")
        for i in range(1, len(steps) + 1):
            prefix = ".".join(steps[:i])
            known.add(prefix)
            if prefix.endswith("[]"):
                known.add(prefix[:-2])
    return known


def key_paths_udf():
    """Pandas UDF: every object key path of each JSON document (array steps written ``[]``).

    Built inside a factory so the function and its helper are shipped to the Python
    workers by value, without the package installed there.
    """

    def document_key_paths(payloads: pd.Series) -> pd.Series:
        import json

        def walk(node, prefix, out):
            if isinstance(node, dict):
                for key, value in node.items():
                    path = f"{prefix}.{key}" if prefix else key
                    out.add(path)
                    walk(value, path, out)
            elif isinstance(node, list):
                for value in node:
                    walk(value, f"{prefix}[]", out)

        def paths(text):
            try:
                doc = json.loads(text)
            except (TypeError, ValueError):
                return []
            out: set = set()
            walk(doc, "", out)
            return sorted(out)

        return payloads.map(paths)

    return F.pandas_udf(document_key_paths, T.ArrayType(T.StringType()))


def unknown_payload_fields(raw_by_feed: dict) -> DataFrame:
    """Payload key paths that no staging field reads, with rows and first/last arrival.

    Walking arbitrary nesting needs recursion, which runs in an Arrow-batched pandas UDF
    as a small per-row helper; counting is a partially aggregated group-by.
    """
    key_paths = key_paths_udf()
    out = None
    for feed, raw in raw_by_feed.items():
        known = sorted(known_paths(feed))
        paths = raw.where(is_json_object(F.col("payload"))).select(
            F.explode(key_paths(F.col("payload"))).alias("path"), "ingested_at"
        )
        part = (
            paths.where(~F.col("path").isin(known))
            .groupBy("path")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.min("ingested_at").alias("first_seen"),
                F.max("ingested_at").alias("last_seen"),
            )
            .select(F.lit(feed).alias("feed"), "path", "rows", "first_seen", "last_seen")
        )
        out = part if out is None else out.unionByName(part)
    return out
