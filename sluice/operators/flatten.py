"""Flatten JSON documents into typed, renamed columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.casts import safe_cast, strict_cast
from sluice.functions.json import STRICT_JSON, is_one_document, leaf, scalar_text, schema_for_paths, variant_scalar
from sluice.functions.text import trim_key

DOC = "_doc"


def convert(text: Column, field) -> Column:
    """Apply a field's conversion to its JSON text."""
    if field.kind == "string":
        return text
    if field.kind == "key":
        return trim_key(text)
    if field.mode == "strict":
        return strict_cast(text, field.kind, field.column)
    return safe_cast(text, field.kind)


def parse_documents(
    df: DataFrame,
    fields: Iterable,
    arrays: Iterable[str] = (),
    payload: str = "payload",
) -> DataFrame:
    """Add the parsed document ``_doc``: one ``from_json`` per row for every requested path.

    The parse schema holds only the paths the fields read (column pruning for JSON);
    unknown fields are ignored and missing ones are NULL. A malformed document gives a
    NULL ``_doc``; a wrongly shaped field leaves its siblings intact.
    """
    schema = schema_for_paths([f.path for f in fields], arrays)
    text = F.when(is_one_document(F.col(payload)), F.col(payload))
    return df.withColumn(DOC, F.from_json(text, schema, STRICT_JSON))


TEXT = "_text_"


def text_columns(fields: Iterable, payload: str = "payload") -> list[Column]:
    """The JSON text of each document-level field, read from ``_doc``, as ``_text_<column>``.

    Texts are projected on their own before conversion: a conversion reads its text
    several times, and a separate projection evaluates each text once per row.
    """
    doc, raw = F.col(DOC), F.col(payload)
    return [scalar_text(doc, raw, f.path).alias(TEXT + f.column) for f in fields]


def element_text_columns(element: Column, fields: Iterable) -> list[Column]:
    """The JSON text of each field inside one array element (a variant)."""
    return [variant_scalar(element, f.path).alias(TEXT + f.column) for f in fields]


def typed_columns(fields: Iterable) -> list[Column]:
    """Each field converted from its ``_text_<column>`` column."""
    return [convert(F.col(TEXT + f.column), f).alias(f.column) for f in fields]


def field_columns(fields: Iterable, payload: str = "payload") -> list[Column]:
    """Typed columns of document-level fields in one projection (for few, cheap fields)."""
    doc, raw = F.col(DOC), F.col(payload)
    return [convert(scalar_text(doc, raw, f.path), f).alias(f.column) for f in fields]


def materialize(texts: DataFrame, columns: Sequence[Column], keep: Sequence[str]) -> DataFrame:
    """Evaluate ``columns`` once per row behind a projection barrier.

    The columns are emitted through ``inline(array(struct(...)))``. Catalyst would
    otherwise push a later filter on a derived column (a key, an update time) below the
    JSON parse by copying its whole expression, parsing every document twice; filters
    on generated columns stay above the generator. ``keep`` columns pass through beside
    it, so filters on them (arrival time, landing day) still reach the scan.
    """
    return texts.select(*keep, F.inline(F.array(F.struct(*columns))))


def flatten_json(
    df: DataFrame,
    fields: Sequence,
    keep: Sequence[str] = ("ingested_at",),
    payload: str = "payload",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Project each document to the fields' typed columns, plus ``keep`` and ``extra``
    columns (the latter computed from ``_doc``)."""
    parsed = parse_documents(df, fields, payload=payload)
    texts = parsed.select(*text_columns(fields, payload), *extra, *keep)
    extra_names = [texts.columns[len(fields) + i] for i in range(len(extra))]
    typed = materialize(texts, [*typed_columns(fields), *[F.col(n) for n in extra_names]], keep)
    return typed.select(*[f.column for f in fields], *extra_names, *keep)


def explode_json_array(
    df: DataFrame, path: str, position: str = "_pos", element: str = "_elem"
) -> DataFrame:
    """Inner unnest of the parsed array at ``path``: one row per element with its position.

    A missing, empty or non-array value yields no row for that document.
    """
    return df.select("*", F.posexplode(leaf(F.col(DOC), path)).alias(position, element))


def join_array_field(path: str, field: str, separator: str) -> Column:
    """The ``field`` scalar of every element of the parsed array at ``path``, NULLs skipped,
    joined by ``separator`` in array order; '' when the array is missing, empty, not an
    array or yields nothing. No explode and no shuffle: it is evaluated per row.
    """
    elements = F.coalesce(leaf(F.col(DOC), path), F.array())
    texts = F.transform(elements, lambda e: variant_scalar(e, field))
    return F.array_join(texts, separator)
