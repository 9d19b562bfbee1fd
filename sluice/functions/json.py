"""JSON scalar extraction with the semantics of a SQL ``JSON_VALUE``.

A field is the scalar at a case-sensitive path, as unquoted text. A missing path, a
JSON null, an object, an array or an unparseable document all give NULL.

Documents are parsed once per row with ``from_json`` against a schema derived from the
requested paths, with string leaves. A string leaf also receives objects and arrays as
JSON text, so a leaf whose text starts with ``{`` or ``[`` is checked lazily against the
document's real type; only rows holding such text pay for the second look.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _insert(tree: dict, steps: Sequence[str], leaf: T.DataType) -> None:
    head, rest = steps[0], steps[1:]
    if not rest:
        tree.setdefault(head, leaf)
        return
    child = tree.setdefault(head, {})
    if not isinstance(child, dict):
        raise ValueError(f"path step {head!r} is both a leaf and an object")
    _insert(child, rest, leaf)


def _to_struct(tree: dict) -> T.StructType:
    return T.StructType(
        [
            T.StructField(name, _to_struct(node) if isinstance(node, dict) else node, True)
            for name, node in tree.items()
        ]
    )


def schema_for_paths(
    paths: Iterable[str], arrays: Iterable[str] = ()
) -> T.StructType:
    """Parse schema covering dotted ``paths`` (string leaves) and ``arrays`` (array<variant>)."""
    tree: dict = {}
    for path in paths:
        _insert(tree, path.split("."), T.StringType())
    for path in arrays:
        _insert(tree, path.split("."), T.ArrayType(T.VariantType()))
    return _to_struct(tree)


def leaf(doc: Column, path: str) -> Column:
    """The parsed field at a dotted path of a ``from_json`` struct."""
    out = doc
    for step in path.split("."):
        out = out.getField(step)
    return out


def _json_path(path: str) -> str:
    return "$" + "".join(f"['{step}']" for step in path.split("."))


def scalar_text(doc: Column, payload: Column, path: str) -> Column:
    """JSON_VALUE of ``path``: the parsed string leaf, NULL when it really is an object or array.

    Text starting with ``{`` or ``[`` is either such a container or a string that merely
    looks like one; only then is the document re-read as a variant to tell them apart.
    """
    text = leaf(doc, path)
    looks_nested = text.startswith("{") | text.startswith("[")
    real_type = F.schema_of_variant(
        F.try_variant_get(F.try_parse_json(payload), _json_path(path), "variant")
    )
    # The parser rewrites very small and very large numbers with an exponent.
    as_written = F.try_variant_get(F.try_parse_json(payload), _json_path(path), "string")
    return (
        F.when(looks_nested, F.when(real_type == F.lit("STRING"), text))
        .when(text.rlike(r"^-?[0-9.]+E-?[0-9]+\z"), as_written)
        .otherwise(text)
    )


def variant_scalar(value: Column, path: str) -> Column:
    """JSON_VALUE of ``path`` inside a variant (an element of a JSON array)."""
    json_path = _json_path(path)
    inner = F.try_variant_get(value, json_path, "variant")
    return F.when(
        F.schema_of_variant(inner).rlike("^(OBJECT|ARRAY)"), F.lit(None).cast("string")
    ).otherwise(F.try_variant_get(value, json_path, "string"))


# Parser options under which text in single quotes is not JSON.
STRICT_JSON = {"allowSingleQuotes": "false"}


def is_one_document(payload: Column) -> Column:
    """False when text follows the JSON document, which the parsers would ignore."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1, F.lit(False))


def is_json_object(payload: Column) -> Column:
    """True when the text is one JSON object and nothing else (a repeated key still parses).

    ``json_object_keys`` streams over the outermost object only and is NULL for invalid
    JSON, other JSON values and empty text; it accepts single quotes, the variant does not.
    """
    return (
        F.json_object_keys(payload).isNotNull() & is_one_document(payload) & F.try_parse_json(payload).isNotNull()
    )


def drop_object_field(document: Column, parent: str, name: str) -> Column:
    """A JSON document (variant) as text with key ``name`` removed from its ``parent`` object.

    Every other field keeps its value. Documents without that key are returned as
    they are, since rewriting re-orders keys and normalises numbers.
    """
    top = F.try_variant_get(document, "$", "map<string,variant>")
    inner = F.try_variant_get(document, f"$.{parent}", "map<string,variant>")
    has_field = F.coalesce(F.array_contains(F.map_keys(inner), F.lit(name)), F.lit(False))
    rewritten = F.to_json(
        F.to_variant_object(
            F.map_concat(
                F.map_filter(top, lambda k, v: k != F.lit(parent)),
                F.create_map(
                    F.lit(parent),
                    F.to_variant_object(F.map_filter(inner, lambda k, v: k != F.lit(name))),
                ),
            )
        )
    )
    return F.when(has_field, rewritten).otherwise(F.to_json(document))
