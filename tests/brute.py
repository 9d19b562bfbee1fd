"""Brute-force, Spark-free versions of the staging and reporting rules, for tests.

Each row is handled one at a time with the standard ``json`` module, so the Spark plans
are checked against an independent reading of the same rules.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone

from sluice.plans import specs

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INTEGER = re.compile(r"^[+-]?[0-9]+$")
ISO = re.compile(
    r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[Tt ](\d{1,2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?)?"
    r"(?:([Zz])|([+-])(\d{2})(?::?(\d{2}))?)?$"
)
UTC = timezone.utc
JAKARTA = timedelta(hours=7)


class StrictError(ValueError):
    pass


def parse(payload):
    try:
        doc = json.loads(payload)
    except (ValueError, TypeError):
        return None
    return doc if isinstance(doc, dict) else None


def java_double(x: float) -> str:
    if x != x or x in (float("inf"), float("-inf")):
        return {True: "NaN"}.get(x != x, "Infinity" if x > 0 else "-Infinity")
    if x == 0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        s = repr(x)
        return s if ("." in s or "e" in s) else s + ".0"
    mant, exp = f"{x:.17e}".split("e")
    r = repr(x)
    digits = r.replace("-", "").replace(".", "").lstrip("0").split("e")[0].rstrip("0") or "0"
    sign = "-" if x < 0 else ""
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{int(mant and exp)}"


def scalar(value):
    if value is None or isinstance(value, (dict, list)):
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return java_double(value)
    return value


def json_value(doc, path):
    node = doc
    for step in path.split("."):
        if not isinstance(node, dict) or step not in node:
            return None
        node = node[step]
    return scalar(node)


def to_double(text):
    return float(text) if text is not None and DECIMAL.match(text) else None


def to_bigint(text):
    return int(text) if text is not None and INTEGER.match(text) else None


def to_boolean(text):
    if text is None:
        return None
    return {"true": True, "false": False}.get(text.lower())


def to_timestamp(text):
    if text is None:
        return None
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, hh, mm, ss, frac, z, sign, oh, om = m.groups()
    try:
        micro = int((frac or "0").ljust(6, "0")[:6])
        t = datetime(int(y), int(mo), int(d), int(hh or 0), int(mm or 0), int(ss or 0), micro, tzinfo=UTC)
    except ValueError:
        return None
    if sign:
        off = timedelta(hours=int(oh), minutes=int(om or 0))
        t = t - off if sign == "+" else t + off
    return t


CONV = {"double": to_double, "bigint": to_bigint, "boolean": to_boolean, "timestamp": to_timestamp}


def trim(text):
    return None if text is None else re.sub(r"^\s+|\s+$", "", text)


def convert(text, field):
    if field.kind == "string":
        return text
    if field.kind == "key":
        return trim(text)
    value = CONV[field.kind](text)
    if field.mode == "strict" and text is not None and value is None:
        raise StrictError(f"{field.column}: {text!r}")
    return value


def aware(ts):
    if ts is None:
        return None
    return ts if ts.tzinfo else ts.replace(tzinfo=UTC)


def row_fields(doc, fields):
    return {f.column: convert(json_value(doc, f.path) if doc is not None else None, f) for f in fields}


def newest(rows, key, order):
    """Keep per key the row greatest under ``order`` (a function giving a sort key)."""
    best = {}
    for r in rows:
        k = r[key]
        if k not in best or order(r) > order(best[k]):
            best[k] = r
    return list(best.values())


def ts_key(t):
    return (t is not None, t or datetime.min.replace(tzinfo=UTC))


def transactions(raw):
    out = []
    for payload, ingested in raw:
        row = row_fields(parse(payload), specs.TRANSACTION_FIELDS)
        row["ingested_at"] = aware(ingested)
        out.append(row)
    return out


def stage_transactions(raw):
    rows = [r for r in transactions(raw) if r["ta_id"] is not None]
    return newest(rows, "ta_id", lambda r: (ts_key(r["updated_at"]), r["ingested_at"]))


def users(raw):
    out = []
    for payload, ingested in raw:
        doc = parse(payload)
        base = row_fields(doc, specs.USER_DOCUMENT_FIELDS)
        arr = doc.get("user") if doc is not None else None
        if not isinstance(arr, list):
            continue
        for pos, el in enumerate(arr):
            row = dict(base)
            row.update(row_fields(el if isinstance(el, dict) else None, specs.USER_ELEMENT_FIELDS))
            row["ingested_at"] = aware(ingested)
            row["_pos"] = pos
            out.append(row)
    return out


def stage_users(raw):
    rows = [r for r in users(raw) if r["ta_id"] is not None]
    best = newest(rows, "ta_id", lambda r: (ts_key(r["updated_at"]), r["ingested_at"], -r["_pos"]))
    for r in best:
        del r["_pos"]
    return best


def _joined(doc, name):
    arr = doc.get(specs.BOX_ERROR_ARRAY_PATH) if doc is not None else None
    if not isinstance(arr, list):
        return ""
    vals = [scalar(el.get(name)) if isinstance(el, dict) else None for el in arr]
    return specs.BOX_ERROR_SEPARATOR.join(v for v in vals if v is not None)


def boxes(raw):
    out = []
    for payload, ingested in raw:
        doc = parse(payload)
        row = row_fields(doc, specs.BOX_FIELDS)
        row["box_error_messages"] = _joined(doc, "message")
        row["box_error_code"] = _joined(doc, "code")
        row["ingested_at"] = aware(ingested)
        out.append(row)
    return out


def stage_boxes(raw):
    best = newest(boxes(raw), "box_id", lambda r: (ts_key(r["updatedat"]), r["ingested_at"]))
    for r in best:
        del r["ingested_at"]
    return best


def stage_partners(raw):
    rows = []
    for payload, ingested in raw:
        row = row_fields(parse(payload), specs.PARTNER_FIELDS)
        row["ingested_at"] = aware(ingested)
        rows.append(row)
    best = newest(rows, "_id", lambda r: (ts_key(r["updatedat"]), r["ingested_at"]))
    for r in best:
        del r["ingested_at"]
    return best


def local(ts):
    return None if ts is None else (ts.astimezone(UTC) + JAKARTA).replace(tzinfo=None)


def half_up(x, places=2):
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def enriched(t_rows, u_rows, b_rows, p_rows):
    users_by = {}
    for u in u_rows:
        users_by.setdefault(u["ta_id"], []).append(u)
    boxes_by = {}
    for b in b_rows:
        if b["box_id"] is not None:
            boxes_by.setdefault(b["box_id"], []).append(b)
    partners_by = {}
    for p in p_rows:
        if p["user__id"] is not None:
            partners_by.setdefault(p["user__id"], []).append(p)
    out = []
    for t in t_rows:
        for u in users_by.get(t["ta_id"], [None]):
            for b in boxes_by.get(t["box_id"], [None]) if t["box_id"] is not None else [None]:
                for p in partners_by.get(t["user_id"], [None]) if t["user_id"] is not None else [None]:
                    u_, b_, p_ = u or {}, b or {}, p or {}
                    s, e = t["ta_start_time"], t["ta_end_time"]
                    dur = None
                    if s is not None and e is not None:
                        secs = int(e.timestamp() // 1) - int(s.timestamp() // 1)
                        dur = half_up(secs / 60)
                    brand = t["user_brand_partner"]
                    out.append({
                        "ta_id": t["ta_id"], "name": b_.get("name"), "box_city": b_.get("city"),
                        "region": b_.get("region"), "username": u_.get("username"),
                        "group_name": b_.get("group_name"),
                        "vp_status": "Yes" if p_.get("partner_type_volume_partner") is True else "No",
                        "ta_start_time_wib": local(s), "ta_end_time_wib": local(e),
                        "updated_at": local(t["updated_at"]), "duration_minute": dur,
                        **{c: t[c] for c in (
                            "ta_uco_volume", "ta_slops_volume", "ta_uco_weight", "ta_slops_weight",
                            "uco_approved", "amount", "bonus", "fare", "total_amount", "method",
                            "density", "detail_transaction", "box_brand_partner", "alcohol_level")},
                        "box_postcode": b_.get("postcode"), "full_name": u_.get("full_name"),
                        "user_type": u_.get("user_type"), "email": u_.get("email"),
                        "phone_number": u_.get("phone_number"), "user_city": u_.get("city"),
                        "user_postcode": u_.get("postcode"), "user_region": u_.get("region"),
                        "referral_code": u_.get("referral_code"),
                        "partner_account": p_.get("partner_account"),
                        "contact_legal_name": p_.get("contact_legal_name"),
                        "box_model": b_.get("model"),
                        "user_type_apps": "ucollectapps" if brand in (None, "artotel", "greenbooks") else brand,
                        "referral_code_user": "no referral code" if u_.get("referral_code") is None else u_.get("referral_code"),
                    })
    return out


def deposits(t_rows, u_rows, b_rows, p_rows):
    """The reporting rows reduced to one per transaction; vp_status 'Yes' if any says so."""
    out = {}
    for r in enriched(t_rows, u_rows, b_rows, p_rows):
        k = r["ta_id"]
        if k not in out:
            out[k] = dict(r)
        elif r["vp_status"] == "Yes":
            out[k]["vp_status"] = "Yes"
    return list(out.values())


def total(values):
    vals = [v for v in values if v is not None]
    return sum(vals) if vals else None


def median(values):
    s = sorted(values)
    n = len(s)
    return (s[n // 2] if n % 2 else (s[n // 2 - 1] + s[n // 2]) / 2) if n else None
