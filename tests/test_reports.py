"""Reports against brute-force Python over the same staged rows."""

from collections import defaultdict
from datetime import timedelta

import pytest

import brute
from compare import diff, norm
from sluice.functions.json import is_json_object
from sluice.plans import identity, quality, reports
from sluice.plans.reporting import deposits
from sluice.plans.staging import parse_transactions, stage_boxes, stage_partners, stage_transactions, stage_users
from sluice.session import configure
from sluice.sources.tables import read_raw
from test_staging import raw_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def ctx(request, spark, small_dir, odd_dir):
    folder = small_dir if request.param == "sf0.001" else odd_dir
    configure(spark)
    raw = {f: read_raw(spark, folder, f) for f in ("transactions", "boxes", "partners")}
    tx = raw_rows(folder, "raw_api")
    t, u = brute.stage_transactions(tx), brute.stage_users(tx)
    b, p = brute.stage_boxes(raw_rows(folder, "raw_api_box")), brute.stage_partners(raw_rows(folder, "raw_api_vp"))
    st, su = stage_transactions(raw["transactions"]), stage_users(raw["transactions"])
    sb, sp = stage_boxes(raw["boxes"]), stage_partners(raw["partners"])
    return {
        "folder": folder, "raw": raw, "tx": tx, "t": t, "u": u, "b": b, "p": p,
        "e": brute.deposits(t, u, b, p), "st": st, "su": su, "sb": sb, "sp": sp,
        "se": deposits(st, su, sb, sp),
    }


def same(df, expected, cols):
    have = [tuple(norm(r[c]) for c in cols) for r in df.collect()]
    want = [tuple(norm(v) for v in row) for row in expected]
    assert diff(have, want) == ([], [])


def test_daily_box_volume(ctx):
    groups = defaultdict(list)
    for r in ctx["e"]:
        day = r["ta_start_time_wib"].date() if r["ta_start_time_wib"] else None
        groups[(r["name"], day)].append(r)
    want = [
        (n, d, len(rs), brute.total(x["ta_uco_volume"] for x in rs), brute.total(x["ta_uco_weight"] for x in rs),
         brute.total(x["amount"] for x in rs), sum(1 for x in rs if x["uco_approved"] is True))
        for (n, d), rs in groups.items()
    ]
    same(reports.daily_box_volume(ctx["se"]), want, ["name", "day", "deposits", "uco_volume", "uco_weight", "amount", "approved"])


def test_vp_share_daily(ctx):
    groups = defaultdict(list)
    for r in ctx["e"]:
        groups[r["ta_start_time_wib"].date() if r["ta_start_time_wib"] else None].append(r)
    want = []
    for d, rs in groups.items():
        vol = brute.total(x["ta_uco_volume"] for x in rs)
        vp = brute.total(x["ta_uco_volume"] for x in rs if x["vp_status"] == "Yes") or 0.0
        want.append((d, vol, vp, vp / vol if vol else None))
    same(reports.vp_share_daily(ctx["se"]), want, ["day", "uco_volume", "vp_volume", "share"])


def test_user_profiles(ctx):
    by_ta = {r["ta_id"]: r for r in ctx["t"]}
    groups = defaultdict(list)
    for u in ctx["u"]:
        t = by_ta.get(u["ta_id"])
        if t and t["user_id"] is not None:
            groups[t["user_id"]].append(u)
    want = []
    for user, rs in groups.items():
        best = max(rs, key=lambda r: (brute.ts_key(r["updated_at"]), r["ingested_at"]))
        want.append((user, best["username"], best["email"], best["updated_at"], len(rs)))
    same(reports.user_profiles(ctx["su"], ctx["st"]), want, ["user_id", "username", "email", "as_of_update", "transactions"])


def test_repeat_deposit_intervals(ctx):
    groups = defaultdict(list)
    for r in ctx["t"]:
        if r["user_id"] is not None and r["ta_start_time"] is not None:
            groups[r["user_id"]].append(r["ta_start_time"])
    want = []
    for user, ts in groups.items():
        ts.sort()
        gaps = [(b - a).total_seconds() / 3600 for a, b in zip(ts, ts[1:])]
        if gaps:
            want.append((user, len(gaps), brute.median(gaps)))
    same(reports.repeat_deposit_intervals(ctx["st"]), want, ["user_id", "intervals", "median_hours"])


def test_user_cohort_retention(ctx):
    weeks = defaultdict(set)
    for r in ctx["t"]:
        if r["user_id"] is not None and r["ta_start_time"] is not None:
            d = r["ta_start_time"].date()
            weeks[r["user_id"]].add(d - timedelta(days=d.weekday()))
    cohort = {u: min(ws) for u, ws in weeks.items()}
    sizes = defaultdict(int)
    for c in cohort.values():
        sizes[c] += 1
    active = defaultdict(int)
    for u, ws in weeks.items():
        for w in ws:
            active[(cohort[u], (w - cohort[u]).days // 7)] += 1
    want = [(c, k, sizes[c], n) for (c, k), n in active.items()]
    same(reports.user_cohort_retention(ctx["st"]), want, ["cohort_week", "week_offset", "cohort_size", "active"])


def test_top_users_by_volume(ctx):
    groups = defaultdict(list)
    for r in ctx["t"]:
        if r["user_id"] is not None:
            groups[r["user_id"]].append(r)
    scored = [(u, brute.total(x["ta_uco_volume"] for x in rs), len(rs)) for u, rs in groups.items()]
    scored = sorted([s for s in scored if s[1] is not None], key=lambda s: (-s[1], s[0]))[:10]
    want = [(i + 1, u, v, n) for i, (u, v, n) in enumerate(scored)]
    same(reports.top_users_by_volume(ctx["st"]), want, ["rank", "user_id", "uco_volume", "deposits"])


def test_identity_clusters(ctx):
    by_ta = defaultdict(list)
    for u in ctx["u"]:
        by_ta[u["ta_id"]].append(u)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    def link(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    nodes = {t["user_id"] for t in ctx["t"] if t["user_id"] is not None}
    owner = {}
    for t in ctx["t"]:
        if t["user_id"] is None:
            continue
        for u in by_ta.get(t["ta_id"], []):
            for ident in (
                ("p", brute.trim(u["phone_number"])) if u["phone_number"] is not None else None,
                ("e", brute.trim(u["email"]).lower()) if u["email"] is not None else None,
            ):
                if ident and ident[1]:
                    link(t["user_id"], owner.setdefault(ident, t["user_id"]))
    size = defaultdict(int)
    for n in nodes:
        size[find(n)] += 1
    want = [(n, find(n), size[find(n)]) for n in nodes]
    same(identity.identity_clusters(ctx["st"], ctx["su"]), want, ["user_id", "cluster_id", "size"])


def test_transaction_version_stats(ctx):
    groups = defaultdict(list)
    for r in brute.transactions(ctx["tx"]):
        if r["ta_id"] is not None:
            groups[r["ta_id"]].append(r)
    want = [
        (k, len(rs), len({r["updated_at"] for r in rs if r["updated_at"] is not None}),
         min((r["updated_at"] for r in rs if r["updated_at"]), default=None),
         max((r["ingested_at"] for r in rs)))
        for k, rs in groups.items()
    ]
    df = reports.transaction_version_stats(parse_transactions(ctx["raw"]["transactions"]))
    same(df, want, ["ta_id", "deliveries", "versions", "first_updated", "last_ingested"])


def test_duplicate_deliveries(ctx):
    want = []
    for feed, name in (("transactions", "raw_api"), ("boxes", "raw_api_box"), ("partners", "raw_api_vp")):
        days = defaultdict(list)
        for p, i in raw_rows(ctx["folder"], name):
            days[brute.aware(i).date()].append((p, brute.aware(i)))
        for d, rows in days.items():
            want.append((feed, d, len(rows), len(rows) - len(set(rows)), len(rows) - len({p for p, _ in rows})))
    same(reports.duplicate_deliveries(ctx["raw"]), want, ["feed", "ingest_date", "rows", "exact_repeats", "payload_repeats"])


def test_malformed_payloads(ctx):
    want = []
    for feed, name in (("transactions", "raw_api"), ("boxes", "raw_api_box"), ("partners", "raw_api_vp")):
        for p, i in raw_rows(ctx["folder"], name):
            if brute.parse(p) is None:
                want.append((feed, p))
    same(quality.malformed_payloads(ctx["raw"]), want, ["feed", "payload"])


def test_unknown_payload_fields(ctx):
    def walk(node, prefix, out):
        if isinstance(node, dict):
            for k, v in node.items():
                path = f"{prefix}.{k}" if prefix else k
                out.add(path)
                walk(v, path, out)
        elif isinstance(node, list):
            for v in node:
                walk(v, f"{prefix}[]", out)

    want = []
    for feed, name in (("transactions", "raw_api"), ("boxes", "raw_api_box"), ("partners", "raw_api_vp")):
        known = quality.known_paths(feed)
        counts = defaultdict(int)
        for p, i in raw_rows(ctx["folder"], name):
            doc = brute.parse(p)
            if doc is None:
                continue
            paths = set()
            walk(doc, "", paths)
            for path in paths - known:
                counts[path] += 1
        want += [(feed, path, n) for path, n in counts.items()]
    same(quality.unknown_payload_fields(ctx["raw"]), want, ["feed", "path", "rows"])


def test_partner_strict_violations(spark, ctx):
    # Made-up partner documents with values that a strict conversion rejects.
    docs = ['{"_id":"p1","fixed_price":"1.5","active":"yes","disableAt":""}', '{"_id":"p2","fixed_price":3}', "{broken"]
    raw = spark.createDataFrame([(d, None) for d in docs], "payload string, ingested_at timestamp")
    got = sorted((r["column"], r["value"]) for r in quality.partner_strict_violations(raw).collect())
    assert got == [("active", "yes"), ("disableAt", ""), ("fixed_price", "1.5")]


def test_box_poll_gaps(ctx):
    times = defaultdict(set)
    for r in brute.boxes(raw_rows(ctx["folder"], "raw_api_box")):
        if r["box_id"] is not None:
            times[r["box_id"]].add(r["ingested_at"])
    want = []
    for box, ts in times.items():
        ts = sorted(ts)
        for a, b in zip(ts, ts[1:]):
            h = (b - a).total_seconds() / 3600
            if h > 13:
                want.append((box, a, b, h))
    from sluice.plans.staging import parse_boxes

    same(reports.box_poll_gaps(parse_boxes(ctx["raw"]["boxes"])), want, ["box_id", "gap_start", "gap_end", "gap_hours"])


def test_is_json_object(spark):
    docs = ['{"a":1}', '{"a":1,"a":2}', '{"a": tru', "", "[1]", '"s"', "  {}"]
    df = spark.createDataFrame([(d,) for d in docs], "payload string")
    assert [r[0] for r in df.select(is_json_object(df.payload)).collect()] == [True, True, False, False, False, False, True]


def grouped(rows, key):
    out = defaultdict(list)
    for r in rows:
        out[key(r)].append(r)
    return out


def test_hourly_deposit_profile(ctx):
    rows = [r for r in ctx["e"] if r["ta_start_time_wib"] is not None]
    want = [
        (region, hour, len(rs), len({r["ta_start_time_wib"].date() for r in rs}), brute.total(r["ta_uco_volume"] for r in rs))
        for (region, hour), rs in grouped(rows, lambda r: (r["region"], r["ta_start_time_wib"].hour)).items()
    ]
    same(reports.hourly_deposit_profile(ctx["se"]), want, ["region", "hour", "deposits", "days", "uco_volume"])


def test_daily_region_volume(ctx):
    day = lambda r: r["ta_start_time_wib"].date() if r["ta_start_time_wib"] else None
    want = [
        (region, d, len(rs), brute.total(r["ta_uco_volume"] for r in rs),
         len({r["name"] for r in rs if r["name"] is not None}), len({r["username"] for r in rs if r["username"] is not None}))
        for (region, d), rs in grouped(ctx["e"], lambda r: (r["region"], day(r))).items()
    ]
    same(reports.daily_region_volume(ctx["se"]), want, ["region", "day", "deposits", "uco_volume", "boxes", "users"])


def test_brand_and_referral_breakdowns(ctx):
    want = [(a, b, len(rs), brute.total(r["ta_uco_volume"] for r in rs))
            for (a, b), rs in grouped(ctx["e"], lambda r: (r["user_type_apps"], r["box_brand_partner"])).items()]
    same(reports.brand_partner_breakdown(ctx["se"]), want, ["user_type_apps", "box_brand_partner", "deposits", "uco_volume"])
    want = [(code, len({r["username"] for r in rs if r["username"] is not None}), len(rs), brute.total(r["ta_uco_volume"] for r in rs))
            for code, rs in grouped(ctx["e"], lambda r: r["referral_code_user"]).items()]
    same(reports.referral_code_summary(ctx["se"]), want, ["referral_code_user", "users", "deposits", "uco_volume"])


def test_durations(ctx):
    neg = [(r["ta_id"], r["name"], r["duration_minute"]) for r in ctx["e"] if r["duration_minute"] is not None and r["duration_minute"] < 0]
    same(reports.negative_duration_deposits(ctx["se"]), neg, ["ta_id", "name", "duration_minute"])

    def pct(values, p):
        s = sorted(values)
        pos = p * (len(s) - 1)
        lo, hi = int(pos), min(int(pos) + 1, len(s) - 1)
        return s[lo] + (s[hi] - s[lo]) * (pos - lo)

    rows = [r for r in ctx["e"] if r["duration_minute"] is not None]
    want = [(n, len(rs), pct([r["duration_minute"] for r in rs], 0.5), pct([r["duration_minute"] for r in rs], 0.9),
             min(r["duration_minute"] for r in rs), max(r["duration_minute"] for r in rs))
            for n, rs in grouped(rows, lambda r: r["name"]).items()]
    same(reports.deposit_duration_stats(ctx["se"]), want,
         ["name", "deposits", "median_minutes", "p90_minutes", "min_minutes", "max_minutes"])


def test_partner_volume_summary(ctx):
    per_user = grouped([r for r in ctx["t"] if r["user_id"] is not None], lambda r: r["user_id"])
    want = []
    for p in ctx["p"]:
        if p["_id"] is None:
            continue
        rs = per_user.get(p["user__id"], []) if p["user__id"] is not None else []
        collected = brute.total(r["ta_uco_volume"] for r in rs) or 0.0
        exp = p["expected_volume"]
        want.append((p["_id"], len(rs), collected, collected / exp if exp else None))
    same(reports.partner_volume_summary(ctx["sp"], ctx["st"]), want, ["_id", "deposits", "collected", "ratio"])


def test_idle_boxes(ctx):
    from datetime import datetime, timezone

    as_of = datetime(2026, 1, 31, tzinfo=timezone.utc)
    per_box = grouped([r for r in ctx["t"] if r["box_id"] is not None], lambda r: r["box_id"])
    want = []
    for b in ctx["b"]:
        if b["box_id"] is None:
            continue
        starts = [r["ta_start_time"] for r in per_box.get(b["box_id"], []) if r["ta_start_time"] is not None]
        if not any(s >= as_of - timedelta(days=7) for s in starts):
            want.append((b["box_id"], b["name"], max(starts) if starts else None))
    same(reports.idle_boxes(ctx["sb"], ctx["st"], as_of), want, ["box_id", "name", "last_start"])


def test_approximate_reports_within_tolerance(spark, ctx):
    users = grouped([r for r in ctx["t"] if r["user_id"] is not None], lambda r: r["user_id"])
    n = sum(len(rs) for rs in users.values())
    got = {r["user_id"]: r["deposits"] for r in reports.heavy_users(ctx["st"], n).collect()}
    for user, rs in users.items():
        if len(rs) >= 0.01 * n:
            assert abs(got[user] - len(rs)) <= 0.001 * n
    assert all(len(users[u]) >= 0.009 * n for u in got)

    exact = grouped(ctx["e"], lambda r: (r["name"], r["ta_start_time_wib"].date() if r["ta_start_time_wib"] else None))
    approx = {(r["name"], r["day"]): r["users"] for r in reports.approx_distinct_users_by_box_day(ctx["se"]).collect()}
    for k, rs in exact.items():
        true = len({r["username"] for r in rs if r["username"] is not None})
        assert abs(approx[k] - true) <= 0.05 * true

    for r in reports.approx_volume_quantiles_by_region(ctx["se"]).collect():
        vols = sorted(x["ta_uco_volume"] for x in ctx["e"] if x["region"] == r["region"] and x["ta_uco_volume"] is not None)
        assert r["n"] == len(vols)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(vols) if v == r[col]]
            assert ranks and min(abs(k - q * len(vols)) for k in ranks) <= 0.01 * len(vols) + 1


def test_fetch_attempts_report(spark, ctx):
    import pyarrow.parquet as pq

    from sluice.sources.pages import fetch_attempts_report, land_pages
    from sluice.sources.tables import read_table, table_path

    pages = pq.read_table(table_path(ctx["folder"], "api_pages")).to_pylist()
    df = read_table(spark, ctx["folder"], "api_pages")
    landed = defaultdict(int)
    for feed_rows in land_pages(df).values():
        for r in feed_rows.collect():
            landed[r["fetch_id"]] += 1
    want = []
    for fetch, rs in grouped(pages, lambda r: r["fetch_id"]).items():
        per_request = grouped(rs, lambda r: r["skip"])
        gave_up = any(all(x["status_code"] != 200 for x in req) for req in per_request.values())
        want.append((fetch, rs[0]["feed"], len(per_request), len(rs), sum(1 for x in rs if x["status_code"] != 200),
                     gave_up, landed.get(fetch, 0)))
    same(fetch_attempts_report(df), want, ["fetch_id", "feed", "requests", "attempts", "failed_attempts", "gave_up", "records"])
