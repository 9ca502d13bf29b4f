"""Refunds, active buyers, sessions, catalogue suggestions and order sales, against direct computations."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import norm
from harvestlake.functions.labels import parse_pack
from harvestlake.operators import catalog, listening, mail, sales
from harvestlake.plans import catalog as catalog_plans
from harvestlake.plans import mail as mail_plans
from harvestlake.plans import sales as sales_plans
from harvestlake.sources.tables import SCHEMAS, read_table
from harvestlake.streaming.sales import latest_snapshot

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def rows_of(df) -> list[tuple]:
    return sorted((norm(r) for r in df.collect()), key=str)


@FOLDERS
def test_refunds_meet_the_last_large_enough_sale(spark, data_root, folder):
    path = str(data_root / folder)
    once = {r.sale_id: r for r in read_table(spark, path, "sales_export").collect()}
    known = lambda r: r.customer_id is not None and r.order_date is not None and r.first_name != "Guest"
    by_customer = defaultdict(list)
    for r in once.values():
        if known(r) and r.order_subtotal is not None:
            by_customer[r.customer_id].append(r)
    expected = []
    for r in once.values():
        if r.order_subtotal is not None and r.order_subtotal < 0:
            paid = [s for s in by_customer[r.customer_id] if s.order_subtotal >= -r.order_subtotal
                    and dt.timedelta(0) < r.order_date - s.order_date <= dt.timedelta(days=30)] if known(r) else []
            best = max(paid, key=lambda s: (s.order_date, s.sale_id), default=None)
            expected.append((r.sale_id, r.customer_id, r.order_date, -r.order_subtotal,
                             *((best.sale_id, best.order_date, best.order_subtotal) if best else (None,) * 3)))
    assert rows_of(sales_plans.refund_matches_job(spark, path)) == sorted(map(norm, expected), key=str)
    assert any(e[4] for e in expected)


@FOLDERS
def test_active_buyers_from_stored_days(spark, data_root, folder, scratch):
    path = str(data_root / folder)
    feed = read_table(spark, path, "sales_export")
    by_day = defaultdict(set)
    for r in feed.where("order_date is not null").select("order_date", "customer_id").collect():
        by_day[r.order_date.date()].add(r.customer_id)
    late = max(by_day) - dt.timedelta(days=40)
    sales_plans.add_buyer_summaries(spark, feed.where(F.col("order_date") < F.lit(late)), f"{scratch}/store")
    for _ in range(2):
        summaries = sales_plans.add_buyer_summaries(spark, feed.where(F.col("order_date") >= F.lit(late)), f"{scratch}/store")
    assert summaries.count() == len(by_day)
    for found in (sales_plans.active_buyers_job(spark, path), sales.distinct_buyers(summaries, {"buyers_7d": 7, "buyers_30d": 30})):
        rows = found.collect()
        assert {r.sale_date for r in rows} == by_day.keys() and len(rows) == len(by_day)
        for r in rows:
            for days, value in ((7, r.buyers_7d), (30, r.buyers_30d)):
                exact = len(set().union(*(by_day.get(r.sale_date - dt.timedelta(days=i), set()) for i in range(days))) - {None})
                assert abs(value - exact) <= max(2, 0.05 * exact)


def sessions_of(plays: list[tuple], gap: dt.timedelta) -> list[tuple]:
    by_user = defaultdict(list)
    for user, ts, track in plays:
        if ts is not None:
            by_user[user].append((ts, track))
    sessions = []
    for user, own in by_user.items():
        part = []
        for ts, track in sorted(own):
            if part and ts - part[-1][0] >= gap:
                sessions.append((user, part))
                part = []
            part.append((ts, track))
        sessions.append((user, part))
    return [(u, p[0][0], p[-1][0], len(p), len({t for _, t in p})) for u, p in sessions]


def test_sessions_cross_midnights(spark):
    start = dt.datetime(2019, 5, 1, 22)
    long = [("a", start + i * dt.timedelta(minutes=29), f"t{i % 5}") for i in range(200)]
    plays = [*long, ("a", long[-1][1] + dt.timedelta(minutes=31), "t1"), ("b", None, "x"), ("b", start, "x"), ("b", start, "x")]
    df = spark.createDataFrame(plays, "user_id string, ts timestamp, track_id string")
    assert rows_of(listening.listening_sessions(df)) == sorted(map(norm, sessions_of(plays, dt.timedelta(minutes=30))), key=str)
    assert listening.listening_sessions(df.limit(0)).count() == 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@FOLDERS
def test_suggestions_equal_a_comparison_of_all_pairs(spark, data_root, folder):
    path = str(data_root / folder)
    entries = catalog.usable_entries(catalog.catalog_entries(read_table(spark, path, "commodity_lines"))).collect()
    labels = read_table(spark, path, "order_export").select(parse_pack(F.col("label")).product.alias("p")).distinct().collect()
    products = {(r.p or "").strip() for r in labels} | {r["product"].strip() for r in read_table(spark, path, "price_products").collect()}
    keys = {e.lookup_key for e in entries}
    searched = [p for p in products if p and p.split()[0] not in keys]
    near = lambda p, n: abs(len(p) - len(n)) <= 2 and edits(p.lower(), n.lower())
    expected = [(p, e.line_no, e.name, e.code, d) for p in searched for e in entries if (d := near(p, e.name)) is not False and d <= 2]
    assert rows_of(catalog_plans.catalog_suggestions_job(spark, path)) == sorted(expected, key=str)
    assert expected


def test_suggestions_for_short_and_odd_names(spark):
    names = ["a", "ab", "abc", "Kohlrabi", "Kohlrabi", "aaaaaa", "é\U0001F600x"]
    entries = spark.createDataFrame([(i, n, i) for i, n in enumerate(names)], "line_no bigint, name string, code int")
    wanted = ["x", "xy", "ba", "Kohl-Rabi", "kohlrab", "aaaaaaaa", "", None, " ", "e\U0001F600x", "bc", "zzzz"]
    for k in (0, 1, 2, 3):
        found = catalog.catalog_suggestions(spark.createDataFrame([(w,) for w in wanted], "product string"), entries, k)
        expected = [(w, i, n, i, edits(w.lower(), n.lower())) for w in wanted if w and w.strip() for i, n in enumerate(names)
                    if edits(w.lower(), n.lower()) <= k and w not in names]
        assert rows_of(found) == sorted(expected, key=str)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


@FOLDERS
def test_order_sales_add_up(spark, data_root, folder):
    path = str(data_root / folder)
    labels = read_table(spark, path, "order_export").select(parse_pack(F.col("label")).product.alias("p"), "category").collect()
    counts = defaultdict(Counter)
    for r in labels:
        if r.p is not None and r.category and r.category.strip():
            counts[r.p.lower()][r.category.strip().lower()] += 1
    usual = {p: min(c, key=lambda x: (-c[x], x.encode())) for p, c in counts.items()}
    groups = defaultdict(list)
    for r in mail.order_mail_items(read_table(spark, path, "mail_messages")).collect():
        category, month = usual.get(r["product"].lower()), r.sent_at and r.sent_at.date().replace(day=1)
        for key in (("category_month", category, month), ("category", category, None), ("month", None, month), ("total", None, None)):
            groups[key].append(r)
    expected = {k: (len(v), len({r.message_id for r in v}), sum(r.quantity * r.price for r in v)) for k, v in groups.items()}
    rows = mail_plans.order_sales_report_job(spark, path).collect()
    assert len(rows) == len(expected)
    for r in rows:
        assert tuple(r)[3:] == pytest.approx(expected[tuple(r)[:3]])


def message_store_of(messages: list, size: int) -> list[tuple]:
    lowest = {}
    for m in messages:
        lowest[m.mailbox] = min(m.seq, lowest.get(m.mailbox, m.seq))
    copies = defaultdict(list)
    for m in messages:
        copies[m.message_id].append(m)
    rows = []
    for key, own in copies.items():
        first = min(own, key=lambda m: (m.mailbox.encode(), m.seq))
        labels = {x for m in own for x in m.labels if x is not None} | {m.mailbox for m in own}
        rows.append((key, first.mailbox, first.seq, first.subject, first.sender, first.sent_at, first.body, sorted(labels, key=str.encode),
                     "greencrate.example" in (first.subject or ""), (first.seq - lowest[first.mailbox]) // size))
    return sorted(map(norm, rows), key=str)


@FOLDERS
def test_message_store_resumes(spark, data_root, folder, scratch):
    path = str(data_root / folder)
    messages = read_table(spark, path, "mail_messages")
    expected = message_store_of(messages.collect(), 50)
    assert rows_of(mail_plans.message_store_job(spark, path, size=50)) == expected
    stopped = mail_plans.load_messages(spark, messages, f"{scratch}/store", size=50, batches=3, steps=2)
    batches = defaultdict(lambda: defaultdict(list))
    for m in sorted(messages.collect(), key=lambda m: m.seq):
        own = batches[m.mailbox]
        own[(m.seq - (next(iter(own.values()))[0].seq if own else m.seq)) // 50].append(m)
    oldest = [m for own in batches.values() for batch in sorted(own)[:6] for m in own[batch]]
    assert rows_of(stopped) == message_store_of(oldest, 50)
    for _ in range(2):
        assert rows_of(mail_plans.load_messages(spark, messages, f"{scratch}/store", size=50, batches=100)) == expected


def test_order_numbers_in_subjects(spark):
    subjects = {"New order 123456 - greencrate.example": 123456, "ORDER#12 greencrate.example": 12, "order #7 greencrate.example": 7,
                "Order # 5 greencrate.example": None, "greencrate.example": None, f"order {'9' * 20} greencrate.example": None}
    body = "<table><tr><td>Onion</td><td>2</td><td>30.5</td></tr></table>"
    rows = [("INBOX", i, str(i), subject, None, None, body, []) for i, subject in enumerate(subjects)]
    found = mail.order_mail_items(spark.createDataFrame(rows, SCHEMAS["mail_messages"])).collect()
    assert {int(r.message_id): r.order_number for r in found} == dict(enumerate(subjects.values()))
