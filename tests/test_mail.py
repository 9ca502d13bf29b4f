"""Order picking, batches and archive reports on hand-made messages."""

import datetime as dt

from pyspark.sql import functions as F

from harvestlake.operators import mail

SCHEMA = ("mailbox string, seq bigint, message_id string, subject string, sender string, "
          "sent_at timestamp, body string, labels array<string>")
T = dt.datetime(2018, 12, 1)


def messages(spark):
    # Senders, subjects and message ids are made up for the test.
    rows = [
        ("INBOX", 1, "<1@x.example>", "Order 1 at greenshop.example", "a@x.example", None, "<p>x</p>", ["Orders"]),
        ("INBOX", 2, "<2@x.example>", "GREENSHOP sale", "b@x.example", T, "b", ["orders"]),
        ("INBOX", 3, "<3@x.example>", None, None, T, None, []),
        ("INBOX", 4, "<4@x.example>", "", "c@x.example", T + dt.timedelta(days=1), "c", ["Orders", "INBOX"]),
        ("INBOX", 5, "<5@x.example>", "greenshop news", "d@x.example", T + dt.timedelta(days=2), "line1\nline2!#x", ["Orders", "Orders"]),
        ("Archive/2019", 7, "<1@x.example>", "Order 1 at greenshop.example", "a@x.example", None, "<p>x</p>", ["Orders"]),
        ("Archive/2019", 7, "<1@x.example>", "Order 1 at greenshop.example", "a@x.example", None, "<p>x</p>", ["Orders"]),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_batches_and_markers(spark):
    df = messages(spark)
    orders = mail.order_messages(df, marker="greenshop.example", size=2)
    got = sorted((r["mailbox"], r["seq"], r["batch_id"]) for r in orders.collect())
    assert got == [("Archive/2019", 7, 0), ("Archive/2019", 7, 0), ("INBOX", 1, 2)]
    broad = {r["seq"] for r in mail.order_messages(df, marker="greenshop", size=2).collect()}
    assert broad == {1, 5, 7}
    record = [r["record"] for r in orders.collect() if r["seq"] == 1][0]
    assert record == "Order 1 at greenshop.example!#null!#<p>x</p>"


def test_every_message_lands_in_one_batch(spark):
    df = messages(spark)
    summary = mail.mail_batch_summary(df, marker="greenshop.example", size=2)
    assert summary.agg(F.sum("messages")).first()[0] == df.count()
    inbox = {r["batch_id"]: r for r in summary.where("mailbox = 'INBOX'").collect()}
    assert sorted(inbox) == [0, 1, 2]
    assert inbox[0]["messages"] == 2 and inbox[0]["orders"] == 0 and inbox[0]["running_orders"] == 0
    assert inbox[2]["orders"] == 1 and inbox[2]["running_orders"] == 1
    assert inbox[1]["first_sent"] == T and inbox[1]["last_sent"] == T
    assert inbox[2]["first_sent"] is None


def test_seq_range(spark):
    orders = mail.order_messages(messages(spark), marker="greenshop", size=2, seq_range=(2, 5))
    assert {(r["seq"], r["batch_id"]) for r in orders.collect()} == {(5, 0)}


def test_sent_text_is_java_style(spark):
    df = spark.createDataFrame([("s", T, "b")], "subject string, sent_at timestamp, body string")
    rec = df.select(mail.message_record(F.col("subject"), F.col("sent_at"), F.col("body"))).first()[0]
    assert rec == "s!#Sat Dec 01 00:00:00 UTC 2018!#b"


def test_running_sum_spans_blocks(spark):
    rows = [("m", i, i % 3) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, b long, v long")
    got = sorted(mail.with_running_sum(df, "k", "b", "v", "run", block=7).collect(), key=lambda r: r["b"])
    total = 0
    for r in got:
        total += r["v"]
        assert r["run"] == total


def test_labels_filters_latest_and_duplicates(spark):
    df = messages(spark)
    labels = {r["label"]: r["messages"] for r in mail.mail_labels(df).collect()}
    assert labels == {"Orders": 5, "orders": 1, "INBOX": 1}
    picked = {r["seq"] for r in mail.label_filtered_messages(df, ["Orders", "INBOX"]).collect()}
    assert picked == {4}
    by_sender = mail.label_filtered_messages(df, ["Orders"], sender="d@x.example").collect()
    assert [r["seq"] for r in by_sender] == [5]
    assert mail.label_filtered_messages(df, []).count() == df.count()
    latest = sorted((r["mailbox"], r["seq"]) for r in mail.latest_messages(df, 2).collect())
    assert latest == [("Archive/2019", 7), ("Archive/2019", 7), ("INBOX", 4), ("INBOX", 5)]
    (dup,) = mail.duplicate_messages(df).collect()
    assert (dup["message_id"], dup["copies"], dup["mailboxes"], dup["exact_repeats"]) == (
        "<1@x.example>", 3, ["Archive/2019", "INBOX"], 1)


def test_latest_messages_plan_limits_before_shuffle(spark):
    plan = mail.latest_messages(messages(spark), 2)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_oldest_first_batches(spark):
    df = messages(spark)
    got = {(r["mailbox"], r["seq"], r["batch_id"]) for r in mail.with_batches(df, 2, newest_first=False).collect()}
    assert ("INBOX", 1, 0) in got and ("INBOX", 2, 0) in got and ("INBOX", 5, 2) in got
    assert ("Archive/2019", 7, 0) in got


def test_null_label_elements_are_not_labels(spark):
    df = spark.createDataFrame([("INBOX", 1, "<1@x>", "s", None, None, None, ["A", None, "A"])], SCHEMA)
    assert {r["label"]: r["messages"] for r in mail.mail_labels(df).collect()} == {"A": 1}


def test_latest_messages_with_sparse_and_dense_numbers(spark):
    rows = [("dense", i, f"s{i}", None) for i in range(1, 301)] + [("dense", 300, "s300", None)]
    rows += [("sparse", i * 1000, f"t{i}", None) for i in range(1, 51)]
    df = spark.createDataFrame(rows, "mailbox string, seq bigint, subject string, sent_at timestamp")
    got = sorted((r["mailbox"], r["seq"]) for r in mail.latest_messages(df, 10, slack=2).collect())
    want = sorted([("dense", 300), ("dense", 300)] + [("dense", i) for i in range(292, 300)]
                  + [("sparse", i * 1000) for i in range(41, 51)])
    assert got == want


def test_number_by_arrival(spark):
    import datetime as dt

    rows = [("INBOX", "p3", dt.datetime(2019, 1, 3)), ("INBOX", "p1", dt.datetime(2019, 1, 1)),
            ("INBOX", "p2", dt.datetime(2019, 1, 1)), ("Archive", "q1", None), ("Archive", "q0", dt.datetime(2018, 1, 1))]
    df = spark.createDataFrame(rows, "mailbox string, path string, sent_at timestamp").withColumn("seq", F.lit(None).cast("bigint"))
    got = {r["path"]: r["seq"] for r in mail.number_by_arrival(df.repartition(3)).collect()}
    assert got == {"p1": 1, "p2": 2, "p3": 3, "q0": 1, "q1": 2}


def test_batches_are_exact_for_large_message_numbers(spark):
    big = 10**15
    rows = [("INBOX", big - i) for i in (0, 499, 500, 999, 1000)]
    df = spark.createDataFrame(rows, "mailbox string, seq bigint")
    got = {r["seq"]: r["batch_id"] for r in mail.with_batches(df, 500).collect()}
    assert got == {big: 0, big - 499: 0, big - 500: 1, big - 999: 1, big - 1000: 2}
