"""Randomised checks of the distributed algorithms against plain Python."""

import random

from harvestlake.operators import mail


def test_latest_messages_random_mailboxes(spark):
    rng = random.Random(5)
    rows = []
    for box in range(6):
        seq = 0
        for _ in range(rng.randint(0, 400)):
            seq += rng.choice([1, 1, 1, 2, 50, 5000])
            for _copy in range(rng.choice([1, 1, 1, 2, 3])):
                rows.append((f"box{box}", seq, f"s{seq}", None))
    df = spark.createDataFrame(rows, "mailbox string, seq bigint, subject string, sent_at timestamp").repartition(5)
    for n in (1, 7, 60, 1000):
        got = sorted((r["mailbox"], r["seq"]) for r in mail.latest_messages(df, n).collect())
        want = []
        for box in {r[0] for r in rows}:
            want += sorted(((b, s) for b, s, _, _ in rows if b == box), key=lambda t: -t[1])[:n]
        assert got == sorted(want), n


def test_running_sum_random_blocks(spark):
    rng = random.Random(9)
    rows = [(f"k{k}", b, rng.randint(0, 5)) for k in range(3) for b in rng.sample(range(3000), rng.randint(1, 300))]
    df = spark.createDataFrame(rows, "k string, b long, v long").repartition(4)
    for block in (1, 7, 64, 5000):
        got = {(r["k"], r["b"]): r["run"] for r in mail.with_running_sum(df, "k", "b", "v", "run", block=block).collect()}
        for key in {r[0] for r in rows}:
            total = 0
            for _, b, v in sorted(r for r in rows if r[0] == key):
                total += v
                assert got[(key, b)] == total, (block, key, b)
