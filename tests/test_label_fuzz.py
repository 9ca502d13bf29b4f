"""Generated labels, odd ones included, read the same by the jobs and by plain Python."""

import random

from test_bruteforce import legacy, units

from harvestlake.operators import demand

NAMES = ["Onion", "Knol-Khol", "baby corn", "Jalapeño", "Mix", "", " Okra", "Tomato "]
SEPS = [" - ", "-", " -", "- ", "  -  ", " - ", " – ", " -- ", "\t-\t", " "]
AMOUNTS = ["1", "0.5", ".5", "250", "1000", "1.5.", "500g to 700", "", "12a", "3 "]
UNITS = ["kg", "Kg", "KGS", "g", "gms.", "grams", "Bunch", "bunch", "bunches", "pc", "pcs", "Pieces", "l", "kgx", ""]
TAILS = ["", "-", ".", " fresh", "-extra", " (approx. 800 g)"]


def labels(n=3000, seed=7):
    rng = random.Random(seed)
    out = [None, "", "-", "---", "kg", "Bunch-", "1-2-3"]
    for _ in range(n):
        out.append(rng.choice(NAMES) + rng.choice(SEPS) + rng.choice(AMOUNTS) + rng.choice(["", " "])
                   + rng.choice(UNITS) + rng.choice(TAILS))
    return out


def test_generated_labels(spark):
    rows = [(1, i, "c", label, 3, None, None, None, 1.0) for i, label in enumerate(labels())]
    df = spark.createDataFrame(rows, "order_number bigint, line_no int, category string, label string, items int, "
                                     "sku string, options string, item_cost double, current_price double")
    got_units = {r["line_no"]: (r["product"], r["amount"], r["unit"]) for r in demand.pack_quantity(df).collect()}
    got_legacy = {r["line_no"]: (r["product"], r["pack_size"]) for r in demand.pack_quantity_legacy(df).collect()}
    for _, line_no, _, label, *_ in rows:
        assert got_units[line_no] == units(label), label
        assert got_legacy[line_no] == legacy(label), label
    parsed = sum(1 for v in got_units.values() if v[1] is not None)
    assert 0 < parsed < len(got_units)
