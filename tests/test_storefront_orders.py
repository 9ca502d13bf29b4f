"""Orders of the web store's export, against a direct computation."""

from collections import Counter, defaultdict

import pytest

from harvestlake.operators.storefront import ORDER_FIELDS
from harvestlake.plans.storefront import storefront_orders_job
from harvestlake.sources.tables import STOREFRONT_COLUMNS, read_table

BLANKS = " \t\n\x0b\f\r"


def values_of(rows, name):
    """The values of a field in an order, most frequent first, ties in binary order."""
    texts = [(r[name] or "").strip(BLANKS) for r in rows]
    counts = Counter(t.lower() if name == "email" else t for t in texts if t)
    return sorted(counts, key=lambda v: (-counts[v], v.encode()))


def price(text):
    if text is None or not text.isascii() or not text.replace(".", "", 1).isdigit():
        return None
    return float(text)


def item_of(row):
    quantity = (row["quantity"] or "").strip(BLANKS)
    whole = quantity.lstrip("+-").isdigit() and quantity.isascii()
    return row["sku"], row["name"], int(quantity) if whole else 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_orders_equal_a_direct_computation(spark, data_root, folder):
    path = str(data_root / folder)
    orders = defaultdict(list)
    for r in set(map(tuple, read_table(spark, path, "storefront_export").collect())):
        row = dict(zip(STOREFRONT_COLUMNS, r))
        orders[row["order_number"]].append(row)
    found = {r.order_number: r for r in storefront_orders_job(spark, path).collect()}
    assert found.keys() == orders.keys()
    for number, rows in orders.items():
        got, values = found[number], {c: values_of(rows, c) for c in ORDER_FIELDS}
        for c in ORDER_FIELDS:
            best = values[c][0] if values[c] else None
            assert got[c] == (price(best) if c in ("discount", "order_shipping") else best), (number, c)
        assert got.conflicts == sorted(c for c in ORDER_FIELDS if len(values[c]) > 1)
        items = sorted(map(item_of, rows), key=lambda i: [(x is not None, x.encode() if isinstance(x, str) else x) for x in i])
        assert [tuple(i) for i in got["items"]] == items


def test_no_orders(spark, data_root):
    from harvestlake.operators.storefront import storefront_orders

    export = read_table(spark, str(data_root / "odd"), "storefront_export")
    assert storefront_orders(export.where("false")).count() == 0
