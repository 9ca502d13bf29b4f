"""Pack-size reading and demand aggregation on hand-made order lines."""

import pytest

from harvestlake.operators import demand

ORDER_SCHEMA = (
    "order_number bigint, line_no int, category string, label string, items int, sku string, "
    "options string, item_cost double, current_price double"
)


def orders(spark, rows):
    full = [(1, i + 1, "Veg", label, items, None, None, None, price) for i, (label, items, price) in enumerate(rows)]
    return spark.createDataFrame(full, ORDER_SCHEMA)


UNITS_CASES = [
    ("Onion - 1 kg", "Onion", 1.0, "kg"),
    ("Tomato - 0.5 Kg", "Tomato", 0.5, "kg"),
    ("Ginger - 250 g", "Ginger", 0.25, "kg"),
    ("Ginger - 50 g", "Ginger", 0.05, "kg"),
    ("Potato - 1000 g", "Potato", 1.0, "kg"),
    ("Coconut - 1 pc", "Coconut", 1.0, "piece"),
    ("Palak - 1 Bunch", "Palak", 1.0, "bunch"),
    ("Palak - 1 bunch", "Palak", 1.0, "bunch"),
    ("Beans - 250 gms.", "Beans", 0.25, "kg"),
    ("Cabbage - 500g to 700g", "Cabbage", 0.5, "kg"),
    ("Knol-Khol - 500 g", "Knol-Khol", 0.5, "kg"),
    ("Onion - 1 kg-", "Onion", 1.0, "kg"),
    ("Mix - 1.5 kg.", "Mix", 1.5, "kg"),
    ("Watermelon - 3 pieces", "Watermelon", 3.0, "piece"),
    ("  Lemon  ", "Lemon", None, None),
    ("Tomato – 1 kg", "Tomato – 1 kg", None, None),
    ("Onion - 1 kg", "Onion - 1 kg", None, None),
    (None, None, None, None),
]

LEGACY_CASES = [
    ("Onion - 1 kg", "Onion ", 1.0),
    ("Tomato - 0.5 Kg", "Tomato ", 0.5),
    ("Ginger - 250 g", "Ginger ", 0.25),
    ("Ginger - 50 g", "Ginger ", 0.5),
    ("Potato - 1000 g", "Potato ", 0.1),
    ("Coconut - 1 pc", "Coconut ", 0.1),
    ("Palak - 1 Bunch", "Palak ", 1.0),
    ("Palak - 1 bunch", "Palak ", 0.1),
    ("Beans - 250 gms.", "Beans ", 250.0),
    ("Cabbage - 500g to 700g", "Cabbage ", 0.5007),
    ("Knol-Khol - 500 g", "Knol", 0.5),
    ("Onion - 1 kg-", "Onion ", 1.0),
    ("Mix - 1.5 kg.", "Mix ", None),
    ("Lemon", "Lemon", None),
    (None, None, None),
]


def test_units_rule(spark):
    df = orders(spark, [(label, 2, 10.0) for label, *_ in UNITS_CASES])
    got = {r["line_no"]: r for r in demand.pack_quantity(df).collect()}
    for i, (label, product, amount, unit) in enumerate(UNITS_CASES):
        row = got[i + 1]
        assert row["product"] == product, label
        assert row["unit"] == unit, label
        if amount is None:
            assert row["amount"] is None and row["quantity"] is None, label
        else:
            assert row["amount"] == pytest.approx(amount), label
            assert row["quantity"] == pytest.approx(amount * 2), label


def test_legacy_rule(spark):
    df = orders(spark, [(label, 3, 10.0) for label, *_ in LEGACY_CASES])
    got = {r["line_no"]: r for r in demand.pack_quantity_legacy(df).collect()}
    for i, (label, product, size) in enumerate(LEGACY_CASES):
        row = got[i + 1]
        assert row["product"] == product, label
        if size is None:
            assert row["pack_size"] is None and row["quantity"] is None, label
        else:
            assert row["pack_size"] == pytest.approx(size), label
            assert row["quantity"] == pytest.approx(size * 3), label


def test_demand_mean_price_counts_missing_price_as_zero(spark):
    df = orders(spark, [("Onion - 1 kg", 2, 30.0), ("Onion - 500 g", 3, 18.0), ("Onion - 250 g", 2, None)])
    (row,) = demand.product_demand(df).collect()
    assert (row["product"], row["unit"]) == ("Onion", "kg")
    assert row["sum_qty"] == pytest.approx(4.0)
    assert row["unit_cost"] == pytest.approx(16.0)
    assert row["total_cost"] == pytest.approx(64.0)


def test_demand_skips_zero_quantity_lines_in_mean_and_keeps_unit_groups_apart(spark):
    df = orders(spark, [
        ("Palak - 1 Bunch", 2, 20.0), ("Palak - 1 kg", 0, 99.0), ("Palak - 1 kg", None, 50.0),
        ("Palak - 500 g", 1, 40.0), ("Palak", 4, 5.0),
    ])
    got = {(r["product"], r["unit"]): r for r in demand.product_demand(df).collect()}
    assert got[("Palak", "bunch")]["sum_qty"] == pytest.approx(2.0)
    assert got[("Palak", "kg")]["sum_qty"] == pytest.approx(0.5)
    assert got[("Palak", "kg")]["unit_cost"] == pytest.approx(40.0)
    assert got[("Palak", None)]["sum_qty"] is None
    assert got[("Palak", None)]["unit_cost"] is None


def test_line_amounts_never_nan(spark):
    df = orders(spark, [("Onion - 1 kg", 0, 30.0), ("Onion - 1 kg", 2, None), ("Lemon", 1, 3.0)])
    rows = sorted(demand.line_amounts(df).collect(), key=lambda r: r["line_no"])
    assert rows[0]["total_amount"] == 0.0 and rows[0]["unit_cost"] is None
    assert rows[1]["price"] == 0.0 and rows[1]["unit_cost"] == 0.0
    assert rows[2]["quantity"] is None and rows[2]["total_amount"] is None and rows[2]["unit_cost"] is None


def test_order_lines_fill_zero_and_keep_text(spark):
    df = orders(spark, [(" onion - 1 KG ", None, None)])
    (row,) = demand.order_lines(df).collect()
    assert row["label"] == " onion - 1 KG "
    assert row["items"] == 0 and row["current_price"] == 0.0 and row["item_cost"] == 0.0


def test_unparsed_labels_group_exact_text(spark):
    df = orders(spark, [("Lemon", 2, 1.0), ("Lemon", None, 1.0), ("lemon", 1, 1.0), (None, 5, 1.0), ("Onion - 1 kg", 1, 1.0)])
    got = {r["label"]: (r["lines"], r["items_total"]) for r in demand.unparsed_labels(df).collect()}
    assert got == {"Lemon": (2, 2), "lemon": (1, 1), None: (1, 5)}


def test_storefront_demand_reads_whole_number_quantities(spark):
    from harvestlake.sources.tables import STOREFRONT_COLUMNS

    def row(name, qty):
        values = {c: None for c in STOREFRONT_COLUMNS}
        values.update(order_number="1", name=name, quantity=qty)
        return tuple(values[c] for c in STOREFRONT_COLUMNS)

    df = spark.createDataFrame(
        [row("Onion - 1 kg", " 2 "), row("Onion - 500 g", "2.5"), row("Onion - 1 kg", None), row("Lemon", "3")],
        ", ".join(f"{c} string" for c in STOREFRONT_COLUMNS),
    )
    got = {(r["product"], r["unit"]): (r["sum_qty"], r["lines"]) for r in demand.storefront_product_demand(df).collect()}
    assert got[("Onion", "kg")] == (2.0, 3)
    assert got[("Lemon", None)] == (None, 1)


def test_demand_from_csv_with_inferred_integer_prices(spark, scratch):
    from harvestlake.sources.files import csv_scan

    path = f"{scratch}/orders.csv"
    with open(path, "w") as fh:
        fh.write("order_number,line_no,category,label,items,sku,options,item_cost,current_price\n"
                 "1,1,Veg,Onion - 1 kg,2,,,20,30\n1,2,Veg,Onion - 500 g,,,,10,18\n")
    df = csv_scan(spark, path)
    assert dict(df.dtypes)["current_price"] == "int"
    (row,) = demand.product_demand(df).collect()
    assert row["sum_qty"] == pytest.approx(2.0) and row["unit_cost"] == pytest.approx(30.0)
    lines = {r["line_no"]: r for r in demand.order_lines(df).collect()}
    assert lines[2]["items"] == 0 and isinstance(lines[1]["current_price"], float)
