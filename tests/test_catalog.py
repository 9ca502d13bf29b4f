"""Catalogue parsing and product lookup on a hand-made catalogue."""

from pyspark.sql import functions as F

from harvestlake.operators import catalog

LINES = ["Commodity=Value", "Onion=1", "Coconut=2", "Bottle gourd=3", "Coconut=4", "Mint(Leaves)=5",
         "Onion Green=6", "", "# comment=9", "  Okra  =\t7\t", "Beans=x", "=8", "Peas=", "NoEquals",
         "Onion=1.0"]
PRODUCTS = ["Onion\t", "Onion Small", "Coconut", "Bottle Gourd", "Mint", "Okra ", "onion", "", " Peas",
            "Coconut"]


def frames(spark):
    lines = spark.createDataFrame([(i + 1, t) for i, t in enumerate(LINES)], "line_no bigint, line string")
    products = spark.createDataFrame([(i + 1, p) for i, p in enumerate(PRODUCTS)], "line_no bigint, product string")
    return catalog.catalog_entries(lines), products


def test_entries(spark):
    entries, _ = frames(spark)
    got = {r["line_no"]: (r["name"], r["code"]) for r in entries.collect()}
    assert got == {2: ("Onion", 1), 3: ("Coconut", 2), 4: ("Bottle gourd", 3), 5: ("Coconut", 4),
                   6: ("Mint(Leaves)", 5), 7: ("Onion Green", 6), 10: ("Okra", 7), 11: ("Beans", None),
                   12: ("", 8), 13: ("Peas", None), 15: ("Onion", None)}


def test_lookup_and_unmatched_partition_the_products(spark):
    entries, products = frames(spark)
    found = {r["line_no"]: (r["product"], r["commodity"], r["code"])
             for r in catalog.commodity_lookup(products, entries).collect()}
    assert found == {1: ("Onion", "Onion", 1), 2: ("Onion Small", "Onion", 1), 3: ("Coconut", "Coconut", 4),
                     4: ("Bottle Gourd", "Bottle gourd", 3), 6: ("Okra", "Okra", 7), 10: ("Coconut", "Coconut", 4)}
    missing = {r["line_no"]: r["product"] for r in catalog.unmatched_products(products, entries).collect()}
    assert missing == {5: "Mint", 7: "onion", 8: "", 9: "Peas"}
    assert set(found) | set(missing) == set(range(1, len(PRODUCTS) + 1))
    assert not set(found) & set(missing)


def test_conflicts(spark):
    entries, _ = frames(spark)
    got = {r["lookup_key"]: (r["entries"], r["codes"], r["chosen_code"])
           for r in catalog.catalog_key_conflicts(entries).collect()}
    assert got == {"Onion": (2, [1, 6], 1), "Coconut": (2, [2, 4], 4)}


def test_request_urls(spark):
    entries, products = frames(spark)
    urls = {r["line_no"]: r["url"] for r in catalog.price_requests(catalog.commodity_lookup(products, entries)).collect()}
    assert urls[4] == (
        "https://prices.example/SearchCmmMkt.aspx?Tx_Commodity=3&Tx_State=KK&Tx_District=10&Tx_Market=120"
        "&DateFrom=19-Mar-2010&DateTo=18-Mar-2019&Fr_Date=19-Mar-2010&To_Date=18-Mar-2019&Tx_Trend=0"
        "&Tx_CommodityHead=Bottle+Gourd&Tx_StateHead=Karnataka&Tx_DistrictHead=Kolar&Tx_MarketHead=Kolar"
    )
    custom = catalog.price_requests(catalog.commodity_lookup(products, entries), state="TN", date_to="2020-01-05")
    assert "Tx_State=TN" in custom.first()["url"] and "To_Date=05-Jan-2020" in custom.first()["url"]


def test_suggestions_compare_a_repeated_name_once(spark, monkeypatch):
    compared = spark.sparkContext.accumulator(0)

    def distance(a, b):
        compared.add(1)
        return 1

    monkeypatch.setattr(catalog.F, "levenshtein", lambda a, b: F.udf(distance, "int")(a, b))
    entries = spark.createDataFrame([(i, "Onion", 7) for i in range(200)], "line_no bigint, name string, code int")
    products = spark.createDataFrame([("Onions",), ("Onions",), ("onions",)], "product string")
    rows = catalog.catalog_suggestions(products, entries).collect()
    assert sorted((r.product, r.line_no) for r in rows) == sorted((p, i) for p in ("Onions", "onions") for i in range(200))
    assert compared.value < 50
