"""File readers: CSV exports, saved pages, the catalogue file and written batches."""

import os

from harvestlake.operators import catalog, prices
from harvestlake.sinks.files import write_text_batches
from harvestlake.sources import files
from harvestlake.sources.storefront import read_storefront_csv, storefront_columns
from harvestlake.sources.tables import STOREFRONT_COLUMNS, schema_of


def test_csv_scan_declared_and_inferred(spark, scratch):
    path = f"{scratch}/orders.csv"
    with open(path, "w") as fh:
        fh.write("category,label,items,current_price\nVeg,Onion - 1 kg,2,30\nVeg,Lemon,,\n")
    inferred = files.csv_scan(spark, path)
    assert dict(inferred.dtypes)["items"] == "int"
    declared = files.csv_scan(spark, path, schema="category string, label string, items int, current_price double")
    assert declared.where("label = 'Lemon'").first()["current_price"] is None


def test_saved_pages_are_whole_and_parse(spark, scratch):
    os.makedirs(f"{scratch}/pages/day1")
    with open(f"{scratch}/pages/day1/report.html", "w", newline="") as fh:
        fh.write("<table>\r\n<tr>\r\n<td>1</td><td>x</td>\r\n</tr>\r\n<tr><td>2</td></tr>\r\n</table>\r\n")
    pages = files.read_saved_pages(spark, f"{scratch}/pages", feed="market_report")
    assert pages.count() == 1
    rows = sorted(prices.html_table_rows(pages).collect(), key=lambda r: r["row_no"])
    assert [r["cells"] for r in rows] == [["1", "x"], ["2"]]
    lines = prices.page_lines(pages).collect()
    assert all("\r" not in r["line"] for r in lines)


def test_catalog_file(spark, scratch):
    path = f"{scratch}/commodities.properties"
    with open(path, "w") as fh:
        fh.write("Commodity=Value\r\nOnion=1\r\n\r\n# note\r\nOnion Green=6\n")
    lines = files.read_catalog_file(spark, path)
    assert sorted((r["line_no"], r["line"]) for r in lines.collect()) == [
        (1, "Commodity=Value"), (2, "Onion=1"), (3, ""), (4, "# note"), (5, "Onion Green=6")]
    entries = {r["name"]: r["code"] for r in catalog.catalog_entries(lines).collect()}
    assert entries == {"Onion": 1, "Onion Green": 6}


def test_order_batches_round_trip(spark, scratch):
    records = [("INBOX", 0, "s!#Sat Dec 01 00:00:00 UTC 2018!#a\nb\\nc\r!#d"), ("INBOX", 0, "t!#null!#\\"),
               ("Archive/2019", 3, "u!#null!#x")]
    df = spark.createDataFrame(records, "mailbox string, batch_id long, record string")
    write_text_batches(df, f"{scratch}/batches", ["mailbox", "batch_id"])
    back = files.read_order_batches(spark, f"{scratch}/batches")
    assert sorted((r["mailbox"], r["batch_id"], r["record"]) for r in back.collect()) == sorted(records)
    first = [r for r in back.collect() if r["record"].startswith("s!#")][0]
    assert (first["subject"], first["sent_text"], first["body"]) == ("s", "Sat Dec 01 00:00:00 UTC 2018", "a\nb\\nc\r!#d")


def test_storefront_csv_keeps_text(spark, scratch):
    path = f"{scratch}/export.csv"
    header = ",".join(STOREFRONT_COLUMNS)
    # A made-up customer order, for the test.
    values = {c: "" for c in STOREFRONT_COLUMNS}
    values.update(order_number="1001", email="A@X.EXAMPLE", shipto_person_postal_code="01234",
                  order_shipping="30.00", order_comments='"Leave at gate, ""thanks""\nRing twice"')
    with open(path, "w") as fh:
        fh.write(header + "\n" + ",".join(values[c] for c in STOREFRONT_COLUMNS) + "\n")
    df = storefront_columns(read_storefront_csv(spark, path))
    assert df.schema == schema_of("storefront_export")
    (row,) = df.collect()
    assert row["shipto_person_postal_code"] == "01234" and row["order_shipping"] == "30.00"
    assert row["order_comments"] == 'Leave at gate, "thanks"\nRing twice'
    assert row["email"] == "A@X.EXAMPLE" and row["coupon_code"] is None


def test_jobs_over_plain_files(spark, scratch):
    from harvestlake.plans.catalog import price_requests_from_files
    from harvestlake.plans.prices import market_prices_from_folder
    from test_prices import GOOD, tr

    with open(f"{scratch}/catalog.properties", "w") as fh:
        fh.write("Commodity=Value\nOnion=1\nOnion Green=6\nCoconut=2\n")
    with open(f"{scratch}/products.txt", "w") as fh:
        fh.write("Onion\t\nMint\nCoconut\n")
    urls = {r["line_no"]: r["code"] for r in price_requests_from_files(
        spark, f"{scratch}/catalog.properties", f"{scratch}/products.txt", out_dir=scratch).collect()}
    assert urls == {1: 1, 3: 2}
    os.makedirs(f"{scratch}/pages")
    with open(f"{scratch}/pages/day1.html", "w") as fh:
        fh.write("<table>\n" + tr(GOOD) + "\n</table>\n")
    records = market_prices_from_folder(spark, f"{scratch}/pages", store=f"{scratch}/store").collect()
    assert [r["commodity"] for r in records] == ["Onion"]
    assert spark.read.parquet(f"{scratch}/store").count() == 1


def test_play_log_tsv(spark, scratch):
    from harvestlake.operators.recommend import play_counts

    path = f"{scratch}/plays.tsv"
    # Listener and track ids are made up for the test.
    with open(path, "w") as fh:
        fh.write("u1\t2019-05-04T23:08:57Z\ta1\tSome Artist\tt1\tA \"quoted\", title\n"
                 "u1\t2019-05-05T10:00:00Z\ta1\tSome Artist\tt1\tA \"quoted\", title\n"
                 "u2\t\ta2\t\tt2\t\n")
    plays = files.read_play_log_tsv(spark, path)
    rows = sorted(plays.collect(), key=lambda r: (r["user_id"], str(r["ts"])))
    assert rows[0]["track_name"] == 'A "quoted", title' and rows[0]["ts"].hour == 23
    assert rows[2]["ts"] is None and rows[2]["track_id"] == "t2"
    assert {(r["user_id"], r["track_id"]): r["plays"] for r in play_counts(plays).collect()} == {("u1", "t1"): 2, ("u2", "t2"): 1}
