"""HTML table rows, price records and line blocks on hand-made pages."""

import datetime as dt

from harvestlake.operators import prices

PAGE_SCHEMA = "page_id bigint, feed string, url string, captured_at timestamp, html string"
T0 = dt.datetime(2019, 3, 18, 10, 0, 0)


def pages(spark, htmls, feed="market_report", captured=None):
    rows = [(i + 1, feed, "https://prices.example/r", captured or T0, h) for i, h in enumerate(htmls)]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


GOOD = ["1", "North", "Central", "Onion", "Local", "FAQ", "800", "1200", "1000", "18 Mar 2019"]


def tr(cells, tag="td", open_tag="<tr>", sep="\n"):
    inner = sep.join(f"<{tag}>{c}</{tag}>" for c in cells)
    return f"{open_tag}{sep}{inner}{sep}</tr>"


def test_rows_cells_and_cleaning(spark):
    html = "\r\n".join([
        "<table>",
        tr(["Sl", "District", "Market"], tag="th"),
        tr(["1", "<span>North</span>", "A &amp; B", "", "x&nbsp;&lt;y&gt;", "  two   words "]),
        tr(GOOD, sep=""),
        tr(GOOD, open_tag='<TR class="alt">'),
        "</table>",
    ])
    rows = sorted(prices.html_table_rows(pages(spark, [html])).collect(), key=lambda r: r["row_no"])
    assert [r["row_no"] for r in rows] == [1, 2, 3, 4]
    assert rows[0]["header"] and not rows[1]["header"]
    assert rows[1]["cells"] == ["1", "North", "A & B", None, "x <y>", "two words"]
    assert rows[2]["cells"] == GOOD and rows[3]["cells"] == GOOD


def test_line_breaks_never_matter(spark):
    one_line = tr(GOOD, sep="")
    many = tr(GOOD, sep="\r\n")
    a = prices.html_table_rows(pages(spark, [one_line])).first()["cells"]
    b = prices.html_table_rows(pages(spark, [many])).first()["cells"]
    assert a == b == GOOD


def test_price_records_and_rejects(spark):
    html = "\n".join([
        tr(["Sl", *["h"] * 9], tag="th"),
        tr(GOOD),
        tr(["2", "N", "M", "Tomato", "V", "G", "NR", "1,200", "", "18 Mar 2019"]),
        tr(["3", "N", "M", "Tomato", "V", "G", "10", "20", "15", "31 Feb 2019"]),
        tr(["4", "N", "M"]),
        tr(["5", "N", "M", "Beet", "V", "G", "1.5", "2", "1.75", "2019-03-18", "extra"]),
    ])
    df = pages(spark, [html])
    recs = sorted(prices.market_prices(df).collect(), key=lambda r: r["row_no"])
    assert [r["row_no"] for r in recs] == [2, 3, 4, 6]
    good = recs[0]
    assert (good["district"], good["market"], good["commodity"], good["variety"], good["grade"]) == (
        "North", "Central", "Onion", "Local", "FAQ")
    assert (good["min_price"], good["max_price"], good["modal_price"]) == (800.0, 1200.0, 1000.0)
    assert good["price_date"] == dt.date(2019, 3, 18)
    assert recs[1]["min_price"] is None and recs[1]["max_price"] is None and recs[1]["modal_price"] is None
    assert recs[2]["price_date"] is None
    assert recs[3]["min_price"] == 1.5 and recs[3]["price_date"] is None
    reasons = {r["row_no"]: r["reason"] for r in prices.price_row_rejects(df).collect()}
    assert reasons == {3: "bad_price", 4: "bad_date", 5: "short_row", 6: "bad_date"}


def test_other_feeds_are_not_price_records(spark):
    df = pages(spark, [tr(GOOD)], feed="exch_a_gainers")
    assert prices.market_prices(df).count() == 0
    assert prices.html_table_rows(df).count() == 1


def test_line_blocks(spark):
    lines = ["<tr>", "a", "b", "</tr>", "<TR>", "c", "</TR>", '<tr class="x">', "d", "</tr>",
             "<tr><td>e</td></tr>", "<tr>", "f", "</tr><tr>", "g", "</tr>"]
    df = pages(spark, ["\r\n".join(lines)])
    got = {r["block"]: r["lines"] for r in prices.line_block_records(df).collect()}
    assert got == {1: ["<tr>", "a", "b", "<TR>", "c"], 2: ["<tr>", "f"]}


def test_line_block_records_to_prices(spark):
    html = "\n".join(["<table>", tr(GOOD), tr(["Sl", *["h"] * 9], tag="th"), "</table>"])
    recs = prices.market_prices_line_blocks(pages(spark, [html])).collect()
    assert len(recs) == 1 and recs[0]["commodity"] == "Onion" and recs[0]["block"] == 1


def test_merge_keeps_latest_capture(spark):
    early = pages(spark, [tr(GOOD)], captured=T0)
    changed = list(GOOD)
    changed[8] = "1111"
    late = spark.createDataFrame([(9, "market_report", "u", T0 + dt.timedelta(days=1), tr(changed))], PAGE_SCHEMA)
    both = early.unionByName(late)
    merged = prices.price_history_merge(both).collect()
    assert len(merged) == 1 and merged[0]["modal_price"] == 1111.0 and merged[0]["page_id"] == 9


def test_quantiles_within_rank_tolerance(spark, sf001):
    from harvestlake.sources.tables import read_table

    recs = prices.market_prices(read_table(spark, sf001, "price_pages"))
    approx = {r["commodity"]: r for r in prices.modal_price_quantiles_approx(recs).collect()}
    values = {}
    for r in recs.where("commodity IS NOT NULL AND modal_price IS NOT NULL").collect():
        values.setdefault(r["commodity"], []).append(r["modal_price"])
    assert set(values) == set(approx)
    for commodity, vals in values.items():
        vals.sort()
        n = len(vals)
        assert approx[commodity]["records"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = approx[commodity][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (commodity, q)


def test_rows_and_cells_of_other_tags(spark):
    html = "<ul><li><span>Onion</span><b>20</b></li>\n<LI><span>Okra &amp; more</span></LI></ul>"
    rows = sorted(prices.html_table_rows(pages(spark, [html]), row_tags=("li",), cell_tags=("span", "b")).collect(),
                  key=lambda r: r["row_no"])
    assert [r["cells"] for r in rows] == [["Onion", "20"], ["Okra & more"]]


def test_line_block_markers(spark):
    lines = ["<item>", "a", "</item>", "<ITEM>", "b", "</item>"]
    df = pages(spark, ["\n".join(lines)])
    got = {r["block"]: r["lines"] for r in prices.line_block_records(
        df, open_tag="<item>", close_tag="</item>", block_marker="<item>").collect()}
    assert got == {1: ["<item>", "a", "<ITEM>", "b"]}


def test_record_layout_parameters(spark):
    cells = ["North", "Central", "Onion", "Local", "FAQ", "800", "1200", "1000", "2019-03-18"]
    recs = prices.market_prices(pages(spark, [tr(cells)]), offset=0, date_format="yyyy-MM-dd").collect()
    assert len(recs) == 1 and recs[0]["district"] == "North" and recs[0]["price_date"] == dt.date(2019, 3, 18)


def test_price_movers_rank_changes_per_date(spark):
    d1, d2 = dt.date(2019, 3, 1), dt.date(2019, 3, 2)
    rows = [("N", "M", "Onion", "V", "G", d1, 100.0), ("N", "M", "Onion", "V", "G", d2, 150.0),
            ("N", "M", "Okra", "V", "G", d1, 200.0), ("N", "M", "Okra", "V", "G", d2, 100.0),
            ("N", "M", "Beet", "V", "G", d2, 80.0)]
    store = spark.createDataFrame(rows, "district string, market string, commodity string, variety string, "
                                        "grade string, price_date date, modal_price double")
    got = {(r["direction"], r["rank"]): (r["commodity"], r["pct_change"], r["prev_date"])
           for r in prices.price_movers(store, top_n=1).collect()}
    assert got == {("gain", 1): ("Onion", 0.5, d1), ("loss", 1): ("Okra", -0.5, d1)}
