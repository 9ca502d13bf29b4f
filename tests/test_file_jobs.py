"""Jobs that start from exported files: the sales store and the tables made from exports."""

from pathlib import Path

import pytest

from harvestlake.__main__ import main
from harvestlake.plans.sales_files import load_sales_files, rejected_lines, stored_sales
from harvestlake.sources.tables import read_table
from harvestlake.streaming.sales import SALES_CSV_OPTIONS


@pytest.fixture()
def inbox(spark, data_root, scratch):
    """A few days of sales as CSV files, in two folders, and their rows."""
    sales = read_table(spark, str(data_root / "odd"), "sales_export")
    days = [r.source_file for r in sales.select("source_file").distinct().orderBy("source_file").limit(6).collect()]
    for i in (0, 1):
        part = sales.where(sales.source_file.isin(days[i::2]))
        part.repartition(1).write.options(**SALES_CSV_OPTIONS).csv(f"{scratch}/in/{i}")
    return f"{scratch}/in", sales.where(sales.source_file.isin(days))


def test_sales_are_held_once_in_any_order_of_loading(spark, inbox, scratch):
    folder, sales = inbox
    once = load_sales_files(spark, folder, f"{scratch}/once")
    for part in ("1", "0", "1"):
        steps = load_sales_files(spark, f"{folder}/{part}", f"{scratch}/steps")
    repeated = load_sales_files(spark, folder, f"{scratch}/once")
    text = lambda df: sorted(str((*r[:5], r.subtotal and round(r.subtotal, 6))) for r in df.collect())
    assert text(once) == text(steps) == text(repeated)
    rows = sales.collect()
    want = {}
    for r in {r.sale_id: r for r in rows}.values():
        file = want.setdefault(r.source_file, [0, 0, 0.0])
        file[0] += 1
        file[1] += r.order_date is None
        file[2] += r.order_subtotal or 0.0
    for r in once.collect():
        assert [r.new_sales, r.undated, pytest.approx(r.subtotal or 0.0)] == want.pop(r.source_file)
        assert r.file_rows == sum(x.source_file == r.source_file for x in rows) == r.new_sales + r.repeats
    assert not want
    for store in ("once", "steps"):
        assert sorted(map(str, stored_sales(spark, f"{scratch}/{store}").select(sales.columns).collect())) == sorted(
            map(str, sales.distinct().collect()))
        assert rejected_lines(spark, f"{scratch}/{store}").count() == 0


def test_lines_that_do_not_fit_are_kept_apart(spark, inbox, scratch):
    folder, sales = inbox
    header = ",".join(sales.columns)
    # Made-up lines for the test: a word for a number, a line that ends early, no sale id, and a good one.
    lines = ["x,Ana,1,,2.5,1.0,1,odd.csv,2019-01-02T00:00:00.000000Z", "7,Ana", ",Ana,1,,2.5,1.0,1,odd.csv,2019-01-02T00:00:00.000000Z",
             "9,Ana,1,,2.5,1.0,1,odd.csv,2019-01-02T00:00:00.000000Z"]
    Path(scratch, "odd").mkdir()
    Path(scratch, "odd", "odd.csv").write_text("\n".join([header, *lines]) + "\n")
    (row,) = load_sales_files(spark, f"{scratch}/odd", f"{scratch}/store").collect()
    assert tuple(row) == ("odd.csv", 1, 1, 0, 1, 2.5)
    assert rejected_lines(spark, f"{scratch}/store").count() == 3
    load_sales_files(spark, f"{scratch}/odd", f"{scratch}/store")
    assert rejected_lines(spark, f"{scratch}/store").count() == 3


def test_nothing_to_load(spark, scratch):
    Path(scratch, "empty").mkdir()
    assert load_sales_files(spark, f"{scratch}/empty", f"{scratch}/store").count() == 0
    assert stored_sales(spark, f"{scratch}/store").count() == 0


def test_jobs_run_on_imported_tables(spark, inbox, scratch):
    folder, sales = inbox
    main(["import_csv", f"{folder}/*", f"{scratch}/data/sales_export.parquet", "--option", "table=sales_export"])
    imported = read_table(spark, f"{scratch}/data", "sales_export")
    assert sorted(map(str, imported.collect())) == sorted(map(str, sales.collect()))
    main(["daily_spend", f"{scratch}/data", f"{scratch}/spend"])
    assert spark.read.parquet(f"{scratch}/spend").count() > 0


def test_mail_jobs_run_on_imported_mailboxes(spark, scratch):
    Path(scratch, "mail").mkdir()
    # A made-up mail for the test.
    Path(scratch, "mail", "INBOX.mbox").write_text("From a\nSubject: greencrate.example order\nX-Archive-Seq: 4\nX-Labels: Orders\n\nhello\n\n")
    main(["import_mailboxes", f"{scratch}/mail", f"{scratch}/data/mail_messages.parquet"])
    main(["mail_labels", f"{scratch}/data", f"{scratch}/labels"])
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/labels").collect()] == [("Orders", 1)]
