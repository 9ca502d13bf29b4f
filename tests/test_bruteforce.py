"""Plain-Python versions of the subtle rules, run over whole tables and compared with the jobs."""

import collections
import re

import duckdb
import pytest

from harvestlake.plans import catalog, demand, prices

WS = " \t\n\x0b\f\r"


def rows(data_dir, sql):
    return duckdb.sql(sql.replace("{D}", data_dir)).fetchall()


def java_split(text, sep="-"):
    """String.split: trailing empty parts dropped; a string of separators gives no parts."""
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts if parts or text == "" else []


def legacy(label):
    if label is None:
        return None, None
    parts = java_split(label) or ([""] if label == "" else [])
    product = parts[0] if parts else ""
    last = parts[-1] if parts else ""
    keeps = "kg" in label.lower() or "Bunch" in label or "." in label
    text = ("" if keeps else ".") + "".join(ch for ch in last if ch in "0123456789.")
    size = float(text) if re.search("[0-9]", text) and text.count(".") <= 1 else None
    return product, size


UNITS = re.compile(r"^(.*\S)\s*-\s*(\d*\.?\d+)\s*(kgs?|grams?|gms?|g|bunch(?:es)?|pcs?|pieces?)\b", re.I | re.A)


def units(label):
    if label is None:
        return None, None, None
    m = UNITS.match(label)
    if not m:
        return label.strip(WS), None, None
    word, amount = m.group(3).lower(), float(m.group(2))
    if word[0] == "g":
        return m.group(1).strip(WS), amount / 1000, "kg"
    return m.group(1).strip(WS), amount, {"k": "kg", "b": "bunch", "p": "piece"}[word[0]]


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return str(data_root / request.param)


def test_pack_rules(spark, data_dir):
    lines = rows(data_dir, "select order_number, line_no, label from '{D}/order_export.parquet'")
    want = collections.Counter((o, n, *legacy(lab)) for o, n, lab in lines)
    got = collections.Counter((r["order_number"], r["line_no"], r["product"], r["pack_size"])
                              for r in demand.pack_quantity_legacy_job(spark, data_dir).collect())
    assert got == want
    want = collections.Counter((o, n, *units(lab)) for o, n, lab in lines)
    got = collections.Counter((r["order_number"], r["line_no"], r["product"], r["amount"], r["unit"])
                              for r in demand.pack_quantity_job(spark, data_dir).collect())
    assert got == want


def test_line_block_state_machine(spark, data_dir):
    want = {}
    for page_id, html in rows(data_dir, "select page_id, html from '{D}/price_pages.parquet'"):
        on, block = False, 0
        for line in html.split("\n"):
            line = line[:-1] if line.endswith("\r") else line
            upper = line.upper()
            if "<TR>" in upper:
                on = True
            if on and "</TR>" in upper:
                on = False
            if on:
                block += "<tr>" in line
                want.setdefault((page_id, block), []).append(line)
    got = {(r["page_id"], r["block"]): list(r["lines"]) for r in prices.line_block_records_job(spark, data_dir).collect()}
    assert got == want


def test_catalogue_resolution(spark, data_dir):
    lines = rows(data_dir, "select line_no, line from '{D}/commodity_lines.parquet' order by line_no")
    usable = []
    for no, line in lines[1:]:
        text = line.strip(WS)
        if text == "" or text.startswith("#") or "=" not in line:
            continue
        name, code = (part.strip(WS) for part in line.split("=", 1))
        if name and re.fullmatch(r"[+-]?[0-9]+", code) and -(2**31) <= int(code) < 2**31:
            usable.append((no, name, int(code)))

    def key(text):
        m = re.search(r"[^ \t\n\x0b\f\r]+", text)
        return m.group(0) if m else ""

    want = {}
    for no, product in rows(data_dir, "select line_no, product from '{D}/price_products.parquet'"):
        product = product.strip(WS)
        k = key(product)
        candidates = [e for e in usable if e[1] == k] or [e for e in usable if key(e[1]) == k]
        if k and candidates:
            best = max(candidates)
            want[no] = (product, best[1], best[2])
    got = {r["line_no"]: (r["product"], r["commodity"], r["code"]) for r in catalog.commodity_lookup_job(spark, data_dir).collect()}
    assert got == want
