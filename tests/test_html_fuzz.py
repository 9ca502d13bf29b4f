"""Tables rendered with random formatting read back to the cells they were made from."""

import html as htmllib
import random
import re

from test_prices import pages

from harvestlake.operators import prices

WORDS = ["Onion", "Central Yard", "A & B", "<none>", "FAQ", "1,200", "NR", "18 Mar 2019", "Rs.", "x\"y", "it's", ""]


def render_cell(rng, text, tag):
    # The apostrophe is written as &#39;, the numeric form pages use.
    body = htmllib.escape(text, quote=rng.random() < 0.5).replace("&#x27;", "&#39;")
    if rng.random() < 0.3:
        body = f"<span class='v'>{body}</span>"
    if rng.random() < 0.2:
        body = f"  {body}\n "
    open_tag = rng.choice([tag, tag.upper(), f'{tag} align="left"'])
    return f"<{open_tag}>{body}</{rng.choice([tag, tag.upper()])}>"


def render_table(rng, rows):
    sep = rng.choice(["", "\n", "\r\n", " "])
    out = ["<table>"]
    for header, cells in rows:
        tag = "th" if header else "td"
        inner = sep.join(render_cell(rng, c, tag) for c in cells)
        open_row = rng.choice(["tr", "TR", 'tr class="alt"'])
        out.append(f"<{open_row}>{sep}{inner}{sep}</{rng.choice(['tr', 'TR'])}>")
    out.append("</table>")
    return rng.choice(["\n", "\r\n", ""]).join(out)


def expected(text):
    cleaned = re.sub(r"\s+", " ", text).strip()
    return cleaned or None


def test_random_tables_round_trip(spark):
    rng = random.Random(11)
    want, htmls = {}, []
    for page in range(60):
        rows = [(rng.random() < 0.15, [rng.choice(WORDS) for _ in range(rng.randint(1, 11))]) for _ in range(rng.randint(1, 8))]
        htmls.append(render_table(rng, rows))
        for i, (header, cells) in enumerate(rows):
            want[(page + 1, i + 1)] = (header, [expected(c) for c in cells])
    got = {(r["page_id"], r["row_no"]): (r["header"], list(r["cells"]))
           for r in prices.html_table_rows(pages(spark, htmls)).collect()}
    assert got == want
