"""Commodity catalogue: parse name=code lines and resolve products to codes.

A product is looked up by its first word. Catalogue entries are keyed by the
first word of their name too; when several entries share a key, an entry
whose whole name equals the key wins, otherwise the one on the latest line
(as a properties file keeps the last assignment). The resolved catalogue has
one row per key and is joined to the product list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestlake.functions.text import first_word, trim_ws, whole_number
from harvestlake.operators.common import bounded_broadcast

# Request parameters of the market-price search page.
PRICE_REQUEST_DEFAULTS = {
    "base": "https://prices.example/SearchCmmMkt.aspx",
    "state": "KK",
    "district": "10",
    "market": "120",
    "date_from": "2010-03-19",
    "date_to": "2019-03-18",
    "trend": "0",
    "state_head": "Karnataka",
    "district_head": "Kolar",
    "market_head": "Kolar",
}


def catalog_entries(lines: DataFrame) -> DataFrame:
    """Typed (line_no, name, code) rows from the catalogue's text lines.

    The header (lowest line number), blank lines, '#' comments and lines
    without '=' are skipped. The code is null unless it is a whole number.
    """
    header_line = lines.select(F.min("line_no")).scalar()
    text = trim_ws(F.col("line"))
    body = lines.where(
        (F.col("line_no") != header_line)
        & (text != "")
        & ~text.startswith("#")
        & F.col("line").contains("=")
    )
    name = trim_ws(F.substring_index(F.col("line"), "=", 1))
    rest = F.expr("substr(line, instr(line, '=') + 1)")
    return body.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        name.alias("name"),
        whole_number(trim_ws(rest), "int").alias("code"),
    )


def usable_entries(entries: DataFrame) -> DataFrame:
    """Entries with a non-empty name and a code, with their first-word lookup key."""
    return entries.where((F.col("name") != "") & F.col("code").isNotNull()).withColumn(
        "lookup_key", first_word(F.col("name"))
    )


def resolved_catalog(entries: DataFrame) -> DataFrame:
    """One row per lookup key: the entry a product with that first word resolves to."""
    usable = usable_entries(entries)
    preference = F.struct((F.col("name") == F.col("lookup_key")).alias("exact"), F.col("line_no"))
    chosen = F.max_by(F.struct("line_no", "name", "code"), preference)
    return usable.groupBy("lookup_key").agg(chosen.alias("c")).select(
        "lookup_key",
        F.col("c.line_no").alias("entry_line_no"),
        F.col("c.name").alias("commodity"),
        F.col("c.code").alias("code"),
    )


def catalog_key_conflicts(entries: DataFrame) -> DataFrame:
    """Lookup keys claimed by two or more usable entries, with the code chosen."""
    usable = usable_entries(entries)
    claims = usable.groupBy("lookup_key").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sort_array(F.collect_set("code")).alias("codes"),
    ).where(F.col("entries") >= 2)
    chosen = resolved_catalog(entries).select("lookup_key", F.col("code").alias("chosen_code"))
    return claims.join(chosen, "lookup_key").select("lookup_key", "entries", "codes", "chosen_code")


def _keyed_products(products: DataFrame) -> DataFrame:
    product = trim_ws(F.col("product"))
    return products.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        product.alias("product"),
        first_word(product).alias("lookup_key"),
    )


def commodity_lookup(products: DataFrame, entries: DataFrame) -> DataFrame:
    """Products with a commodity code; repeated products stay repeated."""
    resolved = bounded_broadcast(resolved_catalog(entries))
    return _keyed_products(products).join(resolved, "lookup_key").select(
        "line_no", "product", "commodity", "code"
    )


def with_commodity(rows: DataFrame, entries: DataFrame, product: str = "product") -> DataFrame:
    """All rows with the ``commodity`` that their product resolves to, null if there is none."""
    resolved = bounded_broadcast(resolved_catalog(entries).select("lookup_key", "commodity"))
    keyed = rows.withColumn("lookup_key", first_word(trim_ws(F.col(product))))
    return keyed.join(resolved, "lookup_key", "left").drop("lookup_key")


def unmatched_products(products: DataFrame, entries: DataFrame) -> DataFrame:
    """Products with no commodity code (the complement of ``commodity_lookup``)."""
    resolved = bounded_broadcast(resolved_catalog(entries).select("lookup_key"))
    return _keyed_products(products).join(resolved, "lookup_key", "left_anti").select(
        "line_no", "product"
    )


def price_requests(matched: DataFrame, **params: str) -> DataFrame:
    """The market-price request URL for each matched product. Nothing is fetched."""
    p = {**PRICE_REQUEST_DEFAULTS, **params}
    date_from = F.date_format(F.lit(p["date_from"]).cast("date"), "dd-MMM-yyyy")
    date_to = F.date_format(F.lit(p["date_to"]).cast("date"), "dd-MMM-yyyy")
    url = F.concat(
        F.lit(p["base"] + "?Tx_Commodity="), F.col("code").cast("string"),
        F.lit(f"&Tx_State={p['state']}&Tx_District={p['district']}&Tx_Market={p['market']}"),
        F.lit("&DateFrom="), date_from, F.lit("&DateTo="), date_to,
        F.lit("&Fr_Date="), date_from, F.lit("&To_Date="), date_to,
        F.lit(f"&Tx_Trend={p['trend']}&Tx_CommodityHead="), F.url_encode(F.col("product")),
        F.lit(f"&Tx_StateHead={p['state_head']}&Tx_DistrictHead={p['district_head']}"
              f"&Tx_MarketHead={p['market_head']}"),
    )
    return matched.select("line_no", "product", "code", url.alias("url"))


def _pieces(name: Column, number: int) -> Column:
    """A name cut into ``number`` pieces of about equal length, each with its place from 1 and the name's length."""
    size = F.length(name)
    return F.transform(F.sequence(F.lit(0), F.lit(number - 1)), lambda i: F.struct(
        size.alias("size"), i.alias("piece"), F.substring(name, F.floor(size * i / number).cast("int") + 1,
                                                          (F.floor(size * (i + 1) / number) - F.floor(size * i / number)).cast("int")).alias("text")))


def catalog_suggestions(products: DataFrame, entries: DataFrame, max_distance: int = 2) -> DataFrame:
    """Usable catalogue entries whose name is at most ``max_distance`` edits away from a product that has no code.

    An entry's name is cut into one piece more than there may be edits, so one of
    them is in the product unchanged and at most so many characters away from its
    place. Products and names therefore meet by pieces, and only pairs that share
    one are compared. Each text is compared once, however many entries have it as
    their name. ``products`` has a column ``product``.
    """
    named = products.select(trim_ws(F.col("product")).alias("product")).where("product <> ''").distinct()
    resolved = bounded_broadcast(resolved_catalog(entries).select("lookup_key"))
    searched = named.withColumn("lookup_key", first_word(F.col("product"))).join(resolved, "lookup_key", "left_anti").select(
        "product", F.lower("product").alias("lower"))
    searched = bounded_broadcast(searched)  # stored, so that the products are read once
    k, usable = max_distance, usable_entries(entries).select("line_no", "name", "code", F.lower("name").alias("lower_name")).distinct()
    indexed = usable.select("lower_name").distinct().select("lower_name", F.explode(_pieces(F.col("lower_name"), k + 1)).alias("key")).select("lower_name", "key.*")
    sizes = F.filter(F.transform(F.sequence(F.lit(-k), F.lit(k)), lambda d: F.length("lower") + d), lambda n: n >= 0)
    cut = lambda n, i: F.floor(n * i / (k + 1)).cast("int")
    keys = searched.select("lower").distinct().select("lower", F.explode(sizes).alias("size")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(k))).alias("piece")).select("*", F.explode(F.sequence(F.lit(-k), F.lit(k))).alias("shift"))
    begin, width = cut(F.col("size"), F.col("piece")) + F.col("shift"), cut(F.col("size"), F.col("piece") + 1) - cut(F.col("size"), F.col("piece"))
    keys = keys.where((begin >= 0) & (begin + width <= F.length("lower"))).select(
        "lower", "size", "piece", F.substring("lower", begin + 1, width).alias("text")).distinct()
    near = keys.join(indexed, ["size", "piece", "text"]).select("lower", "lower_name", F.levenshtein("lower", "lower_name").alias("distance")).where(
        F.col("distance") <= k).distinct()
    found = bounded_broadcast(near.join(searched, "lower"))
    return usable.join(found, "lower_name").select("product", "line_no", "name", "code", "distance")
