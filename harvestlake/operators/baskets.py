"""Diet baskets: which raw foods belong in each basket.

A basket is a list of food terms. A raw food belongs to a basket when one of
its comma-separated description tokens equals a term, or when any token
contains the carrot marker (that rule applies to every basket). The combined
'nutrition' basket holds the union of the diabetes and cholesterol terms.

Membership is a join of food tokens with the basket term table. The carrot rule becomes one more key instead of a
cross product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestlake.operators.common import bounded_broadcast

RAW_MARKER = "RAW"
CARROT_MARKER = "CARRO"
COMBINED_BASKET = "nutrition"
COMBINED_FROM = ("diabetes", "cholesterol")
# Join key reserved for the "any token contains the carrot marker" rule; the
# leading NUL cannot occur in an upper-cased description token.
_ANY_BASKET_KEY = "\u0000CARRO"


def raw_foods(foods: DataFrame, marker: str = RAW_MARKER, whole_word: bool = False) -> DataFrame:
    """Foods whose description contains the marker, case-sensitively.

    With ``whole_word`` the marker must be a whole comma token (so
    'STRAWBERRIES' no longer counts as raw).
    """
    desc = F.col("description")
    if whole_word:
        cond = F.array_contains(F.split(desc, ","), marker)
    else:
        cond = desc.contains(marker)
    return foods.where(cond)


def basket_term_sets(baskets: DataFrame, trim: bool = True,
                     combined: str = COMBINED_BASKET,
                     combined_from: tuple[str, ...] = COMBINED_FROM) -> DataFrame:
    """Distinct (basket, term): terms split on commas, trimmed, upper-cased, non-empty.

    Set ``trim=False`` to keep padding as older files did (then ' KALE'
    matches only a padded token).
    """
    item = F.explode(F.split(F.col("terms"), ",")).alias("item")
    items = baskets.select("basket", item)
    term = F.upper(F.col("item"))
    if trim:
        term = F.upper(F.regexp_replace(F.col("item"), "^[ \\t]+|[ \\t]+$", ""))
    terms = items.select("basket", term.alias("term")).where(F.col("term") != "")
    union = terms.where(F.col("basket").isin(*combined_from)).select(
        F.lit(combined).alias("basket"), "term"
    )
    return terms.unionByName(union).distinct()


def basket_names(baskets: DataFrame, combined: str = COMBINED_BASKET) -> DataFrame:
    """Every basket that has a row, plus the combined basket."""
    return baskets.select("basket").unionByName(
        baskets.sparkSession.range(1).select(F.lit(combined).alias("basket"))
    ).distinct()


def _food_keys(tokens: Column) -> Column:
    """Upper-cased description tokens, plus the any-basket key when a token holds the carrot marker."""
    return F.array_distinct(F.concat(
        F.transform(tokens, lambda t: F.upper(t)),
        F.when(F.exists(tokens, lambda t: t.contains(CARROT_MARKER)),
               F.array(F.lit(_ANY_BASKET_KEY))).otherwise(F.array().cast("array<string>")),
    ))


def basket_members(foods: DataFrame, baskets: DataFrame, trim: bool = True) -> DataFrame:
    """One row per (basket, raw food) with all food columns.

    Food tokens are joined to every (term, basket) pair plus one carrot key per
    basket; that side is broadcast after its size is checked. A food that
    matches a basket by several terms is in it once.
    """
    keys = basket_term_sets(baskets, trim=trim).select("basket", F.col("term").alias("key"))
    any_keys = basket_names(baskets).select("basket", F.lit(_ANY_BASKET_KEY).alias("key"))
    lookup = keys.unionByName(any_keys)
    raw = raw_foods(foods)
    food_keys = _food_keys(F.split(F.col("description"), ","))
    cols = ["basket", *foods.columns]
    exploded = raw.select("*", F.explode(food_keys).alias("key"))
    joined = exploded.join(bounded_broadcast(lookup), "key").drop("key")
    return joined.dropDuplicates(["basket", "food_id"]).select(*cols)


def basket_member_counts(foods: DataFrame, baskets: DataFrame) -> DataFrame:
    """Members per basket, 0 for baskets with none."""
    # Members are already one row per (basket, food), so a plain count is distinct.
    counts = basket_members(foods, baskets).groupBy("basket").agg(F.count(F.lit(1)).alias("members"))
    return (
        basket_names(baskets)
        .join(counts, "basket", "left")
        .select("basket", F.coalesce("members", F.lit(0)).cast("bigint").alias("members"))
    )
