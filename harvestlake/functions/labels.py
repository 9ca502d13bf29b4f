"""Reading pack sizes out of product labels such as 'Onion - 1 kg'.

Two rules are offered:

* ``units`` (the default) reads name, amount and unit with one pattern,
  converts grams to kilograms and keeps bunches and pieces as counts, so that
  weights and counts are never added together.
* ``legacy`` is the rule older demand files were produced with: the name is
  the untrimmed text before the first hyphen and the pack size is assembled
  from the digits and dots of the last hyphen-separated part.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from harvestlake.functions.text import trim_ws

# Label pattern of the units rule: name, a hyphen, an amount and a unit word.
PACK_PATTERN = (
    r"(?i)^(.*\S)\s*-\s*(\d*\.?\d+)\s*"
    r"(kgs?|grams?|gms?|g|bunch(?:es)?|pcs?|pieces?)\b"
)


@dataclass(frozen=True)
class PackColumns:
    product: Column
    amount: Column
    unit: Column


def parse_pack(label: Column) -> PackColumns:
    """Product, amount and unit of a label under the units rule.

    Without a match the product is the trimmed label and amount and unit are
    null. Grams are divided by 1000 and reported as 'kg'.
    """
    matched = label.rlike(PACK_PATTERN)
    name = trim_ws(F.regexp_extract(label, PACK_PATTERN, 1))
    number = F.regexp_extract(label, PACK_PATTERN, 2).try_cast("double")
    unit_word = F.lower(F.regexp_extract(label, PACK_PATTERN, 3))
    unit = (
        F.when(unit_word.startswith("k"), F.lit("kg"))
        .when(unit_word.startswith("g"), F.lit("kg"))
        .when(unit_word.startswith("b"), F.lit("bunch"))
        .when(unit_word.startswith("p"), F.lit("piece"))
    )
    amount = F.when(unit_word.startswith("g"), number / 1000.0).otherwise(number)
    return PackColumns(
        product=F.when(matched, name).otherwise(trim_ws(label)),
        amount=F.when(matched, amount),
        unit=F.when(matched, unit),
    )


def legacy_product(label: Column) -> Column:
    """Untrimmed text before the first hyphen (the whole label without one)."""
    return F.substring_index(label, "-", 1)


def legacy_pack_size(label: Column) -> Column:
    """Pack size under the legacy rule, or null when it cannot be read.

    The last part is taken after dropping trailing empty parts. A leading '.'
    is added unless the label mentions kg (any case), 'Bunch' (exact case) or
    holds a dot, so '50 g' reads 0.5 and '1000 g' reads 0.1 as they always did.
    """
    stripped = F.regexp_replace(label, r"-+\z", "")
    last_part = F.substring_index(stripped, "-", -1)
    digits = F.regexp_replace(last_part, "[^0-9.]", "")
    keeps_scale = (
        F.lower(label).contains("kg") | label.contains("Bunch") | label.contains(".")
    )
    text = F.when(keeps_scale, digits).otherwise(F.concat(F.lit("."), digits))
    readable = text.rlike("[0-9]") & ~text.rlike("\\..*\\.")
    return F.when(readable, text.try_cast("double"))
