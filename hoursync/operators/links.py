"""Listings that both platforms hold but spell differently."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def spelling_key(text: str | None) -> str | None:
    """What is left of a text once spelling is ignored.

    Case is folded in full and characters are decomposed, as Unicode defines
    caseless matching of canonical equivalents.  White space goes at either end
    and counts as one space inside.
    """
    if text is None:
        return None
    folded = unicodedata.normalize("NFD", text).casefold()
    return " ".join(unicodedata.normalize("NFD", folded).split())


@F.pandas_udf(StringType())
def _spelling_keys(texts: pd.Series) -> pd.Series:
    """Spark has no full case folding or decomposition of its own."""
    return texts.map(spelling_key)


def _listings(df: DataFrame, feed: str) -> DataFrame:
    """Every distinct listing of a feed with its spelling-free slug and name."""
    named = df.select(F.col("b_name").alias("slug"), F.lower("vb_name").alias("name_key")).where("slug IS NOT NULL AND name_key IS NOT NULL")
    return named.distinct().select(
        F.col("slug").alias(f"{feed}_slug"), F.col("name_key").alias(f"{feed}_name_key"),
        _spelling_keys(F.translate("slug", "_", "-")).alias("same_slug"), _spelling_keys("name_key").alias("same_name"),
    )


def listing_link_candidates(menu: DataFrame, rule: DataFrame) -> DataFrame:
    """Pairs of menu and rule listings that differ in nothing but the spelling of slug or name.

    Columns: menu_slug, menu_name_key, rule_slug and rule_name_key, as each
    platform has them.  Equal listings are no candidates.
    """
    alike = _listings(menu, "menu").join(_listings(rule, "rule"), ["same_slug", "same_name"])
    return alike.where("menu_slug != rule_slug OR menu_name_key != rule_name_key").select("menu_slug", "menu_name_key", "rule_slug", "rule_name_key")
