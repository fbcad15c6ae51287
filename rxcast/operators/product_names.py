"""Delivered product texts matched to the product catalog.

Texts are compared in plain form, so pack sizes, punctuation and stray characters no longer
split one product's sales into several series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxcast.functions import exact_money


def plain_form(text: str | Column) -> Column:
    """Upper case, with one space for every run of characters that are no letter, mark or digit."""
    return F.trim(F.regexp_replace(F.upper(text), r"[^\p{L}\p{M}\p{Nd}]+", " "))


def match_products(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """(product, catalog_product) for every distinct ``product`` that begins with a catalog product.

    In plain form a text must equal the catalog product or go on with a new word. The longest
    catalog product wins, then the first in text order. Each text is looked up by its first words,
    up to as many as the longest catalog product has, so this is an equality join.
    """
    names = catalog.select(plain_form("product").alias("plain"), "product").where("plain != ''")
    names = names.groupBy("plain").agg(F.min("product").alias("catalog_product"))
    most = names.agg(F.max(F.size(F.split("plain", " ")))).first()[0] or 0
    words = F.slice(F.split(plain_form("product"), " "), 1, most)
    starts = F.transform(F.sequence(F.lit(1), F.size("words")), lambda n: F.array_join(F.slice("words", 1, n), " "))
    texts = products.select("product").distinct().withColumn("words", words).where(F.size("words") > 0)
    found = texts.select("product", F.explode(starts).alias("plain")).join(names, "plain")
    return found.groupBy("product").agg(F.max_by("catalog_product", F.length("plain")).alias("catalog_product"))


def product_name_matches(silver: DataFrame, matches: DataFrame) -> DataFrame:
    """Per distinct product text: its catalog product (null without a match), rows and revenue."""
    sums = silver.groupBy("product").agg(F.count(F.lit(1)).alias("record_count"), F.sum(exact_money("revenue")).alias("money"))
    return sums.join(matches, "product", "left").select(
        "product", "catalog_product", "record_count", F.round("money", 2).cast("double").alias("total_revenue"))


def with_catalog_names(silver: DataFrame, matches: DataFrame) -> DataFrame:
    """``silver`` with every matched product text replaced by the catalog's."""
    named = silver.join(matches, "product", "left").withColumn("product", F.coalesce("catalog_product", "product"))
    return named.select(*silver.columns)
