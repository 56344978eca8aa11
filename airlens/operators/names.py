"""City names that the registry does not know, and which of its cities they may mean."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def plain_name(name: str) -> str:
    """A name in lower case, without accents, and with single spaces."""
    parts = unicodedata.normalize("NFD", name.lower())
    bare = "".join(c for c in parts if not unicodedata.category(c).startswith("M"))
    return _WHITE_SPACE.sub(" ", bare).strip(" ")


@F.pandas_udf(StringType())
def _plain(names: pd.Series) -> pd.Series:
    return names.map(plain_name, na_action="ignore")


def _shortened(text: Column) -> Column:
    """All texts that one deletion makes of ``text``."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))


def _index(names: DataFrame) -> DataFrame:
    """Each name with every text that up to two deletions make of it."""
    once = _shortened(F.col("plain"))
    keys = F.array_distinct(F.concat(F.array("plain"), once, F.flatten(F.transform(once, _shortened))))
    return names.select("plain", F.explode(keys).alias("key"))


def suggest_cities(names: DataFrame, cities: DataFrame) -> DataFrame:
    """For each distinct ``name``, the registry cities nearest to it by up to two edits.

    Names are compared in lower case without accents.  Two texts that are two edits apart
    become equal after at most two deletions in each, so an equi-join on the shortened
    texts finds all candidates without comparing every name with every city.  Returns
    ``name``, ``suggestions`` (in order; empty if none is near enough) and ``distance``.  Rows
    without a name are left out.
    """
    asked = names.select("name").where("name IS NOT NULL").distinct().withColumn("plain", _plain("name"))
    registry = cities.select("city", _plain("city").alias("plain"))
    left = _index(asked.select("plain").distinct())
    right = _index(registry.select("plain").distinct()).withColumnRenamed("plain", "target")
    pairs = left.join(right, "key").select("plain", "target").distinct().withColumn(
        "distance", F.levenshtein("plain", "target", 2)).where("distance >= 0")
    nearest = pairs.join(registry.withColumnRenamed("plain", "target"), "target").groupBy("plain", "distance").agg(
        F.array_sort(F.collect_set("city")).alias("suggestions"))
    nearest = nearest.groupBy("plain").agg(F.min_by(F.struct("suggestions", "distance"), "distance").alias("best"))
    return asked.join(nearest, "plain", "left").select(
        "name", F.coalesce("best.suggestions", F.array().cast("array<string>")).alias("suggestions"), "best.distance")
