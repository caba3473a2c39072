"""People registered under several member ids."""

from __future__ import annotations

import unicodedata
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duesledger.plans.storage import store_once


def plain_name(name: str | None) -> str | None:
    """``name`` without case, accents and surplus white space; None if nothing is left."""
    if name is None:
        return None
    letters = unicodedata.normalize("NFD", name.casefold())
    bare = "".join(c for c in letters if not unicodedata.category(c).startswith("M"))
    return " ".join(bare.casefold().split()) or None


@F.pandas_udf(T.StringType())
def _plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name, na_action="ignore")


def plain_postcode(postcode: Column) -> Column:
    """``postcode`` without white space and a leading ``B-``; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(F.regexp_replace(postcode, r"(?U)\s+", ""), "^[Bb]-", ""), F.lit(""))


def duplicate_members(members: DataFrame, first_paid: DataFrame, cohorts: DataFrame, year: int) -> DataFrame:
    """Members that share name and postcode with another, and whether they are wrongly settled as new.

    ``first_paid`` has one row per ``partner_id``, ``cohorts`` one per
    ``member_id`` of the settled run. A member is wrongly new when its cohort is
    ``new`` although the same person paid under another id before ``year``.
    """
    person = ["_name", "_postcode"]
    named = members.select(
        F.col("id").alias("member_id"), _plain_names("name").alias("_name"), plain_postcode(F.col("postcode")).alias("_postcode")
    ).dropna(subset=person)
    # Nearly everyone has one row, so few people are left to look up.
    people = named.groupBy(*person).agg(F.min("member_id").alias("person_id"), F.count("*").alias("n")).filter("n > 1")
    rows = (
        named.join(people, person)
        .select("member_id", "person_id")
        .join(first_paid.select(F.col("partner_id").alias("member_id"), "first_paid"), "member_id", "left")
        .join(cohorts.select("member_id", "cohort"), "member_id", "left")
        .withColumn("_early", F.coalesce(F.col("first_paid") < F.lit(date(year, 1, 1)), F.lit(False)).cast("int"))
    )
    early = rows.groupBy("person_id").agg(F.sum("_early").alias("_early_rows"))
    wrongly_new = F.coalesce(F.col("cohort") == "new", F.lit(False)) & (F.col("_early_rows") > F.col("_early"))
    return rows.join(early, "person_id").select(
        "member_id", "person_id", "first_paid", "cohort", wrongly_new.alias("wrongly_new")
    )


def similar_members(members: DataFrame) -> DataFrame:
    """Pairs of members at one postcode whose names differ by one character, probably a typing error.

    Names and postcodes are compared as in :func:`duplicate_members`. Two names
    differ by one character only if they become equal by removing at most one
    character from each. So every name is listed with all its shortened forms, and only names
    that share a form are compared. Members with the same name are compared
    once, so a crowded postcode or a common name costs no comparisons of its own.
    """
    plain = members.select(F.col("id"), "name", _plain_names("name").alias("plain"), plain_postcode(F.col("postcode")).alias("place"))
    named = store_once(plain.dropna(subset=["plain", "place"]))
    without = lambda i: F.concat(F.substring("plain", F.lit(1), i), F.substring("plain", i + 2, F.char_length("plain")))
    forms = F.array_union(F.array("plain"), F.transform(F.sequence(F.lit(0), F.char_length("plain") - 1), without))
    # The names are compared themselves, so a number can stand for each form.
    numbers = F.array_distinct(F.transform(forms, lambda form: F.xxhash64(form)))
    listed = named.select("place", "plain").distinct().select("place", "plain", F.explode(numbers).alias("form"))
    other = listed.select("place", F.col("plain").alias("other_plain"), "form")
    # Spark takes the forms for as few as the names, and would send them all to the driver and every task.
    alike = store_once(
        listed.join(other.hint("merge"), ["place", "form"])
        .filter((F.col("plain") < F.col("other_plain")) & (F.levenshtein("plain", "other_plain", 1) == 1))
        .select("place", "plain", "other_plain")
        .distinct()
    )
    second = named.select("place", F.col("plain").alias("other_plain"), F.col("id").alias("second_id"), F.col("name").alias("second_name"))
    pairs = alike.join(named, ["place", "plain"]).join(second, ["place", "other_plain"])
    first = F.col("id") < F.col("second_id")
    return pairs.select(
        F.least("id", "second_id").alias("member_id"),
        F.greatest("id", "second_id").alias("other_id"),
        F.when(first, F.col("name")).otherwise(F.col("second_name")).alias("name"),
        F.when(first, F.col("second_name")).otherwise(F.col("name")).alias("other_name"),
    )
