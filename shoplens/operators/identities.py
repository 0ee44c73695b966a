"""Customers who appear under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import strip_unicode
from shoplens.operators.cleaning import CUSTOMER_DEFAULTS
from shoplens.operators.components import connected_components


def customer_identities(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each customer id with the smallest id of the same person and the number of its ids.

    Ids belong together if they differ only in case and outer white space, or if
    their rows share an email or a phone number, directly or over other ids.
    """
    same = lambda column: F.lower(strip_unicode(F.col(column)))
    ids = customers.select("customer_id").unionAll(orders.select("customer_id")).where("customer_id is not null").distinct()
    email = F.nullif(same("email"), F.lit(CUSTOMER_DEFAULTS["email"]))
    contacts = customers.where("customer_id is not null").select(
        "customer_id",
        F.inline(F.array(
            F.struct(F.lit("email").alias("kind"), email.alias("value")),
            F.struct(F.lit("phone").alias("kind"), F.regexp_replace("phone", "[^0-9]", "").alias("value")),
        )),
    ).where("value <> ''")
    marks = ids.select("customer_id", F.lit("id").alias("kind"), same("customer_id").alias("value")).unionAll(contacts).distinct()
    # Every id is linked with the smallest one of its mark, never with all others.
    least = marks.groupBy("kind", "value").agg(F.min("customer_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    links = marks.join(least, ["kind", "value"]).select(F.col("customer_id").alias("a"), "b")
    persons = connected_components(links)
    placed = ids.join(persons, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("person_id"))
    sizes = placed.groupBy("person_id").agg(F.count("*").alias("ids"))
    return placed.join(sizes, "person_id").select("customer_id", "person_id", "ids")
