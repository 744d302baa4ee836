"""Identity resolution: group accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    when,
)

from tillhouse.functions.text import normalize_label
from tillhouse.functions.times import parse_time, utc_day
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import join_dimension


def resolve_identities(raw_customers: DataFrame) -> DataFrame:
    """Label each account with the minimum customer ID and size of its connected component.

    Accounts match on email, or on name and birth date. Uses the raw table because cleaning imputes
    the same default for every missing birth date.
    """
    accounts = raw_customers.filter(col("customer_id").isNotNull())
    match_keys = _build_match_keys(accounts)
    # Link each account to the minimum customer ID for its match key to avoid generating all pairs.
    shared_keys = (
        match_keys.groupBy("trait")
        .agg(F.min("customer_id").alias("first"), F.max("customer_id").alias("last"))
        .filter(col("first") < col("last"))
    )
    edges = join_dimension(match_keys, shared_keys, ["trait"], "inner").select(
        "customer_id", "first"
    )
    components = connected_components(edges).toDF("customer_id", "group_id")

    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    account_groups = (
        accounts.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .withColumn("group_id", coalesce("group_id", "customer_id"))
    )
    return join_dimension(account_groups, group_sizes, ["group_id"]).fillna(
        1, ["group_size"]
    )


def _build_match_keys(accounts: DataFrame) -> DataFrame:
    email = normalize_label("email")
    name = normalize_label("name")
    birth_date = utc_day(parse_time("date_of_birth")).cast("string")
    match_keys = array(
        when(email.contains("@"), concat(lit("email "), email)),
        when(name != "", concat(lit("born "), birth_date, lit(" "), name)),
    )
    return accounts.select("customer_id", explode(match_keys).alias("trait")).dropna()
