"""Linking fact rows to geography, population and services.

Each link is resolved once per customer (a table unique per id) and then
joined to the rows on the customer id, so the wide joins on location or
service tuples run on customer-sized tables, not on every snapshot row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmart.operators.dedup import hot_tuples, left_lookup, tuple_hash, tuple_lookup
from churnmart.operators.dimensions import first_locations, first_services, location_rows
from churnmart.schemas import SERVICE_COLUMNS


GEO_KEY = ["state", "city", "zip_code"]
PLACE_KEY = ["state", "city"]


def customer_geography(locations: DataFrame, dim_geography: DataFrame, hot: list | None = None) -> DataFrame:
    """Per customer with a location row: its raw state, city, zip code and geo_sk.

    The address matches its member NULL-safely; ``hot`` holds hashes of
    addresses common enough to be salted (see ``hot_addresses``).
    """
    first = first_locations(locations).select("customer_id", *GEO_KEY)
    # Members loaded without a key column can share an address; the oldest one answers for it.
    members = dim_geography.groupBy(*GEO_KEY).agg(F.min("geo_sk").alias("geo_sk"))
    joined = tuple_lookup(first, members, GEO_KEY, hot)
    return joined.select("customer_id", "geo_sk", *GEO_KEY, F.lit(True).alias("has_location"))


def customer_population(locations: DataFrame, dim_population: DataFrame, hot: list | None = None) -> DataFrame:
    """Per customer with a location row: its state and city, and the population member matched exactly.

    A NULL state or city never matches: such members are left out of the lookup.
    """
    first = first_locations(locations).select("customer_id", *PLACE_KEY)
    dim = dim_population.where(F.col("state").isNotNull() & F.col("city").isNotNull())
    joined = tuple_lookup(first, dim.select("population_sk", "population", *PLACE_KEY), PLACE_KEY, hot)
    return joined.select(
        "customer_id",
        *PLACE_KEY,
        F.col("population_sk").isNotNull().alias("matched"),
        "population_sk",
        "population",
    )


def hot_addresses(locations: DataFrame, columns: list[str]) -> list:
    """Hashes of address tuples shared by many location rows, judged on the raw rows."""
    return hot_tuples(location_rows(locations), columns)


def link_geography(rows: DataFrame, cust_geo: DataFrame, hot: list | None = None) -> DataFrame:
    """Rows with the geography of their customer's first location row (NULLs without one)."""
    linked = left_lookup(rows, cust_geo, "customer_id", hot)
    return linked.withColumn("has_location", F.coalesce(F.col("has_location"), F.lit(False)))


def service_choice(
    rows: DataFrame,
    services: DataFrame,
    hot: list | None = None,
    columns: list[str] | None = None,
    dim_services: DataFrame | None = None,
) -> DataFrame:
    """Rows with their service tuple: the customer's first services row if any, else the row's own values.

    ``rows`` carries ``customer_id`` and the stripped service values named in
    ``columns`` (all twelve by default); the result replaces them by the
    chosen values and adds ``service_source``. With ``dim_services`` the rows carry
    the ``service_sk`` of their tuple instead, which makes them much smaller.
    """
    cols = columns or SERVICE_COLUMNS
    firsts = first_services(services)
    if dim_services is not None:
        cols, firsts = ["service_sk"], service_keys(firsts, dim_services)
    first = firsts.select(
        "customer_id", F.lit(True).alias("_svc_found"), *[F.col(c).alias("_svc_" + c) for c in cols]
    )
    linked = left_lookup(rows, first, "customer_id", hot)
    found = F.coalesce(F.col("_svc_found"), F.lit(False))
    chosen = {c: F.when(found, F.col("_svc_" + c)).otherwise(F.col(c)) for c in cols}
    chosen["service_source"] = F.when(found, F.lit("services")).otherwise(F.lit("core"))
    return linked.withColumns(chosen).drop("_svc_found", *["_svc_" + c for c in cols])


def service_keys(rows: DataFrame, dim_services: DataFrame, hot: list | None = None) -> DataFrame:
    """Add ``service_sk`` by NULL-safe equality on all twelve values.

    The dimension is unique per tuple. ``hot`` holds hashes of tuples common
    enough to be salted over several join tasks (see ``hot_tuples``).
    """
    return tuple_lookup(rows, dim_services.select("service_sk", *SERVICE_COLUMNS), SERVICE_COLUMNS, hot)


def service_values(rows: DataFrame, dim_services: DataFrame, hot: list | None = None) -> DataFrame:
    """Add the twelve values of each row's ``service_sk``; ``hot`` holds hashes of frequent tuples."""
    members = dim_services.select("service_sk", *SERVICE_COLUMNS)
    keys = [r[0] for r in members.where(tuple_hash(SERVICE_COLUMNS).isin(hot)).select("service_sk").collect()] if hot else None
    return left_lookup(rows, members, "service_sk", keys)


__all__ = [
    "customer_geography",
    "customer_population",
    "hot_addresses",
    "link_geography",
    "service_choice",
    "service_keys",
    "service_values",
]
