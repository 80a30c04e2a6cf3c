"""Dimension members: who or what each dimension holds, before keys are assigned.

Each builder returns candidate members with their attributes; loading them
(insert only new members, number them after the stored maximum) is the
warehouse's job, so the same builders serve a first load, an incremental
load and a streaming micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnmart.functions import boolean_token, date_parts, strip_ws
from churnmart.operators.dedup import first_per_key
from churnmart.schemas import (
    CORE_ALIASES,
    DEMOGRAPHIC_ALIASES,
    DIM_CUSTOMER,
    DIM_GEOGRAPHY,
    DIM_POPULATION,
    DIM_SERVICES,
    DIM_TIME,
    LOCATION_ALIASES,
    POPULATION_ALIASES,
    SERVICE_ALIASES,
    SERVICE_COLUMNS,
)
from churnmart.sources.columns import project, resolve

ORDER = ["source_file", "sheet_row"]
DEMOGRAPHIC_VALUES = ["gender", "senior_citizen", "partner", "dependents", "age_group"]


@dataclass(frozen=True)
class DimensionSpec:
    """How a dimension is stored: table name, surrogate key, natural key and schema."""

    name: str
    surrogate: str
    natural_key: tuple[str, ...]
    schema: T.StructType


CUSTOMER = DimensionSpec("dim_customer", "customer_sk", ("customer_id",), DIM_CUSTOMER)
GEOGRAPHY = DimensionSpec("dim_geography", "geo_sk", ("state", "city", "zip_code"), DIM_GEOGRAPHY)
POPULATION = DimensionSpec("dim_population", "population_sk", ("state", "city"), DIM_POPULATION)
SERVICES = DimensionSpec("dim_services", "service_sk", tuple(SERVICE_COLUMNS), DIM_SERVICES)
TIME = DimensionSpec("dim_time", "date_sk", ("date_sk",), DIM_TIME)
DIMENSIONS = [CUSTOMER, GEOGRAPHY, POPULATION, SERVICES, TIME]


def _ordered(df: DataFrame) -> list[str] | None:
    return ORDER if all(c in df.columns for c in ORDER) else None


def customer_ids(core: DataFrame) -> DataFrame:
    """Distinct non-NULL customer ids of the core, as exact text."""
    ids = project(core, {"customer_id": CORE_ALIASES["customer_id"]})
    return ids.where(F.col("customer_id").isNotNull()).distinct()


def first_demographics(demographics: DataFrame) -> DataFrame:
    """The first demographics row per exact customer id, raw text."""
    demo = project(demographics, DEMOGRAPHIC_ALIASES, carry=ORDER)
    demo = demo.where(F.col("customer_id").isNotNull())
    return first_per_key(demo, ["customer_id"], DEMOGRAPHIC_VALUES, _ordered(demo))


def customer_attributes(first_demo: DataFrame) -> list:
    """Stored attribute expressions from raw demographics text."""
    return [
        F.col("gender"),
        boolean_token("senior_citizen").alias("senior_citizen"),
        boolean_token("partner").cast("string").alias("partner"),
        boolean_token("dependents").cast("string").alias("dependents"),
        F.col("age_group"),
        F.lit(None).cast("date").alias("effective_from"),
        F.lit(None).cast("date").alias("effective_to"),
        F.lit(1).cast("tinyint").alias("is_current"),
    ]


def members_with_attributes(ids: DataFrame, first_demo: DataFrame) -> DataFrame:
    """Customer ids joined to already-reduced demographics (one row per id), without a broadcast through the driver."""
    joined = ids.join(first_demo.hint("merge"), "customer_id", "left")
    return joined.select("customer_id", *customer_attributes(joined))


def customer_members(core: DataFrame, demographics: DataFrame | None, collation: str | None = None) -> DataFrame:
    """Customer members: distinct core ids with the attributes of their first demographics row.

    Ids come from the core when it has an id column, else from demographics
    (never both). Demographics are reduced to one row per id before the
    join, so an id that repeats there cannot fan out. With a ``collation``
    (such as UNICODE_CI_AI) ids equal under it are one member, named by its
    first row's text, and demographics match under the same rule.
    """
    core_has_ids = resolve(list(core.columns), {"customer_id": CORE_ALIASES["customer_id"]})["customer_id"] is not None
    source = core if core_has_ids or demographics is None else demographics
    if collation is not None:
        return _collated_members(source, demographics, collation)
    ids = customer_ids(source)
    if demographics is None:
        demo = ids.select("customer_id", *[F.lit(None).cast("string").alias(c) for c in DEMOGRAPHIC_VALUES])
    else:
        demo = first_demographics(demographics)
    joined = ids.join(demo, "customer_id", "left")
    return joined.select("customer_id", *customer_attributes(joined))


def collated(col: str, collation: str):
    """The column under ``collation``, for grouping and joining."""
    return F.collate(F.col(col), collation)


def _collated_members(source: DataFrame, demographics: DataFrame | None, collation: str) -> DataFrame:
    rows = project(source, {"customer_id": CORE_ALIASES["customer_id"]}, carry=ORDER).where(F.col("customer_id").isNotNull())
    order = _ordered(rows) or ["customer_id"]
    firsts = rows.groupBy(collated("customer_id", collation).alias("_ck")).agg(
        F.min_by("customer_id", F.struct(*order)).alias("customer_id")
    )
    if demographics is None:
        demo = firsts.select("_ck", *[F.lit(None).cast("string").alias(c) for c in DEMOGRAPHIC_VALUES])
    else:
        d = project(demographics, DEMOGRAPHIC_ALIASES, carry=ORDER).where(F.col("customer_id").isNotNull())
        d = d.withColumn("_ck", collated("customer_id", collation))
        demo = first_per_key(d, ["_ck"], DEMOGRAPHIC_VALUES, _ordered(d))
    joined = firsts.join(demo, "_ck", "left")
    return joined.select(F.collate("customer_id", "UTF8_BINARY").alias("customer_id"), *customer_attributes(joined))


def service_tuples(frame: DataFrame) -> DataFrame:
    """The twelve service values of each row, stripped of edge white space."""
    svc = project(frame, SERVICE_ALIASES)
    return svc.select(*[strip_ws(c).alias(c) for c in SERVICE_COLUMNS])


def services_members(*frames: DataFrame | None) -> DataFrame | None:
    """Distinct stripped twelve-value tuples over all given frames, NULL equal to NULL.

    Frames without any service column say nothing about services; None if there is no other.
    """
    tuples = None
    for f in frames:
        if f is None or not any(resolve(list(f.columns), SERVICE_ALIASES).values()):
            continue
        t = service_tuples(f).distinct()
        tuples = t if tuples is None else tuples.unionByName(t)
    return None if tuples is None else tuples.distinct()


def location_rows(locations: DataFrame) -> DataFrame:
    """Locations with canonical column names, raw values."""
    return project(locations, LOCATION_ALIASES, carry=ORDER, as_text=False).withColumns(
        {c: F.col(c).cast("string") for c in ("customer_id", "state", "city", "zip_code", "county")}
    )


def geography_spec(locations: DataFrame) -> DimensionSpec:
    """How the geography dimension tells members apart: by all stored values if a key column is absent."""
    found = resolve(list(locations.columns), LOCATION_ALIASES)
    if all(found[c] for c in GEOGRAPHY.natural_key):
        return GEOGRAPHY
    return replace(GEOGRAPHY, natural_key=tuple(DIM_GEOGRAPHY.names[1:]))


def geography_members(locations: DataFrame) -> DataFrame:
    """One member per (state, city, zip_code), NULL equal to NULL; first row's other attributes.

    A source without one of these columns has one member per distinct row of stored values.
    """
    loc = location_rows(locations)
    if geography_spec(locations) is GEOGRAPHY:
        first = first_per_key(loc, ["state", "city", "zip_code"], ["county", "latitude", "longitude"], _ordered(loc))
        return _stored_geography(first)
    return _stored_geography(loc).distinct()


def _stored_geography(rows: DataFrame) -> DataFrame:
    return rows.select(
        "state",
        "city",
        "zip_code",
        "county",
        F.col("latitude").cast("decimal(9,6)").alias("latitude"),
        F.col("longitude").cast("decimal(9,6)").alias("longitude"),
    )


def population_members(population: DataFrame) -> DataFrame:
    """One member per (state, city), NULL equal to NULL; the first row's figures, never summed."""
    pop = project(population, POPULATION_ALIASES, carry=ORDER, as_text=False).withColumns(
        {"city": F.col("city").cast("string"), "state": F.col("state").cast("string")}
    )
    figures = ["population", "population_density", "median_income", "unemployment_rate"]
    first = first_per_key(pop, ["state", "city"], figures, _ordered(pop))
    return first.select(
        "city",
        "state",
        F.round(F.col("population").cast("double")).cast("int").alias("population"),
        F.col("population_density").cast("decimal(12,4)").alias("population_density"),
        F.col("median_income").cast("decimal(12,2)").alias("median_income"),
        F.col("unemployment_rate").cast("decimal(5,2)").alias("unemployment_rate"),
    )


def time_members(dates: DataFrame, column: str = "snapshot_date") -> DataFrame:
    """One calendar row per distinct date."""
    return dates.select(F.col(column).alias("_d")).where(F.col("_d").isNotNull()).distinct().select(*date_parts("_d"))


def first_services(services: DataFrame) -> DataFrame:
    """The first services row per exact customer id, with stripped values."""
    svc = project(services, {"customer_id": CORE_ALIASES["customer_id"], **SERVICE_ALIASES}, carry=ORDER)
    svc = svc.where(F.col("customer_id").isNotNull())
    first = first_per_key(svc, ["customer_id"], SERVICE_COLUMNS, _ordered(svc))
    return first.select("customer_id", *[strip_ws(c).alias(c) for c in SERVICE_COLUMNS])


def first_locations(locations: DataFrame) -> DataFrame:
    """The first locations row per exact customer id (raw values)."""
    loc = location_rows(locations).where(F.col("customer_id").isNotNull())
    values = ["state", "city", "zip_code", "county", "latitude", "longitude"]
    return first_per_key(loc, ["customer_id"], values, _ordered(loc))


__all__ = [
    "CUSTOMER",
    "DIMENSIONS",
    "GEOGRAPHY",
    "POPULATION",
    "SERVICES",
    "TIME",
    "DimensionSpec",
    "customer_members",
    "first_demographics",
    "first_locations",
    "first_services",
    "geography_members",
    "population_members",
    "services_members",
    "time_members",
]
