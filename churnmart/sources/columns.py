"""Loose header resolution.

Headers are matched to canonical fields by ordered alias lists, comparing
names after trimming, lower-casing and removing spaces (underscores count).
The first alias that matches wins; when two headers match the same alias the
later header wins. Columns are addressed by position, so duplicate, dotted or
oddly spelled headers are safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def header_key(name: str) -> str:
    return name.strip().lower().replace(" ", "")


def resolve(columns: list[str], aliases: dict[str, list[str]]) -> dict[str, int | None]:
    """Position of the header chosen for each canonical field, or None."""
    keys = [header_key(c) for c in columns]
    chosen: dict[str, int | None] = {}
    for canonical, names in aliases.items():
        chosen[canonical] = None
        for alias in names:
            hits = [i for i, k in enumerate(keys) if k == header_key(alias)]
            if hits:
                chosen[canonical] = hits[-1]
                break
    return chosen


def resolved_names(columns: list[str], aliases: dict[str, list[str]]) -> dict[str, str | None]:
    """The source header chosen for each canonical field, or None."""
    return {k: (None if i is None else columns[i]) for k, i in resolve(columns, aliases).items()}


def positional(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Rename every column to a safe positional name; returns the frame and its original headers."""
    headers = list(df.columns)
    return df.toDF(*[f"_c{i}" for i in range(len(headers))]), headers


def project(
    df: DataFrame,
    aliases: dict[str, list[str]],
    defaults: dict[str, Column] | None = None,
    carry: list[str] | tuple[str, ...] = (),
    require_any: bool = False,
    as_text: bool = True,
) -> DataFrame:
    """Select canonical fields by alias (as strings), supplying defaults for absent ones.

    ``carry`` columns are kept under their own names when present (matched
    exactly, else loosely). With ``require_any`` a frame where no canonical
    field matches raises ``ValueError``. With ``as_text`` resolved fields are
    cast to string, as cleaning rules expect.
    """
    defaults = defaults or {}
    safe, headers = positional(df)
    chosen = resolve(headers, aliases)
    if require_any and all(v is None for v in chosen.values()):
        raise ValueError(f"no recognised column among {headers}")
    cols = []
    for canonical, pos in chosen.items():
        if pos is None:
            cols.append(defaults.get(canonical, F.lit(None).cast("string")).alias(canonical))
        else:
            c = F.col(f"_c{pos}")
            cols.append((c.cast("string") if as_text else c).alias(canonical))
    for name in carry:
        if name in headers:
            pos = len(headers) - 1 - headers[::-1].index(name)
        else:
            pos = resolve(headers, {name: [name]})[name]
        if pos is not None:
            cols.append(F.col(f"_c{pos}").alias(name))
    return safe.select(*cols)


MAPPING_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("canonical_name", T.StringType(), False),
        T.StructField("source_column", T.StringType(), True),
    ]
)


def mapping_report(spark: SparkSession, tables: dict[str, tuple[DataFrame, dict[str, list[str]]]]) -> DataFrame:
    """One row per (table, canonical field) with the header it resolved to (NULL for none)."""
    rows = []
    for table_name, (df, aliases) in tables.items():
        for canonical, source in resolved_names(list(df.columns), aliases).items():
            rows.append((table_name, canonical, source))
    return spark.createDataFrame(rows, MAPPING_SCHEMA)
