"""Data-quality checks: quarantined rows, column profiles, conflicting and repeated deliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.functions import DECIMAL_LITERAL, strip_ws

_BLANK = ""


# Most cells hold such a number, which breaks no rule.
_PLAIN_NUMBER = r"^[0-9]+(\.[0-9]+)?\z"


def _number_rule(raw: Column, missing: int, bad: int, negative: int) -> Column:
    """The bit of the rule that a numeric text cell breaks, else 0."""
    t = strip_ws(raw)
    return (
        F.when(raw.rlike(_PLAIN_NUMBER), 0)
        .when(raw.isNull() | (t == _BLANK), missing)
        .when(~t.rlike(DECIMAL_LITERAL), bad)
        # A valid literal always converts to double; only the sign matters here.
        .when(t.cast("double") < 0, negative)
        .otherwise(0)
    )


def quarantine(
    rows: DataFrame,
    id_column: str,
    number_columns: dict[str, str],
    raw_widths: dict[str, int],
    trimmed_widths: dict[str, int],
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """One row per distinct (source_file, sheet_row, column_name, reason) of rows that break a rule.

    ``number_columns`` maps resolved column to reported header; widths are in
    characters, for raw text and for text stripped of edge white space. The
    rules only read the rows, so staging is unaffected. ``carry`` columns
    (such as the date key) are kept on every output row.

    The rules that a row breaks are the bits of one number, so a sheet row is
    shuffled once, however many they are; copies of it are joined by OR.
    """
    bits: dict[tuple[str, str], int] = {}

    def bit(column_name: str, reason: str) -> int:
        return bits.setdefault((column_name, reason), 1 << len(bits))

    ident = F.col(id_column)
    broken = [F.when(ident.isNull() | (strip_ws(ident) == _BLANK), bit("customer_id", "null_id")).otherwise(0)]
    for col, header in number_columns.items():
        broken.append(_number_rule(F.col(col), *[bit(header, r) for r in ("missing_number", "bad_number", "negative_number")]))
    for col, width in raw_widths.items():
        broken.append(F.when(F.length(col) > width, bit(col, "too_long")).otherwise(0))
    for col, width in trimmed_widths.items():
        # Stripping only shortens, so few cells need it.
        too_long = (F.length(col) > width) & (F.length(strip_ws(col)) > width)
        broken.append(F.when(too_long, bit(col, "too_long")).otherwise(0))
    found = reduce(Column.bitwiseOR, [b.cast("long") for b in broken])
    # An empty array gives no row; a filter would apply all rules a second time.
    flagged = rows.select("source_file", "sheet_row", *carry, F.explode(F.array_remove(F.array(found), 0)).alias("_broken"))
    per_row = flagged.groupBy("source_file", "sheet_row", *carry).agg(F.bit_or("_broken").alias("_broken"))
    rules = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("reason"), F.lit(b).cast("long").alias("bit")) for (c, r), b in bits.items()])
    listed = per_row.select("*", F.explode(rules).alias("_r")).where(F.col("_broken").bitwiseAND(F.col("_r.bit")) != 0)
    return listed.select("source_file", "sheet_row", "_r.column_name", "_r.reason", *carry)


def profile_partials(table_name: str, df: DataFrame) -> DataFrame:
    """Per (column, value): row counts, after unpivoting every column to text.

    The first aggregation combines map-side, so repeated values shrink
    before the shuffle; ``profile`` finishes the counts.
    """
    cells = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("c"),
                F.lit(f.dataType.typeName() == "string").alias("t"),
                F.col(f.name).cast("string").alias("v"),
            )
            for f in df.schema.fields
        ]
    )
    pairs = df.select(F.explode(cells).alias("_p"))
    return pairs.groupBy(
        F.lit(table_name).alias("table_name"),
        F.col("_p.c").alias("column_name"),
        F.col("_p.t").alias("is_text"),
        F.col("_p.v").alias("value"),
    ).agg(F.count(F.lit(1)).alias("_n"))


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, blank texts and distinct non-NULL values per (table, column)."""
    partials = reduce(DataFrame.unionByName, [profile_partials(t, df) for t, df in tables.items()])
    blank = F.col("is_text") & (strip_ws("value") == _BLANK)
    return partials.groupBy("table_name", "column_name").agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).cast("long").alias("null_count"),
        F.sum(F.when(blank, F.col("_n")).otherwise(0)).cast("long").alias("blank_count"),
        F.count("value").cast("long").alias("distinct_count"),
    )


def conflicting_rows(table_name: str, df: DataFrame, ignore: tuple[str, ...] = ("source_file", "sheet_row")) -> DataFrame:
    """Ids whose rows (compared on every other column, NULL equal to NULL) form several versions."""
    compared = [c for c in df.columns if c not in ignore]
    versions = df.where(F.col("customer_id").isNotNull()).groupBy(*compared).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("customer_id").agg(
        F.sum("_n").cast("long").alias("row_count"), F.count(F.lit(1)).cast("long").alias("version_count")
    )
    return per_id.where(F.col("version_count") > 1).select(F.lit(table_name).alias("table_name"), "customer_id", "row_count", "version_count")


def repeated_deliveries(extracts: DataFrame) -> DataFrame:
    """Files in which some (source_file, sheet_row) occurs more than once."""
    per_row = extracts.groupBy("source_file", "sheet_row").agg(
        F.count(F.lit(1)).alias("_n"), F.min("snapshot_date").alias("_d")
    )
    per_file = per_row.groupBy("source_file").agg(
        F.min("_d").alias("snapshot_date"),
        F.sum("_n").cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.max("_n").alias("_most"),
    )
    return per_file.where(F.col("_most") > 1).drop("_most")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def late_deliveries(extracts: DataFrame, days: int = 7) -> DataFrame:
    """Files whose first rows landed more than ``days`` days after their snapshot date."""
    per_file = extracts.groupBy("source_file").agg(
        F.min("snapshot_date").alias("snapshot_date"),
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).cast("long").alias("row_count"),
    )
    late = F.datediff(utc_date(F.col("first_received_at")), F.col("snapshot_date")).cast("int")
    return per_file.select("source_file", "snapshot_date", "first_received_at", late.alias("days_late"), "row_count").where(
        F.col("days_late") > days
    )


def id_coverage(core_ids: DataFrame, sides: dict[str, DataFrame]) -> DataFrame:
    """Per side table: its distinct ids, how many are core ids, unknown ids and core ids it misses.

    Every id is reduced to one row of membership flags (one per table), then
    the flags are summed: no join between the id sets is needed.
    """
    names = ["_core", *sides]
    frames = {"_core": core_ids, **sides}
    ids = reduce(
        DataFrame.unionByName,
        [f.where(F.col("customer_id").isNotNull()).select(F.lit(n).alias("_t"), "customer_id") for n, f in frames.items()],
    )
    flags = ids.groupBy("customer_id").agg(
        *[F.max(F.when(F.col("_t") == n, 1).otherwise(0)).alias(n) for n in names]
    )
    totals = flags.agg(
        *[F.sum(n).alias(f"{n}__ids") for n in sides],
        *[F.sum(F.col(n) * F.col("_core")).alias(f"{n}__matched") for n in sides],
        *[F.sum((1 - F.col(n)) * F.col("_core")).alias(f"{n}__missing") for n in sides],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(n).alias("table_name"),
                F.col(f"{n}__ids").cast("long").alias("source_ids"),
                F.col(f"{n}__matched").cast("long").alias("matched_ids"),
                (F.col(f"{n}__ids") - F.col(f"{n}__matched")).cast("long").alias("unknown_ids"),
                F.col(f"{n}__missing").cast("long").alias("missing_core_ids"),
            )
            for n in sides
        ]
    )
    return totals.select(F.explode(rows).alias("_r")).select("_r.*")
