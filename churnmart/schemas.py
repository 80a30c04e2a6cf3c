"""Table schemas, header aliases and value vocabularies of the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve service attributes, in stored column order.
SERVICE_COLUMNS = [
    "phone_service",
    "multiple_lines",
    "internet_service",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
    "paperless_billing",
    "contract",
    "payment_method",
]

# Header aliases per canonical field, in priority order. Headers are compared
# after trimming, lower-casing and removing spaces; underscores are kept.
CORE_ALIASES = {
    "customer_id": ["CustomerID", "Customer ID", "customer_id", "Id"],
    "monthly_charges": ["MonthlyCharges", "Monthly Charges", "monthly_charges"],
    "total_charges": ["TotalCharges", "Total Charges", "total_charges"],
    "tenure_months": ["tenure", "Tenure", "tenure_months", "Tenure Months", "TenureMonths"],
    "churn_label": ["Churn Label", "Churn", "ChurnLabel", "churn_label"],
}
DEMOGRAPHIC_ALIASES = {
    "customer_id": CORE_ALIASES["customer_id"],
    "gender": ["gender"],
    "senior_citizen": ["SeniorCitizen", "senior_citizen"],
    "partner": ["Partner", "partner"],
    "dependents": ["Dependents", "dependents"],
    "age_group": ["AgeGroup", "age_group"],
}


def snake_aliases(names):
    """Aliases for snake_case columns: the name with and without underscores."""
    return {n: [n, n.replace("_", "")] for n in names}


SERVICE_ALIASES = snake_aliases(SERVICE_COLUMNS)
LOCATION_ALIASES = {
    "customer_id": CORE_ALIASES["customer_id"],
    **snake_aliases(["state", "city", "zip_code", "county", "latitude", "longitude"]),
}
POPULATION_ALIASES = snake_aliases(
    ["city", "state", "population", "population_density", "median_income", "unemployment_rate"]
)

# Label tokens (trimmed, lower-cased) that mean the customer churned.
CHURN_TOKENS = ["yes", "true", "churned", "1"]
# Lower-cased, untrimmed tokens of a yes/no attribute.
TRUE_TOKENS = ["yes", "y", "true", "1"]
FALSE_TOKENS = ["no", "n", "false", "0"]
# Label used when a source has no churn column at all.
UNKNOWN_LABEL = "Unknown"

# Stored text widths, used to report values that would not fit.
TEXT_WIDTHS = {
    "customer_id": 64,
    "churn_label": 32,
    "phone_service": 8,
    "multiple_lines": 16,
    "internet_service": 32,
    "online_security": 16,
    "online_backup": 16,
    "device_protection": 16,
    "tech_support": 16,
    "streaming_tv": 16,
    "streaming_movies": 16,
    "paperless_billing": 16,
    "contract": 32,
    "payment_method": 64,
}

# Tenure bands as (label, lowest month, highest month or None).
TENURE_BANDS = [("0-12", 0, 12), ("13-24", 13, 24), ("25-48", 25, 48), ("49+", 49, None)]

MONEY = T.DecimalType(10, 2)
TOTAL_MONEY = T.DecimalType(12, 2)
COORD = T.DecimalType(9, 6)


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STAGING = _struct(
    ("customer_id", T.StringType()),
    ("monthly_charges", MONEY),
    ("total_charges", TOTAL_MONEY),
    ("tenure_months", T.IntegerType()),
    ("churn_flag", T.ByteType()),
    ("churn_label", T.StringType()),
    ("date_sk", T.IntegerType()),
)
DIM_CUSTOMER = _struct(
    ("customer_sk", T.LongType()),
    ("customer_id", T.StringType()),
    ("gender", T.StringType()),
    ("senior_citizen", T.ByteType()),
    ("partner", T.StringType()),
    ("dependents", T.StringType()),
    ("age_group", T.StringType()),
    ("effective_from", T.DateType()),
    ("effective_to", T.DateType()),
    ("is_current", T.ByteType()),
)
# What decides a new version of a customer.
PLAN_ATTRIBUTES = ["contract", "internet_service", "payment_method"]
# The customer dimension of a warehouse that keeps a member per plan version.
CUSTOMER_VERSIONS = T.StructType([*DIM_CUSTOMER.fields, *_struct(*[(c, T.StringType()) for c in PLAN_ATTRIBUTES]).fields])
# The first plan that each delivery named for a customer and date, from which versions are found.
CUSTOMER_PLANS = _struct(
    ("customer_id", T.StringType()),
    ("snapshot_date", T.DateType()),
    ("source_file", T.StringType()),
    ("sheet_row", T.IntegerType()),
    *[(c, T.StringType()) for c in PLAN_ATTRIBUTES],
    ("date_sk", T.IntegerType()),
)
DIM_GEOGRAPHY = _struct(
    ("geo_sk", T.LongType()),
    ("state", T.StringType()),
    ("city", T.StringType()),
    ("zip_code", T.StringType()),
    ("county", T.StringType()),
    ("latitude", COORD),
    ("longitude", COORD),
)
DIM_POPULATION = _struct(
    ("population_sk", T.LongType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("population", T.IntegerType()),
    ("population_density", T.DecimalType(12, 4)),
    ("median_income", T.DecimalType(12, 2)),
    ("unemployment_rate", T.DecimalType(5, 2)),
)
DIM_SERVICES = _struct(("service_sk", T.LongType()), *[(c, T.StringType()) for c in SERVICE_COLUMNS])
DIM_TIME = _struct(
    ("date_sk", T.IntegerType()),
    ("d_date", T.DateType()),
    ("year", T.IntegerType()),
    ("quarter", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day", T.IntegerType()),
)
FACT_CHURN = _struct(
    ("fact_sk", T.LongType()),
    ("customer_sk", T.LongType()),
    ("geo_sk", T.LongType()),
    ("population_sk", T.LongType()),
    ("service_sk", T.LongType()),
    ("date_sk", T.IntegerType()),
    ("tenure_months", T.IntegerType()),
    ("monthly_charges", MONEY),
    ("total_charges", TOTAL_MONEY),
    ("churn_flag", T.ByteType()),
    ("churn_label", T.StringType()),
)
QUARANTINE = _struct(
    ("source_file", T.StringType()),
    ("sheet_row", T.IntegerType()),
    ("column_name", T.StringType()),
    ("reason", T.StringType()),
)

# Monthly KPIs as stored, by month; ledger of the deliveries whose rows a table holds.
MONTHLY_KPIS = _struct(
    ("churned_customers", T.LongType()),
    ("total_customers", T.LongType()),
    ("churn_rate_pct", T.DoubleType()),
    ("avg_monthly_charges", T.DoubleType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
)
# What each month's delivery adds to the figures of a reported month.
KPI_SUMS = _struct(
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("churned", T.LongType()),
    ("total", T.LongType()),
    ("charges", T.DecimalType(38, 2)),
    ("delivered_month", T.DateType()),
)
DELIVERIES = _struct(
    ("delivery", T.StringType()),
    ("table_name", T.StringType()),
    ("folder", T.StringType()),
    ("row_count", T.LongType()),
    ("dates", T.ArrayType(T.IntegerType())),
)

STAGING_COLUMNS = [f.name for f in STAGING.fields]
