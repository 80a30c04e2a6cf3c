"""churnmart: a Spark-native churn warehouse.

Reads messy telecom customer extracts, resolves their loosely spelled headers,
cleans their values, loads a star schema (five dimensions and a churn fact)
with stable surrogate keys and repeatable incremental loads, and reports churn
KPIs on it. Every step is a DataFrame transformation, so Catalyst plans it and
Spark distributes it.
"""

__version__ = "0.1.0"
