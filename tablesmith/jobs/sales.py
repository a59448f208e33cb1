"""Jobs over the customer, nation and event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reshape
from ..plans.pipeline import run_spec
from .common import read

# Market segments reported as columns.
SEGMENTS = ["AUTOMOBILE", "BUILDING", "FURNITURE", "HOUSEHOLD", "MACHINERY"]

# Event types reported as columns.
EVENT_TYPES = ["click", "error", "purchase", "signup", "view"]

SEGMENT_BALANCE_SPEC = [
    {"function": "filter_any", "params": ["c_mktsegment = 'BUILDING'", "c_acctbal < 0"]},
    {"function": "translate_values", "params": {"translation": "nation", "source_column": "c_nationkey",
                                                "lookup_column": "n_nationkey", "translation_column": "n_name"}},
    {"function": "select_exprs", "params": [
        {"new_column": "nation", "transform": "c_nationkey"},
        {"new_column": "segment", "transform": "c_mktsegment"},
        {"new_column": "cents", "transform": "CAST(round(c_acctbal * 100) AS BIGINT)"}]},
    {"function": "pivot_listed", "params": {"key_column": "segment", "value_column": "cents", "fn": "sum",
                                            "values": SEGMENTS}},
]


def segment_balance_by_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance in cents per nation, one column per market segment, for customers in the
    BUILDING segment or overdrawn."""
    customer = read(spark, data_dir, "customer")
    return run_spec(customer, SEGMENT_BALANCE_SPEC, tables={"nation": read(spark, data_dir, "nation")})


def events_pivot_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the number of events of each listed type (NULL when none)."""
    events = read(spark, data_dir, "events").select("user_id", "event_type", "event_id")
    return reshape.pivot_listed(events, "event_type", "event_id", "count", EVENT_TYPES)


# Reference SQL (DuckDB dialect) stating what the jobs above return.
SEGMENT_BALANCE_BY_NATION_SQL = """
SELECT n.n_name AS nation,
       CAST(sum(CASE WHEN c.c_mktsegment = 'AUTOMOBILE' THEN round(c.c_acctbal * 100) END) AS BIGINT) AS AUTOMOBILE,
       CAST(sum(CASE WHEN c.c_mktsegment = 'BUILDING' THEN round(c.c_acctbal * 100) END) AS BIGINT) AS BUILDING,
       CAST(sum(CASE WHEN c.c_mktsegment = 'FURNITURE' THEN round(c.c_acctbal * 100) END) AS BIGINT) AS FURNITURE,
       CAST(sum(CASE WHEN c.c_mktsegment = 'HOUSEHOLD' THEN round(c.c_acctbal * 100) END) AS BIGINT) AS HOUSEHOLD,
       CAST(sum(CASE WHEN c.c_mktsegment = 'MACHINERY' THEN round(c.c_acctbal * 100) END) AS BIGINT) AS MACHINERY
FROM customer c LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey
WHERE c.c_mktsegment = 'BUILDING' OR c.c_acctbal < 0
GROUP BY n.n_name
"""

EVENTS_PIVOT_BY_USER_SQL = """
SELECT user_id,
       nullif(count(event_id) FILTER (WHERE event_type = 'click'), 0) AS click,
       nullif(count(event_id) FILTER (WHERE event_type = 'error'), 0) AS error,
       nullif(count(event_id) FILTER (WHERE event_type = 'purchase'), 0) AS purchase,
       nullif(count(event_id) FILTER (WHERE event_type = 'signup'), 0) AS signup,
       nullif(count(event_id) FILTER (WHERE event_type = 'view'), 0) AS "view"
FROM events GROUP BY user_id
"""
