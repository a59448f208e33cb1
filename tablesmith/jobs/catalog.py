"""Jobs that hold the tables as received against the attribute catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import combine, conform
from .common import read

# The table that each domain of the catalog describes.
DOMAIN_TABLES = {"person": "people_updates", "plate": "plate_reads", "source": "source_records"}


def catalog_conformance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before a load: for every catalogued column whether its table has it, and how many values are NULL
    or do not fit the catalogued type. One scan per table."""
    catalog = read(spark, data_dir, "attribute_catalog")
    reports = [conform.conformance_report(read(spark, data_dir, table), catalog, domain).select(F.lit(domain).alias("domain_prefix"), "*")
               for domain, table in DOMAIN_TABLES.items()]
    return reduce(DataFrame.unionAll, reports)


def catalog_draft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft catalog rows for tables as received, with the type that each text column really holds."""
    drafts = [conform.draft_catalog(read(spark, data_dir, table)).select(F.lit(table).alias("table_name"), "*")
              for table in ["plate_reads", "well_metrics", "people_updates"]]
    return reduce(DataFrame.unionAll, drafts)


# The coded column of each mapping in the code lookup.
CODED = {1: ("plate_reads", "instrument_code"), 2: ("people", "gender"), 3: ("plate_reads", "assay_type"), 4: ("people", "address.state")}


def code_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before data is enriched: how each code in it maps, with the codes that the lookup lacks or holds twice."""
    lookup = read(spark, data_dir, "code_lookup")
    parts = [combine.lookup_coverage(read(spark, data_dir, table), F.col(code), lookup, step).select(F.lit(step).alias("step"), "*")
             for step, (table, code) in CODED.items()]
    return reduce(DataFrame.unionAll, parts)


CODE_LOOKUP_COVERAGE_SQL = """
WITH c AS (
  SELECT 1 AS step, instrument_code AS code FROM plate_reads UNION ALL SELECT 2, gender FROM people
  UNION ALL SELECT 3, assay_type FROM plate_reads UNION ALL SELECT 4, address.state FROM people),
n AS (SELECT step, code, count(*) AS row_count FROM c GROUP BY ALL),
m AS (SELECT n.*, (SELECT count(*) FROM code_lookup l WHERE l.step = n.step AND l.x = n.code) AS match_count FROM n)
SELECT *, CASE WHEN match_count = 0 THEN (SELECT min(x) FROM code_lookup l
  WHERE l.step = m.step AND lower(trim(l.x, ' ')) = lower(trim(m.code, ' '))) END AS likely_code
FROM m
"""
