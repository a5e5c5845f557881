"""Ingestion queries: parse text exports and upsert the feed into the tickets table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresift.plans import ingestion
from faresift.queries.shared import (
    LATEST_REVISIONS_CTE,
    parse_decimal_sql,
    each,
    new_output_path,
)
from faresift.schema import TICKET_SPEC
from faresift.sources import exports

EXPORT_FIELDS_CTE = """fields AS (
    SELECT file_name, line_no, line_no = 1 OR text = '' OR starts_with(text, 'row_id;') AS skipped,
           [if(x IN ('', 'NA', 'N/A', 'NULL', 'NaN'), NULL, x)
            FOR x IN [if(starts_with(p, '"'), replace(p[2:-2], '""', '"'), p)
                      FOR p IN regexp_extract_all(text || ';', '("(?:[^"]|"")*"|[^;]*);', 1)]] AS f
    FROM (SELECT *, if(ends_with(line, chr(13)), left(line, -1), line) AS text
          FROM export_lines))"""

EXPORT_OUTCOMES_CTE = f"""{EXPORT_FIELDS_CTE},
checked AS (
    SELECT *, CASE
        WHEN skipped THEN 'skipped'
        WHEN len(f) <> 27 THEN 'bad_width'
        WHEN NOT coalesce(regexp_full_match(f[1], '[0-9]{{1,18}}'), false) THEN 'bad_id'
        WHEN len([x FOR x IN f[19:26] IF x IS NOT NULL AND {parse_decimal_sql("x")} IS NULL]) > 0
            THEN 'bad_number'
        WHEN f[27] NOT IN ('0', '1') THEN 'bad_label'
        ELSE 'accepted' END AS outcome
    FROM fields)"""


def ingest_ticket_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Parse valid export lines into typed tickets, quarantining rejected lines with a reason."""
    return ingestion.ingest_exports(spark, folder, new_output_path(spark)).tickets()


ACCEPTED_TICKETS_SQL = f"""
WITH {EXPORT_OUTCOMES_CTE}
SELECT file_name, line_no, f[1]::BIGINT AS row_id,
       {each("f[{slot} + 2] AS {name}", TICKET_SPEC.categorical)},
       {each("f[{slot} + 19]::DOUBLE AS {name}", TICKET_SPEC.numeric)},
       f[27]::INT AS fraud
FROM checked WHERE outcome = 'accepted'
"""


def validate_ticket_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Count each export's lines by outcome: accepted, skipped or the first failed validation."""
    parsed_lines = exports.parse_lines(ingestion.export_lines(spark, folder))
    return exports.count_outcomes_by_file(parsed_lines).drop("n_fraud", "n_unlabelled")


EXPORT_VALIDATION_SQL = f"""
WITH {EXPORT_OUTCOMES_CTE}
SELECT file_name, count(*) AS n_lines,
       {each("count(*) FILTER (outcome = '{name}') AS n_{name}", exports.OUTCOMES)}
FROM checked GROUP BY file_name
"""


def infer_export_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each export's column types from its data, which helps detect malformed values."""
    return exports.infer_column_types(ingestion.export_lines(spark, folder))


INFERRED_TYPES_SQL = f"""
WITH {EXPORT_FIELDS_CTE}
SELECT file_name, column_name, count(x) AS n_values, count(*) - count(x) AS n_null,
       CASE WHEN count(*) FILTER (regexp_full_match(x, '[+-]?[0-9]{{1,18}}')) = count(*)
                THEN 'bigint'
            WHEN count({parse_decimal_sql("x")}) = count(x) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM (SELECT file_name, unnest({list(TICKET_SPEC.columns)}) AS column_name, unnest(f) AS x
      FROM fields WHERE NOT skipped AND len(f) = 27)
GROUP BY file_name, column_name
"""


def merge_ticket_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed's new tickets, corrections and late-arriving labels into the tickets table."""
    return ingestion.merge_feed(spark, folder, new_output_path(spark))


MERGED_TICKETS_SQL = f"""
WITH {LATEST_REVISIONS_CTE}
SELECT * FROM newest
UNION ALL
SELECT *, 0 FROM tickets WHERE row_id NOT IN (SELECT row_id FROM newest)
"""
