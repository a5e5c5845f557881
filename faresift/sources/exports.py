"""Read, validate and parse semicolon-separated ticket exports.

Lines are parsed with column expressions rather than the CSV reader, which supports only one null
token, parses numbers leniently and does not report why it rejected a line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from faresift.functions.values import parse_double, parse_int
from faresift.operators.joins import lookup_join
from faresift.runtime import resolve_hadoop_path, materialise
from faresift.schema import TICKET_SPEC, FeatureSpec
from faresift.sources.folders import Folder

EXPORT_FILE = "data.csv"

# Field values that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN")

FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^;]*+);'
ROW_ID_PATTERN = r"\A[0-9]{1,18}\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"
LINE_ID_EXPR = "string(shiftrightunsigned(xxhash64(file_name), 5) + line_no)"

REJECTION_REASONS = ("bad_width", "bad_id", "bad_number", "bad_label")
OUTCOMES = ("skipped", "accepted", *REJECTION_REASONS)


def scan_exports(
    folder: Folder, reader: DataFrameReader | DataStreamReader, glob: str = EXPORT_FILE
) -> DataFrame:
    """Read lines from files under `folder` matching `glob`, with relative path and split offset."""
    fs, hadoop_path = resolve_hadoop_path(folder.spark, folder.path)
    root = fs.makeQualified(hadoop_path).toUri().getRawPath().rstrip("/")
    absolute_path = F.regexp_replace("_metadata.file_path", r"^[^/]*:(//[^/]*)?", "")
    relative_path = F.regexp_replace(
        F.substr(absolute_path, F.lit(len(root) + 2)), r"\+", "%2B"
    )
    lines_df = reader.text(
        folder.path, lineSep="\n", pathGlobFilter=glob, recursiveFileLookup=True
    )
    return lines_df.select(
        F.url_decode(relative_path).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def with_line_numbers(scanned_df: DataFrame) -> DataFrame:
    """Add a 1-based `line_no` per file without shuffling a whole file into one task.

    The monotonically increasing IDs in `tag` are consecutive within an input split, so a line
    number is that ID plus a per-split offset. The tagged lines are materialised because a second
    scan might split the files differently.
    """
    tagged_df = materialise(
        scanned_df.withColumn("tag", F.monotonically_increasing_id())
    )
    splits_df = tagged_df.groupBy("file_name", "split_start").agg(
        F.count("*").alias("n_lines"), F.max("tag").alias("last_tag")
    )
    offsets_df = splits_df.selectExpr(
        "file_name",
        "split_start",
        "sum(n_lines) OVER (PARTITION BY file_name ORDER BY split_start) - last_tag AS shift",
    )
    joined_df = lookup_join(tagged_df, offsets_df, ["file_name", "split_start"], "tag")
    other_columns = scanned_df.drop("file_name", "split_start").columns
    return joined_df.select(
        "file_name", F.expr("tag + shift AS line_no"), *other_columns
    )


def read_export_lines(folder: Folder, glob: str = EXPORT_FILE) -> DataFrame:
    """Read every export under `folder` as rows of `file_name`, `line_no` and `line`."""
    return with_line_numbers(scan_exports(folder, folder.spark.read, glob))


def get_common_header(lines_df: DataFrame) -> tuple[str, ...]:
    """Return the header columns shared by all files, or an empty tuple if there are no files."""
    cleaned = F.regexp_replace("line", '^\ufeff|"|\r$', "")
    headers = (
        lines_df.filter("line_no = 1")
        .select(cleaned)
        .dropna()
        .distinct()
        .limit(2)
        .collect()
    )
    if len(headers) > 1:
        raise ValueError(
            f"the exports have different headers: {[line for (line,) in headers]}"
        )
    return tuple(headers[0][0].split(";")) if headers else ()


def content_digest() -> Column:
    """Build an aggregate checksum over a file's lines for change detection."""
    return F.bit_xor(F.xxhash64("line_no", F.rtrim("line", F.lit("\r")))).alias(
        "digest"
    )


def split_fields(lines_df: DataFrame, n_fields: int) -> DataFrame:
    """Split raw lines into `fields` (unquoted strings or nulls); add `is_skipped` and `has_width`."""
    line = F.col("line")

    def unquote(token: Column) -> Column:
        inner = token.substr(F.lit(2), F.length(token) - 2)
        return F.when(
            token.startswith('"'), F.regexp_replace(inner, '""', '"')
        ).otherwise(token)

    tokens = F.regexp_extract_all(F.concat(line, F.lit(";")), F.lit(FIELD_PATTERN))
    values = F.when(line.contains('"'), F.transform(tokens, unquote)).otherwise(
        F.split(line, ";")
    )
    fields = F.transform(values, lambda value: F.when(~value.isin(*NULL_TOKENS), value))
    without_cr = F.left(line, F.length(line) - 1)
    return (
        lines_df.withColumn(
            "line", F.when(line.endswith("\r"), without_cr).otherwise(line)
        )
        # The explode blocks predicate pushdown, so later filters do not split the line again.
        .withColumn("fields", F.explode(F.array(fields)))
        .withColumn(
            "is_skipped",
            F.expr("line_no = 1 OR line = '' OR startswith(line, 'row_id;')"),
        )
        .withColumn("has_width", F.size("fields") == n_fields)
    )


def parse_lines(
    lines_df: DataFrame,
    spec: FeatureSpec = TICKET_SPEC,
    header: Sequence[str] | None = None,
) -> DataFrame:
    """Parse each line into typed columns and add its validation `outcome`, one of `OUTCOMES`.

    `header` gives the field order if it differs from `spec`. If there is no `row_id` field, the ID
    is derived from the file name and line number.
    """
    header = header or spec.columns
    fields = {
        name: F.expr(f"get(fields, {index})") for index, name in enumerate(header)
    }
    fields.setdefault("row_id", F.expr(LINE_ID_EXPR))
    numbers = F.array(*(fields[name] for name in spec.numeric)).cast("array<string>")
    outcome = (
        F.when(F.col("is_skipped"), "skipped")
        .when(~F.col("has_width"), "bad_width")
        .when(
            fields["row_id"].isNull() | ~fields["row_id"].rlike(ROW_ID_PATTERN),
            "bad_id",
        )
        .when(
            F.exists(numbers, lambda x: x.isNotNull() & parse_double(x).isNull()),
            "bad_number",
        )
        .when(~fields["fraud"].isin("0", "1"), "bad_label")
        .otherwise("accepted")
    )
    return split_fields(lines_df, len(header)).select(
        *lines_df.columns,
        outcome.alias("outcome"),
        fields["row_id"].try_cast("bigint").alias("row_id"),
        *(fields[name].alias(name) for name in spec.categorical),
        *(fields[name].try_cast("double").alias(name) for name in spec.numeric),
        parse_int(fields["fraud"]).alias("fraud"),
    )


def is_accepted() -> Column:
    return F.col("outcome") == "accepted"


def accepted_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(is_accepted()).drop("line", "outcome")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    rejected_df = parsed_df.filter(F.col("outcome").isin(*REJECTION_REASONS))
    return rejected_df.selectExpr("file_name", "line_no", "line", "outcome AS reason")


def count_outcomes_by_file(parsed_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count each file's lines by outcome, plus its accepted fraud and unlabelled rows."""
    return parsed_df.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        *(F.count_if(F.col("outcome") == name).alias(f"n_{name}") for name in OUTCOMES),
        F.count_if(is_accepted() & (F.col("fraud") == 1)).alias("n_fraud"),
        F.count_if(is_accepted() & F.isnull("fraud")).alias("n_unlabelled"),
        *extra_aggs,
    )


def infer_column_types(
    lines_df: DataFrame, spec: FeatureSpec = TICKET_SPEC
) -> DataFrame:
    """Infer the type of each column in each file, as a reader without a schema would."""
    text = F.col("text")
    # Pick the narrowest type that can hold each field; a null fits a double but not an integer.
    types = ["bigint", "double", "string"]
    type_index = (
        F.when(text.rlike(INTEGER_PATTERN), 0)
        .when(text.isNull() | parse_double(text).isNotNull(), 1)
        .otherwise(2)
    )
    return (
        split_fields(lines_df, len(spec.columns))
        .filter("has_width AND NOT is_skipped")
        .select("file_name", F.posexplode("fields").alias("slot", "text"))
        .groupBy(
            "file_name", F.get(F.lit(list(spec.columns)), "slot").alias("column_name")
        )
        .agg(
            F.count(text).alias("n_values"),
            F.count_if(text.isNull()).alias("n_null"),
            F.get(F.lit(types), F.max(type_index)).alias("inferred_type"),
        )
    )
