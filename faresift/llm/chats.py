"""Deduplicate chat logs and render the complete conversations as training text.

Chat services log the full history with every request, so many logged conversations are just
prefixes of longer ones. Each turn gets a rolling hash of the conversation so far, and an anti-join
drops conversations whose final hash matches a proper prefix of another. Deduplication uses digests
only. The text is shuffled once for rendering, and once more for conversations split into parts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresift.llm.documents import materialize_for_join
from faresift.operators.ordering import with_running_aggregates
from faresift.runtime import materialise

UNKNOWN_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `opening` + role + `separator` + text + `closing`.

    Each output row holds at most `part_turns` turns, regardless of how they are numbered.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    part_turns: int = 1024


def find_maximal_conversations(log_df: DataFrame) -> DataFrame:
    """Return `conv_id`, `n_turns` and `n_copies` of conversations that no other one extends.

    Conversations are compared by their sequence of roles and texts, not by turn numbers. Each group
    of `n_copies` duplicates is represented by its smallest id.
    """
    return _filter_maximal(_hash_prefixes(log_df))


def format_chats(
    log_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render the maximal conversations in `log_df` (conv_id, turn, role, text).

    Returns `conv_id`, `part`, `n_turns`, `n_copies`, `text` and `trained_spans`, the code point
    ranges (end exclusive) covering the trained role's texts and their closing markers. Each
    conversation is one row (part 0), or consecutive parts if it has more than `part_turns` turns.

    Duplicate rows are dropped. Distinct rows that share a turn number are all kept, ordered by
    content digest, and null turn numbers sort first. A null role becomes `unknown` and a null text
    becomes empty. Rows with a null conv_id are dropped. Other columns are ignored.
    """
    prefixes_df = _hash_prefixes(log_df)
    join_keys = ["conv_id", "part"]
    part_index = F.expr(
        f"explode(sequence(0L, (n_turns - 1) DIV {template.part_turns}))"
    )
    maximal_df = _filter_maximal(prefixes_df).withColumn("part", part_index)
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("turn", "digest", "role", "text"))
    )
    return (
        _assign_parts(_normalize_turns(log_df), prefixes_df, template.part_turns)
        .groupBy(*join_keys)
        .agg(sorted_turns.alias("turns"))
        .join(maximal_df, join_keys)
        .withColumn(
            "pieces", F.transform("turns", lambda turn: _render_turn(turn, template))
        )
        .withColumn("lengths", F.transform("pieces", lambda piece: F.length(piece)))
        .select(
            *join_keys,
            "n_turns",
            "n_copies",
            F.array_join("pieces", "").alias("text"),
            _trained_spans(F.col("turns"), F.col("lengths"), template).alias(
                "trained_spans"
            ),
        )
    )


def _normalize_turns(log_df: DataFrame) -> DataFrame:
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE))
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.md5(role), text)))
    return log_df.filter("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        digest.alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )


def _hash_prefixes(log_df: DataFrame) -> DataFrame:
    """Return each distinct turn with the length and rolling hash of the `prefix` ending at it."""
    order_cols = ["turn", "digest"]
    hash_cols = ["low", "high"]
    turns_df = materialise(
        _normalize_turns(log_df).select("conv_id", *order_cols).distinct()
    )
    # The rolling hash is a running sum of (position, turn) hashes. Two 64-bit hashes give 128 bits.
    hash_exprs = {
        name: F.xxhash64(F.lit(name), "position", "digest").cast("decimal(20, 0)")
        for name in hash_cols
    }
    hashed_df = with_running_aggregates(turns_df, ["conv_id"], order_cols).withColumns(
        hash_exprs
    )
    return materialise(
        with_running_aggregates(
            hashed_df.select("conv_id", *order_cols, *hash_cols),
            ["conv_id"],
            order_cols,
            sums=hash_cols,
        ).select(
            "conv_id",
            *order_cols,
            F.struct("position", *(f"running_{name}" for name in hash_cols)).alias(
                "prefix"
            ),
            (F.col("position") == F.col("group_size")).alias("is_whole"),
        )
    )


def _filter_maximal(prefixes_df: DataFrame) -> DataFrame:
    proper_prefixes_df = prefixes_df.filter("NOT is_whole").select("prefix").distinct()
    return (
        prefixes_df.filter("is_whole")
        .groupBy("prefix")
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
        .join(proper_prefixes_df, "prefix", "left_anti")
        .select("conv_id", F.col("prefix.position").alias("n_turns"), "n_copies")
    )


def _assign_parts(
    turns_df: DataFrame, prefixes_df: DataFrame, part_turns: int
) -> DataFrame:
    """Add each turn's `part`. Only long conversations need a join to look up turn positions."""
    overflow_df = prefixes_df.filter(F.col("prefix.position") > part_turns)
    long_conv_ids_df = materialize_for_join(
        overflow_df.filter("is_whole").select("conv_id")
    )
    # A struct key makes the join null-safe for null turn numbers.
    join_key = F.struct("conv_id", "turn", "digest").alias("key")
    parts_df = overflow_df.select(
        join_key, F.expr(f"(prefix.position - 1) DIV {part_turns} AS part")
    )
    long_conv_turns_df = (
        turns_df.join(long_conv_ids_df, "conv_id", "left_semi")
        .select("*", join_key)
        .dropDuplicates(["key"])
    )
    return (
        turns_df.join(long_conv_ids_df, "conv_id", "left_anti")
        .unionByName(
            long_conv_turns_df.join(parts_df, "key", "left").drop("key"),
            allowMissingColumns=True,
        )
        .fillna({"part": 0})
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    header = F.concat(F.lit(template.opening), turn["role"], F.lit(template.separator))
    return F.concat(header, turn["text"], F.lit(template.closing))


def _trained_spans(turns: Column, lengths: Column, template: ChatTemplate) -> Column:
    def build_span(turn: Column, index: Column) -> Column:
        end = F.aggregate(
            F.slice(lengths, 1, index + 1), F.lit(0), lambda acc, x: acc + x
        )
        start = end - F.length(turn["text"]) - len(template.closing)
        bounds = F.struct(start.alias("start"), end.alias("end"))
        return F.when(turn["role"] == template.trained_role, bounds)

    return F.array_compact(F.transform(turns, build_span))
