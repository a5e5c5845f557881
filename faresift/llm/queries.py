"""Predefined queries that run each corpus operator on its full input table in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresift.llm.chats import format_chats
from faresift.llm.decontamination import find_contamination
from faresift.llm.extraction import BlockClassifier, extract_main_text
from faresift.llm.language import LanguageModel, identify_language
from faresift.llm.near_duplicates import group_near_duplicates
from faresift.llm.packing import pack_pieces
from faresift.llm.pii import PiiTagger, detect_pii
from faresift.llm.pii_patterns import PATTERN_KINDS
from faresift.llm.sharding import plan_shards
from faresift.llm.sketches import SimilarityConfig
from faresift.llm.tokens import TokenizerConfig, tokenize_documents
from faresift.llm.urls import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    mine_rules,
    tokenize_url,
)
from faresift.llm.vector_search import VectorIndex
from faresift.runtime import ensure_parallelism
from faresift.sources.folders import Folder
from faresift.sources.tables import read_table

SEQUENCE_TOKENS = 4096
N_SHARDS = 24
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(
    shingle_words=3, percent=85, bands=36, rows=7
)
SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)
# Hostname tokens that label a page as unwanted.
SPAM_WORDS = ("bets", "betting", "casino", "pills", "poker", "porn", "viagra", "xxx")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, folder, "documents"), "doc_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the benchmark items matched."""
    contamination_df = find_contamination(
        documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


CONTAMINATION_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text, false AS is_item FROM documents
          UNION ALL BY NAME SELECT item_id, text, true AS is_item FROM benchmark)),
ahead AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY i
                               ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT row_no, is_item, item_id, unnest(words) AS word,
                 unnest(range(len(words))) AS i FROM split)),
windows AS (SELECT DISTINCT item_id, run FROM ahead WHERE is_item AND (len(run) = 10 OR i = 0)),
runs AS (
    SELECT row_no, i, run[:size] AS run
    FROM ahead JOIN (SELECT DISTINCT len(run) AS size FROM windows) ON len(run) >= size
    WHERE NOT is_item),
hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM (SELECT row_no, item_id, unnest(range(i, i + len(run))) AS word_no
          FROM runs JOIN windows USING (run))
    GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (row_no) WHERE NOT is_item"""


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked `held_out` from training."""
    docs = documents(spark, folder)
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    model = LanguageModel.fit(docs.filter(~held_out))
    predictions_df = identify_language(docs.select("doc_id", "text"), model)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Render conversations with their assistant spans, dropping any that are a prefix of a longer one."""
    return format_chats(read_table(spark, folder, "conversations"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's placement and checksum."""
    return pack_pieces(
        tokenize_with_checksums(documents(spark, folder)).drop("ids"), SEQUENCE_TOKENS
    )


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize `docs` into pieces and checksum their IDs. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    pieces = tokenize_documents(
        docs, TokenizerConfig(path, end_id=1, by_word=True), SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page by the site rules, falling back to rules mined from the labelled pages.

    A page is labelled unwanted if its host contains one of SPAM_WORDS. Otherwise it uses the label
    joined on its ID, if any, and is unwanted if that label is toxic or low quality.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    labels = (
        read_table(spark, folder, "labels")
        .groupBy(F.col("doc_id").alias("page_id"))
        .agg(F.expr("bool_or(toxic = 1 OR quality = 0) AS unwanted"))
    )
    is_spam = F.arrays_overlap(
        tokenize_url("url"), F.lit([f"host:{word}" for word in SPAM_WORDS])
    )
    labelled_df = pages.join(labels, "page_id", "left")
    rules = mine_rules(labelled_df.withColumn("unwanted", is_spam | F.col("unwanted")))
    classified_df = classify_urls(pages, rules, SITE_RULES)
    mined_rule = F.array_join("mined_rule", " ").alias("mined_rule")
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", mined_rule, "confidence"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a position in one of 24 shards of nearly equal byte size."""
    docs = read_table(spark, folder, "documents")
    return plan_shards(docs, Folder.scratch(spark, "slot-map"), N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
        "map_version",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the 10 nearest neighbours of each one whose ID is divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.filter("vec_id % 100 = 0"), k=10
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = ensure_parallelism(
        read_table(spark, folder, "pages").select("page_id", "url", "html"), "page_id"
    )
    return extract_main_text(pages, BlockClassifier.fit(pages)).drop("html")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of the regex spans."""
    docs = documents(spark, folder).select("doc_id", "text")
    pii_df = detect_pii(docs, PiiTagger.fit(docs))

    def serialise_spans(spans: str) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    count_exprs = (
        f"bigint(size(filter(base, s -> s.kind = '{k}'))) AS n_{k}"
        for k in PATTERN_KINDS
    )
    return pii_df.selectExpr(
        "doc_id", "spans", "filter(spans, s -> s.by_pattern) AS base"
    ).select(
        "doc_id",
        *map(F.expr, count_exprs),
        F.sha2(serialise_spans("base"), 256).alias("base_sha256"),
        serialise_spans("spans").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 85% similarity on 3-word shingles."""
    return group_near_duplicates(
        documents(spark, folder), NEAR_DUPLICATE_SIMILARITY
    ).drop("key")


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, second, third) AS shingle
    FROM (SELECT *, lead(word) OVER own AS second, lead(word, 2) OVER own AS third
          FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS i FROM split)
          WINDOW own AS (PARTITION BY doc_id ORDER BY i))
    WHERE third IS NOT NULL OR i = 0),
sizes AS MATERIALIZED (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes s ON s.doc_id = one JOIN sizes t ON t.doc_id = other
    WHERE 100 * shared >= 85 * (s.size + t.size - shared)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id)
JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)"""
