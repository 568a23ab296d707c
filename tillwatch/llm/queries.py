"""Corpus processing jobs that run the operators on a folder of tables with production parameters.

The folder must contain ``<name>.parquet`` for each table in ``SCHEMAS`` that a job reads.
"""

import hashlib
import os
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.arrays import flatten_lists
from tillwatch.llm.bpe import BpeTokenizer, decode_texts, encode_texts
from tillwatch.llm.byte_pairs import Vocabulary, decode_documents, encode_documents
from tillwatch.llm.contamination import find_contamination
from tillwatch.llm.frames import make_arrow_udf
from tillwatch.llm.hard_negatives import mine_hard_negatives, quantize_embeddings
from tillwatch.llm.layouts import label_by_markup, augment_with_synthetic_layouts
from tillwatch.llm.line_templates import drop_recurring_lines
from tillwatch.llm.main_text import extract_main_text, fit_weights
from tillwatch.llm.pii import detect_pii, fit_tagger
from tillwatch.llm.pii_patterns import BASE_KINDS
from tillwatch.llm.prefix_trie import compute_ending_digests, build_prefix_trie
from tillwatch.llm.quality import co_train, score_quality
from tillwatch.llm.simhash import find_near_duplicate_groups
from tillwatch.llm.succession import join_next_document
from tillwatch.llm.syncmers import (
    fingerprint_digest,
    fingerprint_documents,
    fingerprint_similarity,
)
from tillwatch.llm.token_counts import count_tokens
from tillwatch.llm.url_rules import SiteRule, classify_urls, mine_block_rules

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "labelled_spans": "text string, spans array<struct<kind: string, start: long, end: long>>",
    "url_labels": "url string, blocked boolean",
}
TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Load the labels, marking a document ``good`` for training if it is high quality and not labelled toxic."""
    is_good = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    return read_corpus_table(spark, folder, "labels").select(
        "doc_id", is_good.alias("good")
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines whose template recurs across documents, and count the lines dropped from each document."""
    cleaned_df = drop_recurring_lines(read_corpus_table(spark, folder, "documents"))
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", "text")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII spans in each document using strict patterns and a tagger trained on ``labelled_spans``."""
    return build_pii_report(
        *(
            read_corpus_table(spark, folder, name)
            for name in ("documents", "labelled_spans")
        )
    )


def build_pii_report(docs: DataFrame, labelled_spans: DataFrame) -> DataFrame:
    """Return each document's base span counts by kind, a base span digest, and all ``spans`` as kind:start:end."""
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detect_pii(docs, fit_tagger(labelled_spans)).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's syncmer anchors, their digest, and its similarity to the next document by descending id."""
    return join_next_document(
        read_corpus_table(spark, folder, "documents"), fingerprint_documents
    ).select(
        "doc_id",
        fingerprint_digest(F.col("anchors")).alias("fingerprint"),
        fingerprint_similarity(F.col("anchors"), F.col("next.anchors")).alias(
            "near_next"
        ),
        "anchors",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_corpus_table(spark, folder, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(
    spark: SparkSession,
    folder: str,
    cache: str | None = None,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document and flag those over ``limit`` tokens. Runs may share a ``cache`` folder."""
    docs = read_corpus_table(spark, folder, "documents")
    counts_df = count_tokens(
        docs, get_tokenizer_path(TOKENIZER_FILE, tokenizer_dir), cache
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's main text, using weights trained on pages whose markup identifies the article."""
    pages = read_corpus_table(spark, folder, "pages")
    extracted_df = extract_main_text(
        pages, fit_weights(augment_with_synthetic_layouts(label_by_markup(pages)))
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def byte_pair_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and checksums of the token ids and decoded bytes."""
    return encode_with_checksums(
        read_corpus_table(spark, folder, "documents"), tokenizer_dir
    ).drop("token_ids")


def encode_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's ``token_ids``, token count, and SHA-256 checksums of the ids and the decoded bytes.

    Ids are hashed as little-endian 32-bit integers. If the round trip is lossless, the checksum of the decoded bytes
    equals that of the original text.
    """
    vocabulary = Vocabulary(
        docs.sparkSession, get_tokenizer_path(RANKS_FILE, tokenizer_dir)
    )
    return _add_digests(
        decode_documents(
            encode_documents(docs.select("doc_id", "text"), vocabulary), vocabulary
        )
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Like ``byte_pair_round_trip``, but use the JSON tokenizer file and recognise its special token in the text."""
    tokenizer = BpeTokenizer(spark, get_tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return _add_digests(decode_texts(encode_texts(docs, tokenizer), tokenizer)).drop(
        "token_ids"
    )


def url_verdicts(spark: SparkSession, folder: str, site_rules: str = "") -> DataFrame:
    """Allow or block pages using ``site_rules`` (e.g. "block net/, allow org/fr/") or rules mined from ``url_labels``."""
    pages, url_labels = (
        read_corpus_table(spark, folder, name) for name in ("pages", "url_labels")
    )
    return build_url_verdict_report(
        pages,
        url_labels,
        [SiteRule.parse(rule) for rule in site_rules.split(",") if rule],
    )


def build_url_verdict_report(
    pages: DataFrame, url_labels: DataFrame, site_rules: Sequence[SiteRule]
) -> DataFrame:
    classified_df = classify_urls(pages, mine_block_rules(url_labels), site_rules)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark passage, and hash the ids of the matching items."""
    docs, benchmark_items = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark_items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being good training data, per view and combined, with a ``keep`` flag."""
    docs = read_corpus_table(spark, folder, "documents")
    scored_df = score_quality(docs, co_train(docs, load_quality_labels(spark, folder)))
    return scored_df.select(
        "doc_id", "score", "keep", "content_score", "metadata_score"
    )


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct conversation prefix, its conversation count, and the text sharing saves in its subtree."""
    return compute_ending_digests(
        build_prefix_trie(read_corpus_table(spark, folder, "conversations"))
    )


def hard_negatives(
    spark: SparkSession, folder: str, anchor_every: int = 100
) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets, using the ids divisible by ``anchor_every`` as anchors."""
    points = quantize_embeddings(read_corpus_table(spark, folder, "embeddings"))
    return mine_hard_negatives(points, F.col("id") % anchor_every == 0)


def _add_digests(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        make_arrow_udf(decoded_df.sparkSession, _hash_token_ids, "string")(
            "token_ids"
        ).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _hash_token_ids(lists: pa.Array) -> pa.Array:
    ids, offsets = flatten_lists(lists)
    ids = ids.to_numpy().astype("<u4")
    return pa.array(
        [
            hashlib.sha256(ids[start:end]).hexdigest()
            for start, end in pairwise(offsets)
        ],
        pa.string(),
    )
