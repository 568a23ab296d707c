"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes a session, the previous stage's output, and the source table directory. All stages but the last
preserve their input columns, including extra ones. Null text is treated as empty, null ids and metadata are treated
as ordinary values, text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.contamination import drop_contaminated
from tillwatch.llm.line_templates import drop_recurring_lines
from tillwatch.llm.outlook import find_contaminated_docs, find_near_duplicates
from tillwatch.llm.quality import co_train, drop_low_quality
from tillwatch.llm.queries import (
    encode_with_checksums,
    load_quality_labels,
    read_corpus_table,
)
from tillwatch.llm.simhash import drop_near_duplicates
from tillwatch.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk and toxic documents using a classifier co-trained on the input. Keep all if there are no labels."""
    return drop_low_quality(docs, co_train(docs, load_quality_labels(spark, sf_dir)))


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate recurring lines across documents, then drop any blank documents.

    The next two stages drop whole documents, which could remove the only remaining copy of a line. Each line is
    therefore kept in the first document that those stages will not drop.
    """
    contaminated_docs = find_contaminated_docs(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    dropped_downstream = find_near_duplicates(docs).unionByName(
        contaminated_docs, allowMissingColumns=True
    )
    cleaned = drop_recurring_lines(docs, with_counts=False, leaving=dropped_downstream)
    return cleaned.filter(F.col("text").rlike(r"\S")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group, removing any duplicate rows of it."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark or contain a shorter benchmark item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with checksums of the ids and of the decoded bytes."""
    return encode_with_checksums(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_recurring_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_pair_encoding", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
