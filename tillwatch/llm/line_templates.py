"""Remove lines whose template recurs across documents, such as menus, notices, bylines and log lines.

Lines are routed through a fixed-depth parse tree, as in He et al., "Drain" (2017): first by token count, then by
leading tokens. Drain then processes a leaf's lines sequentially, adding each to the most similar existing cluster. Here
all lines are matched in parallel. A leaf's distinct token sequences (wordings) are ranked by descending frequency, and
each field of a wording votes for the first- and last-ranked wordings that share it. The wording is compared with every
candidate that gets votes from at least a tenth of its fields. If enough fields match, the two share a template, and the
remaining fields are its variables. The cost is linear in the token count regardless of leaf size, and every step runs
in Spark SQL.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import named
from tillwatch.llm.frames import document_key, let, sanitize_text, with_lookup_columns
from tillwatch.operators.components import connected_components
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.skew import MAX_SPLITS, get_min_hot_rows
from tillwatch.sources.scratch import materialize, materialize_with_cleanup

WILDCARD = "<*>"

_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s\d]*+\d\S*+"
_PLAIN_WORD = r"(?<!\S)[^\s\d\p{L}]*+\p{L}[^\s\d]*+(?!\S)"

# A leaf is hot (skewed) when its token count exceeds this multiple of the hot-key row threshold.
_TOKENS_PER_HOT_ROW = 10
_FIELDS_PER_REQUIRED_VOTE = 10


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for clustering lines into templates.

    Lines are tokenized on whitespace. Tokens containing a digit are masked, unless the line has no digit-free word.
    Two lines are similar if they have the same token count and ``leading_tokens``, and match in at least a
    ``similarity`` fraction of their fields and no fewer than ``min_constant_fields``. A field is one token at a given
    position, regardless of line length. A template groups lines that are identical or transitively similar.

    Wordings with similar frequencies are ranked by hash, so results do not depend on row order.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_constant_fields: int = 4


@dataclass(frozen=True)
class LongLineThreshold:
    """A lower ``min_documents`` threshold for lines longer than ``over_tokens`` tokens, which rarely match by chance."""

    over_tokens: int = 50
    min_documents: int = 2


def drop_recurring_lines(
    docs: DataFrame,
    *,
    min_documents: int = 5,
    long_lines: LongLineThreshold = LongLineThreshold(),
    keep_first: bool = True,
    with_counts: bool = True,
    leaving: DataFrame | None = None,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines whose template occurs in at least ``min_documents`` documents, or fewer for ``long_lines``.

    With ``keep_first``, the document with the smallest id keeps its lines, so one copy of duplicated text remains. The
    text column is overwritten; ``with_counts`` adds ``n_lines`` and ``n_dropped``. All rows are kept, even if emptied.

    ``leaving`` holds the ``key`` of each document that a downstream step will remove and, for duplicates, the key of
    the ``original``. Such a document counts as first only if no retained document has the line. A duplicate keeps the
    same lines as its original, so it is still detected as a duplicate.

    Blank lines are never dropped. Null text becomes an empty string with zero lines. Duplicate lines within a document
    and duplicate rows are counted once.
    """
    key = document_key(id_column, text_column)
    text = sanitize_text(text_column)

    def find_lines_to_drop() -> DataFrame:
        recurring = _find_recurring_lines(
            _lines(docs, key, text), tree, min_documents, long_lines, leaving
        )
        dropped = (
            recurring.filter(F.col("owner") != F.col("keeper"))
            if keep_first
            else recurring
        )
        return dropped.groupBy("key").agg(F.collect_list("number").alias("numbers"))

    def build_output_columns(match: Column) -> dict[str, Column]:
        n_newlines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
        n_lines = F.when(text == "", 0).otherwise(n_newlines + 1)
        n_dropped = F.when(match.isNull(), 0).otherwise(
            F.size(F.array_distinct(match["numbers"]))
        )
        counts = {"n_lines": n_lines.cast("long"), "n_dropped": n_dropped.cast("long")}
        cleaned_text = F.when(match.isNull(), text).otherwise(
            _remove_lines(text, match["numbers"])
        )
        return {text_column: cleaned_text} | (counts if with_counts else {})

    # The line numbers grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    line_numbers_df = materialize_with_cleanup(
        docs.sparkSession, find_lines_to_drop
    ).hint("shuffle_hash")
    return with_lookup_columns(docs, key, line_numbers_df, build_output_columns)


def find_recurring_templates(
    docs: DataFrame,
    *,
    min_documents: int = 5,
    long_lines: LongLineThreshold = LongLineThreshold(),
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each ``template`` that :func:`drop_recurring_lines` would drop, with its ``documents`` count.

    Variable tokens are shown as ``<*>``.
    """
    lines = _lines(
        docs, document_key(id_column, text_column), sanitize_text(text_column)
    )
    recurring = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_recurring_lines(lines, tree, min_documents, long_lines),
    )
    template_token = F.when(F.min("token") == F.max("token"), F.min("token")).otherwise(
        WILDCARD
    )
    return (
        lines.join(recurring, ["key", "number"])
        .select("template", "documents", F.posexplode("tokens").alias("place", "token"))
        .groupBy("template", "documents", "place")
        .agg(template_token.alias("token"))
        .groupBy("template", "documents")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("place", "token")))["token"], " "
            ).alias("shown")
        )
        .select(F.col("shown").alias("template"), "documents")
    )


def _lines(docs: DataFrame, key: Column, text: Column) -> DataFrame:
    """Explode documents into non-blank lines, each with its document ``key``, line ``number`` and ``tokens``."""
    line = F.col("line")
    masked = F.when(
        line.rlike(r"\d") & line.rlike(_PLAIN_WORD),
        F.regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD),
    )
    return (
        docs.select(key.alias("key"), text.alias("text"))
        .select("key", F.posexplode(F.split("text", "\n")).alias("number", "line"))
        .filter(line.rlike(r"\S"))
        .select(
            "key",
            "number",
            F.regexp_extract_all(masked.otherwise(line), F.lit(r"\S+"), 0).alias(
                "tokens"
            ),
        )
    )


def _find_recurring_lines(
    lines: DataFrame,
    tree: TemplateTreeConfig,
    min_documents: int,
    long_lines: LongLineThreshold,
    leaving: DataFrame | None = None,
) -> DataFrame:
    """Return lines with a recurring ``template``, with its ``documents`` count and ``keeper``, and the line's ``owner``.

    The owner is the line's document or, for a duplicate, its original. The keeper is the owner that retains the lines.
    """
    is_long = F.col("length") > long_lines.over_tokens
    threshold = F.when(is_long, min(long_lines.min_documents, min_documents)).otherwise(
        min_documents
    )
    templated = _assign_templates(
        materialize(_parse_lines(lines, tree)), tree, threshold
    )
    ownership_columns = {"leaves": F.lit(False), "owner": F.col("key")}
    if leaving is not None:
        owners = leaving.groupBy("key").agg(
            F.coalesce(F.min("original"), "key").alias("owner")
        )
        templated = lookup_join(templated, owners, "key")
        ownership_columns = {
            "leaves": F.isnotnull("owner"),
            "owner": F.coalesce("owner", "key"),
        }
    templated = materialize(templated).withColumns(ownership_columns)
    recurring = (
        templated.drop("number")
        .distinct()
        .groupBy("template", "length")
        .agg(
            F.count("*").alias("documents"),
            F.min(F.struct("leaves", "key", "owner"))["owner"].alias("keeper"),
        )
        .filter(F.col("documents") >= threshold)
    )
    return lookup_join(
        templated.drop("length"), recurring.drop("length"), "template", "inner"
    )


def _parse_lines(lines: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Compute each line's ``length`` in tokens and the hashes of its ``leaf``, ``wording`` and non-leading ``fields``."""
    length = F.size("tokens")
    return lines.select(
        "key",
        "number",
        length.alias("length"),
        F.xxhash64(length, F.slice("tokens", 1, tree.leading_tokens)).alias("leaf"),
        F.xxhash64("tokens").alias("wording"),
        F.transform(
            F.slice("tokens", tree.leading_tokens + 1, length),
            lambda token: F.hash(token),
        ).alias("fields"),
    )


def _assign_templates(
    parsed: DataFrame, tree: TemplateTreeConfig, min_lines: Column
) -> DataFrame:
    """Assign a ``template`` id to each line that may recur, using the smallest wording hash in its cluster."""
    components = connected_components(_find_similar_line_pairs(parsed, tree, min_lines))
    default_templates = parsed.select(
        "wording",
        F.col("wording").alias("template"),
        (min_lines <= 1).alias("is_wanted"),
    )
    templates = (
        default_templates.union(components.withColumn("is_wanted", F.lit(True)))
        .groupBy("wording")
        .agg(
            F.min("template").alias("template"),
            (F.max("is_wanted") | (F.count("*") > 1)).alias("is_wanted"),
        )
        .filter("is_wanted")
    )
    return lookup_join(parsed, templates, "wording", "inner").select(
        "key", "number", "length", "template"
    )


def _find_similar_line_pairs(
    parsed: DataFrame, tree: TemplateTreeConfig, min_lines: Column
) -> DataFrame:
    """Return pairs of similar wordings from the leaves with at least ``min_lines`` lines.

    A non-skewed leaf is shuffled once and then processed within a single task. The fields of a hot leaf are
    redistributed across tasks at every step. Both paths produce the same pairs.
    """
    has_multiple_wordings = F.min("wording") < F.max("wording")
    hot_leaves = materialize(
        parsed.groupBy("leaf", "length")
        .agg(
            F.sum("length").alias("tokens"),
            (has_multiple_wordings & (F.count("*") >= min_lines)).alias("is_busy"),
        )
        .filter(
            F.col("tokens")
            > _TOKENS_PER_HOT_ROW * get_min_hot_rows(parsed.sparkSession)
        )
        .orderBy(F.desc("tokens"))
        .limit(MAX_SPLITS)
    )
    lines = parsed.select("leaf", "length", "wording", "fields")
    leaf_window = Window.partitionBy("leaf")
    needs_matching = (
        F.min("wording").over(leaf_window) < F.max("wording").over(leaf_window)
    ) & (F.count("*").over(leaf_window) >= min_lines)
    non_skewed_lines = (
        lines.join(F.broadcast(hot_leaves), "leaf", "left_anti")
        .withColumn("is_busy", needs_matching)
        .filter("is_busy")
    )
    pairs = _match_candidates(non_skewed_lines, tree, spread=False)
    if (hot_leaves := hot_leaves.filter("is_busy")).isEmpty():
        return pairs
    return pairs.union(
        _match_candidates(
            lines.join(F.broadcast(hot_leaves), "leaf", "left_semi"), tree, spread=True
        )
    )


def _match_candidates(
    lines: DataFrame, tree: TemplateTreeConfig, *, spread: bool
) -> DataFrame:
    """Pair each wording with the candidates that get enough votes from its fields and pass the similarity check."""

    def materialize_if_spread(df: DataFrame) -> DataFrame:
        return materialize(df) if spread else df

    def with_group_aggregates(df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add aggregates computed per ``group`` to ``df``. A group never spans multiple leaves."""
        if spread:
            return lookup_join(
                df, df.groupBy("group").agg(*named(**aggregates)), "group", "inner"
            )
        group_window = Window.partitionBy("group", "leaf")
        return df.withColumns(
            {
                name: aggregate.over(group_window)
                for name, aggregate in aggregates.items()
            }
        )

    # The top byte decreases each time the count doubles; the lower bytes come from the wording hash and break ties.
    rank = F.shiftleft(63 - F.floor(F.log2(F.count("*"))), 56).bitwiseOR(
        F.shiftrightunsigned("wording", 8)
    )
    wordings = materialize_if_spread(
        lines.groupBy("leaf", "length", "wording", "fields").agg(rank.alias("rank"))
    )
    # Explode each wording into one row per field, plus one row that carries the full record.
    full_record = F.struct("wording", "length", "fields")
    is_full_record = F.col("is_whole")
    fields = (
        wordings.withColumn("is_whole", F.explode(F.lit([True, False])))
        .withColumns(
            {
                "whole": F.when(is_full_record, full_record),
                "fields": F.when(~is_full_record, F.col("fields")),
            }
        )
        .select(
            "leaf",
            "rank",
            "whole",
            F.posexplode_outer("fields").alias("place", "value"),
        )
        .select(
            "leaf",
            "rank",
            "whole",
            F.xxhash64("leaf", "place", F.coalesce("value", "rank")).alias("group"),
        )
    )
    votes_df = materialize_if_spread(
        with_group_aggregates(fields, first=F.min("rank"), last=F.max("rank"))
        .withColumn("vote", F.explode(F.array("first", "last")))
        .filter("vote <> rank OR whole IS NOT NULL")
        .groupBy("rank", "leaf")
        .agg(
            *named(
                whole=F.first("whole", ignorenulls=True),
                votes=F.sort_array(F.collect_list("vote")),
            )
        )
    )
    min_votes = F.ceil(F.size("whole.fields") / _FIELDS_PER_REQUIRED_VOTE).cast("int")
    candidates = F.filter(
        "votes", lambda vote, i: vote == F.get("votes", i + min_votes - 1)
    )

    # Replicate each wording to its candidates' groups, and to its own group so others can be compared with it.
    comparisons = votes_df.select(
        "leaf",
        "rank",
        "whole",
        F.explode(F.array_union(F.array("rank"), candidates)).alias("met"),
    )
    candidate_record = F.first(
        F.when(F.col("met") == F.col("rank"), F.col("whole")), ignorenulls=True
    )
    n_mismatches = F.size(
        F.array_remove(
            F.zip_with("whole.fields", "other.fields", lambda a, b: a == b), True
        )
    )
    min_matches = F.greatest(
        F.ceil(F.round(F.col("whole.length") * tree.similarity, 6)),
        F.lit(tree.min_constant_fields),
    )
    return (
        with_group_aggregates(
            comparisons.withColumn("group", F.xxhash64("leaf", "met")),
            other=candidate_record,
        )
        .filter(
            (F.col("met") != F.col("rank"))
            & (F.col("whole.length") - n_mismatches >= min_matches)
        )
        .select("whole.wording", "other.wording")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers),
            lambda i: lines[i],
        )

    return F.array_join(let(F.split(text, "\n"), filter_lines), "\n")
