"""Profile the properties of raw app events before they are used as features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.columns import named
from tillwatch.functions.variants import (
    json_type,
    variant_to_map,
    parse_json_object_strict,
)
from tillwatch.session import run_concurrently
from tillwatch.sources.store import write_table
from tillwatch.sources.tables import Source, read_table

PROPERTIES_COLUMN = "props"


def event_property_profile(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    quarantine_target: str | None = None,
    *,
    table_name: str | None = None,
) -> DataFrame:
    """Write the events with their JSON parsed, quarantine the malformed ones, and profile the parsed properties.

    An event is valid if ``props`` is exactly one valid JSON object with no duplicate keys. Valid events are written
    with ``props`` as a variant; all others are quarantined unchanged. The profile has one row per event type, property
    and JSON type, with the min and max of numeric values. Rows with a null property hold the event count per status.
    """
    events_df = read_table(spark, source, "events")
    # Drop malformed rows with explode: a filter on the parsed column would be pushed down and parse each row twice.
    parsed_props = F.explode(
        F.array_compact(F.array(parse_json_object_strict(PROPERTIES_COLUMN)))
    )
    valid_df = events_df.select(
        *(
            parsed_props.alias(name) if name == PROPERTIES_COLUMN else name
            for name in events_df.columns
        )
    )
    malformed_df = events_df.filter(
        parse_json_object_strict(PROPERTIES_COLUMN).isNull()
    )
    parsed_df, quarantined_df = run_concurrently(
        spark,
        lambda: write_table(
            valid_df,
            target,
            "App events, with their properties as a variant.",
            table_name,
        ),
        lambda: write_table(
            malformed_df,
            quarantine_target,
            "App events whose properties are not one JSON object.",
        ),
    )
    profile_df = profile_properties(
        parsed_df.withColumn("status", F.lit("parsed")),
        ["event_type", "status"],
        PROPERTIES_COLUMN,
    )
    quarantine_counts_df = quarantined_df.groupBy(
        "event_type", F.lit("quarantined").alias("status")
    ).agg(F.count("*").alias("num_events"))
    return profile_df.unionByName(quarantine_counts_df, allowMissingColumns=True)


def profile_properties(
    df: DataFrame, group_keys: Sequence[str], variant_column: str
) -> DataFrame:
    """Profile variant objects by group, ``property`` and ``json_type``. Rows with a null property are group totals."""
    total_entry = F.lit(None).cast("struct<key: string, value: variant>")
    entries = F.array_append(F.map_entries(variant_to_map(variant_column)), total_entry)
    entries_df = df.select(*group_keys, F.explode(entries).alias("entry"))
    typed_df = entries_df.select(
        *group_keys,
        *named(
            property="entry.key",
            json_type=json_type("entry.value"),
            value="entry.value",
        ),
    )
    numeric_value = F.when(
        F.col("json_type") == "number", F.variant_get("value", "$", "double")
    )
    aggregates = named(
        num_events=F.count("*"),
        min_number=F.min(numeric_value),
        max_number=F.max(numeric_value),
    )
    return typed_df.groupBy(*group_keys, "property", "json_type").agg(*aggregates)
