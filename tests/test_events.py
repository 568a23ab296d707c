"""Tests for parsing and profiling event properties, using Python's JSON parser as the reference."""

import json
import random
from collections import defaultdict

from tests.awkward import JSON_PROPS
from tests.support import assert_same_rows, make_source
from tillwatch.audits.events import event_property_profile
from tillwatch.sources.store import VersionedTable

# Synthetic records, most of them deliberately malformed.
JSON_RECORDS = [
    *JSON_PROPS,
    None,
    '{"big": 123456789012345678901234567890123456789012, "k": 9007199254740993, "": 0.1, "a.b": -1e999, "$": 1E-400}',
    '{"text": "a\\"b\\n\\ud83d\\ude00", "yes": true, "deep": {"k": {"k": [1, "2", null]}}, "k": 0.30000000000000004}',
    *(
        f'{{"k": 1}}{suffix}'
        for suffix in (
            "]",
            "}",
            ",",
            ', "x"]',
            ",1",
            " x",
            "//",
            "\0",
            "\x0c",
            " \t\r\n",
        )
    ),
    *(
        f'{{"k": {value}}}'
        for value in (
            "01",
            "+1",
            ".5",
            "1.",
            "-",
            "Infinity",
            "'a'",
            "True",
            '"\t"',
            '"\\x41"',
        )
    ),
    *(
        "\ufeff{}",
        "\x0b{}",
        "{k: 1}",
        '{"k": 1',
        '"{}"',
        "null",
        " ",
        '{"k": 1, "\\u006b": 2}',
    ),
]
JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def strictly_parsed(text: str | None) -> dict | None:
    def reject(invalid_value: object) -> None:
        raise ValueError(invalid_value)

    def require_unique_keys(pairs: list[tuple]) -> dict:
        return dict(pairs) if len(dict(pairs)) == len(pairs) else reject(pairs)

    try:
        value = json.loads(
            text or "",
            parse_int=float,
            parse_constant=reject,
            object_pairs_hook=require_unique_keys,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def corrupt_text(text: str, rng: random.Random) -> str:
    position = rng.randrange(len(text))
    return (
        text[:position]
        + rng.choice(["", *'{}[]",:\\ 0e-k'])
        + text[position + rng.randrange(2) :]
    )


def test_events_are_parsed_or_quarantined_and_profile_matches_python(spark, tmp_path):
    rng = random.Random(9)
    texts = JSON_RECORDS + [
        corrupt_text(text, rng)
        for text in filter(strictly_parsed, JSON_RECORDS)
        for _ in range(300)
    ]
    events = [
        {"event_id": i, "event_type": [None, "tap"][i % 2], "props": text}
        for i, text in enumerate(texts)
    ]
    events += events[:9]
    values_by_key = defaultdict(list)
    for event in events:
        parsed = strictly_parsed(event["props"])
        values_by_key[
            event["event_type"],
            "quarantined" if parsed is None else "parsed",
            None,
            None,
        ].append(None)
        for name, value in (parsed or {}).items():
            values_by_key[
                event["event_type"], "parsed", name, JSON_TYPE_NAMES[type(value)]
            ].append(value)

    source = make_source(spark, events=events)
    profile = event_property_profile(
        spark, source, tmp_path / "parsed", tmp_path / "quarantine"
    ).collect()
    assert len(profile) == len(values_by_key)
    assert {row[:4]: row[4:] for row in profile} == {
        key: (
            len(values),
            *((min(values), max(values)) if key[3] == "number" else (None, None)),
        )
        for key, values in values_by_key.items()
    }
    malformed_source = make_source(
        spark,
        events=[event for event in events if strictly_parsed(event["props"]) is None],
    )
    assert_same_rows(
        VersionedTable(spark, tmp_path / "quarantine").read(),
        malformed_source["events"],
    )
    stored_df = VersionedTable(spark, tmp_path / "parsed").read().filter("event_id = 1")
    assert (
        stored_df.selectExpr("try_variant_get(props, '$.k', 'int')").collect()
        == [(-2500,)] * 2
    )


def test_no_events_yield_empty_profile(spark):
    assert event_property_profile(spark, make_source(spark)).isEmpty()
