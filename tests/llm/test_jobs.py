"""Test the corpus jobs and their CLI against a directory of source tables."""

import hashlib
import struct

import pytest
import xxhash

from tests.llm.corpus import generate_text, write_corpus
from tests.support import assert_matches_sql
from tillwatch.llm import queries, sql
from tillwatch.llm.__main__ import main

BENCHMARK_QUESTION = generate_text(14, "question")


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (1, "Hello world"),
            (2, None),
            (3, f"{generate_text(600, 3)} {BENCHMARK_QUESTION}. HELLO"),
            (4, "HELLO\tworld"),
        ],
        benchmark=[(10, BENCHMARK_QUESTION), (9, "hello"), (8, None)],
        pages=[
            (
                1,
                "https://a.test/",
                "<nav>Home</nav><article><p>Caf&eacute; 😀</article>",
            ),
            (2, None, None),
        ],
        url_labels=[
            (f"http://{host}.test/{i}", host == "a") for host in "ab" for i in range(5)
        ],
        # Synthetic chat turns.
        conversations=[
            (5, 0, "user", "Hi"),
            (6, 0, "user", "Hi"),
            (6, 1, "assistant", "Hello"),
        ],
        embeddings=[(0, [1.0], 1), (1, [0.5], 1), (2, [0.4375], 2), (3, [0.25], 2)],
    )


def test_benchmark_overlap_matches_reference_sql(spark, folder):
    actual = queries.benchmark_overlap(spark, folder).toArrow().sort_by("doc_id")
    assert_matches_sql(actual, sql.BENCHMARK_OVERLAP, folder)
    assert actual["items_sha256"][2].as_py() == hashlib.sha256(b"10,9").hexdigest()


def test_fingerprints_are_written_as_unsigned_hex(spark, folder):
    expected_hash = xxhash.xxh64_hexdigest(b"hello world", 42)
    groups = queries.simhash_groups(spark, folder).filter("doc_id <> 3")
    assert sorted(groups.collect()) == [
        (1, expected_hash, 1),
        (2, "0" * 16, 2),
        (4, expected_hash, 1),
    ]


@pytest.mark.parametrize("job", [queries.byte_pair_round_trip, queries.bpe_round_trip])
def test_token_ids_are_hashed_as_little_endian_integers(spark, folder, job):
    digests = [
        hashlib.sha256(data).hexdigest()
        for data in (struct.pack("<2I", 15496, 995), b"Hello world", b"")
    ]
    encoded = job(spark, folder).filter("doc_id < 3")
    assert sorted(encoded.collect()) == [
        (1, 2, *digests[:2]),
        (2, 0, digests[2], digests[2]),
    ]


def test_main_text_length_is_measured_in_code_points(spark, folder):
    texts = queries.main_texts(spark, folder)
    assert sorted(texts.collect()) == [
        (1, "https://a.test/", "Café 😀", 6),
        (2, None, "", 0),
    ]


def test_pii_is_counted_by_type_with_code_point_offsets(spark, tmp_path):
    # The email and IP addresses are synthetic.
    folder = write_corpus(
        tmp_path, documents=[(1, "é 10.0.0.1 or a@b.test"), (2, None)]
    )
    expected_spans = "email:14:22,ip:2:10"
    assert sorted(queries.personal_data(spark, folder).collect()) == [
        (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
            expected_spans,
            2,
        ),
        (2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), "", 0),
    ]


def test_fingerprints_are_compared_with_next_lower_id_with_wraparound(spark, tmp_path):
    folder = write_corpus(
        tmp_path,
        documents=[(3 * i, generate_text(30, (i + 1) % 100 // 2)) for i in range(100)],
    )
    actual = queries.fingerprints(spark, folder).collect()
    assert {row.doc_id: row.near_next for row in actual} == {
        3 * i: float(i % 2 == 0) for i in range(100)
    }
    assert len({(row.fingerprint, tuple(row.anchors)) for row in actual}) == 50


def test_site_rules_override_mined_rules(spark, folder):
    verdicts = queries.url_verdicts(spark, folder, "block test/x, allow a.test/").drop(
        "host", "path"
    )
    assert sorted(verdicts.collect()) == [
        (1, "a.test/", "allow", "host:a"),
        (2, None, "allow", None),
    ]
    with pytest.raises(ValueError, match="expected a rule"):
        queries.url_verdicts(spark, folder, "ban test")


def test_conversation_trie_and_hard_negatives_read_their_source_tables(spark, folder):
    nodes = queries.conversation_trie(spark, folder).select(
        "conv_id", "depth", "n_convs", "saved_tokens"
    )
    assert sorted(nodes.collect()) == [(5, 0, 2, 2), (5, 1, 2, 2), (6, 2, 1, 0)]
    assert queries.hard_negatives(spark, folder).collect() == [
        (0, 1, 1, 2, 256 * 128, 256 * 112)
    ]


def test_cli_passes_options_and_writes_parquet(spark, folder, tmp_path):
    main(
        [
            "token_counts",
            "--source",
            folder,
            "--output",
            str(tmp_path / "counts"),
            "--limit",
            "2",
        ],
        spark,
    )
    counts = spark.read.parquet(str(tmp_path / "counts")).select("doc_id", "over_limit")
    assert dict(counts.collect()) == {1: False, 2: False, 3: True, 4: True}
