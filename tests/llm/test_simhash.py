"""Test SimHash fingerprints against a bitwise reference and the index against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from plinth.llm.gray_index import find_close_pairs
from plinth.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicates,
)
from tests.builders import collect_by_key
from tests.llm.corpus import (
    documents,
    sorted_rows,
    generate_prose,
    split_words,
    with_edge_case_rows,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(text, lower=True)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints: dict[int, int]) -> dict[int, int]:
    components = {doc_id: {doc_id} for doc_id in fingerprints}
    for (id_a, hash_a), (id_b, hash_b) in combinations(fingerprints.items(), 2):
        if (hash_a ^ hash_b).bit_count() <= 4 and components[id_a] is not components[
            id_b
        ]:
            merged = components[id_a] | components[id_b]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in components.items()}


def generate_fingerprint_chains(seed: int) -> list[int]:
    """Generate chains with steps around the Hamming distance threshold, plus one dense cluster."""
    rng = random.Random(seed)

    def random_bitmask(num_bits):
        return sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [rng.getrandbits(64)]
    for _ in range(800):
        fingerprints.append(
            fingerprints[-1] ^ random_bitmask(rng.choice([0, 4, 4, 4, 4, 5]))
        )
    return fingerprints + [random_bitmask(rng.randint(3, 5)) for _ in range(400)]


def test_close_pairs_match_brute_force_within_each_group():
    fingerprints = generate_fingerprint_chains(1)
    groups = [0] + [1] * 500 + [2] * (len(fingerprints) - 501)
    batches = find_close_pairs(np.array(groups), np.array(fingerprints, np.uint64), 4)
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (i, j)
        for i, j in combinations(range(len(fingerprints)), 2)
        if groups[i] == groups[j]
        and (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4
    ]


@pytest.mark.parametrize("max_group", [100, 50_000])
def test_components_are_independent_of_max_group_size(spark, max_group):
    fingerprints = generate_fingerprint_chains(2)
    doc_ids = random.Random(3).sample(range(-5000, 5000), len(fingerprints))
    table = pa.table(
        {
            "doc_id": doc_ids,
            "fingerprint": np.array(fingerprints, np.uint64).view(np.int64),
        }
    )
    components_df = cluster_fingerprints(
        spark.createDataFrame(table), max_group=max_group
    )
    assert collect_by_key(
        components_df, "doc_id", "component_id"
    ) == reference_components(dict(zip(doc_ids, fingerprints)))


def test_fingerprints_and_components_match_reference_for_duplicates_and_edge_cases(
    spark,
):
    long_text = generate_prose(1, 40_000, vocabulary=5000)
    rows = with_edge_case_rows(
        [
            long_text,
            long_text + " more",
            generate_prose(2, 90),
            generate_prose(2, 90).upper(),
            "a b c d e",
        ]
    )
    expected = {key: reference_simhash(text) for key, text in dict(rows).items()}
    components = reference_components(
        {key: bits for key, bits in expected.items() if key is not None}
    )
    assert [components[key] for key in (1, 3, 6, 7)] == [0, 2, 5, 5]

    docs_df = documents(spark, rows)
    actual = (
        (key, bits % 2**64, component_id)
        for key, bits, component_id in find_near_duplicates(docs_df).collect()
    )
    assert sorted_rows(actual) == sorted_rows(
        (k, expected[k], components.get(k)) for k, _ in rows
    )
    deduplicated = collect_by_key(
        drop_near_duplicates(docs_df), "doc_id", "fingerprint"
    )
    assert deduplicated == dict.fromkeys(components.values(), "mine")


def test_deduplication_of_repeated_ids_is_independent_of_row_order(spark):
    rows = [
        (1, None),
        (1, generate_prose(1, 30)),
        (1, generate_prose(2, 60)),
        (2, "a b", "xa"),
        (2, "a b", "xb"),
    ]

    def deduplicate(input_rows):
        docs_df = documents(spark, input_rows, partitions=1).selectExpr(
            "map('a', 1) AS `a.map`", "*"
        )
        deduplicated_df = drop_near_duplicates(docs_df)
        assert deduplicated_df.dtypes == docs_df.dtypes
        return {row.doc_id: row for row in deduplicated_df.collect()}

    actual = deduplicate(rows)
    assert actual == deduplicate(rows[::-1])
    assert {doc_id: row.text for doc_id, row in actual.items()} == {
        1: generate_prose(2, 60),
        2: "a b",
    }


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
