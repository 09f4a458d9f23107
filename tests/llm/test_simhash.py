"""Test SimHash near-duplicate groups against a brute-force all-pairs comparison."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same_rows,
    create_documents_df,
    apply_random_edits,
    generate_text,
    generate_duplicate_rows,
    with_conflicting_columns,
)
from topicmill.llm import simhash
from topicmill.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_components,
    near_duplicate_groups,
)
from topicmill.operators.bounds import create_local_dataframe


def test_groups_match_brute_force_on_edge_cases(spark, many_partitions, no_broadcasts):
    rows = [
        *generate_duplicate_rows(),
        (None, generate_text(8, 50)),
        (1000, "Two WORDS"),
        (1001, "two\twords"),
        (1002, "É"),
    ]
    rows += [
        (2000 + seed, apply_random_edits(generate_text(9, 1500), seed))
        for seed in range(20)
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", min_doc_id)
        for doc_id, fingerprint, min_doc_id in brute_force.simhash_groups(rows)
    ]
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, min_doc_id in expected
                if min_doc_id == 2000
            }
        )
        > 3
    )
    groups_df = near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_same_rows(
        groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint")),
        expected,
    )


@pytest.mark.parametrize(
    ("radius", "bucket"), [(0, 4096), (1, 4096), (2, 4096), (2, 8), (3, 64), (5, 4096)]
)
def test_connected_components_match_brute_force(spark, radius, bucket):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    sampled_centres = rng.choices(centres, [30, 30] + [1] * 60, k=1200)
    unsigned = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for centre in sampled_centres
    }
    fingerprints = [value - (value >> 63 << 64) for value in unsigned]

    components_df = find_fingerprint_components(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint long"),
        radius,
        bucket,
    )
    groups = brute_force.find_connected_components(fingerprints, radius)
    assert_same_rows(
        components_df,
        [(value, min(group)) for value, group in groups.items() if value != min(group)],
    )


def test_bucket_splitting_terminates_when_sub_buckets_coincide(spark, monkeypatch):
    original_narrower_masks = simhash._narrower_masks

    def checked_narrower_masks(free_mask, max_distance):
        masks = original_narrower_masks(free_mask, max_distance)
        assert (
            free_mask not in masks
        ), "a bucket that can't be divided was taken for crowded"
        return masks

    monkeypatch.setattr(simhash, "_narrower_masks", checked_narrower_masks)
    fingerprints = [0, 1, 2**16, 2**32, 2**32 + 1]
    components_df = find_fingerprint_components(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint long"),
        max_distance=2,
        bucket_prints=4,
    )
    assert_same_rows(components_df, [(value, 0) for value in fingerprints[1:]])


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    first, second, third = (generate_text(seed, 60) for seed in range(3))
    rows = [
        (None, first),
        (5, first),
        (7, first),
        (7, second),
        (7, second),
        (None, third),
        (8, None),
        (9, " "),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(5, first), (7, second), (None, third), (8, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert_same_rows(near_duplicate_groups(create_documents_df(spark, [])), [])
