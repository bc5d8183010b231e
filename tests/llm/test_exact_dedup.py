import numpy as np
import pytest
from pyspark.sql.functions import length

from shelfmark.llm.exact_dedup import (
    Snapshot,
    add_snapshot,
    build_duplicate_groups,
    fetch_texts_by_digest,
    normalise,
)
from shelfmark.llm.fuse_filter import FuseFilter
from shelfmark.operators import joins
from shelfmark.session import session_settings
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import DOCS_SCHEMA, assert_matches_sql


def test_duplicates_match_sql(spark, corpus):
    assert_matches_sql(spark, "exact_duplicates", corpus)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 17, 1_000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(
        2**64, size=size + 100_000, dtype=np.uint64
    )
    fuse_filter = FuseFilter.build(np.tile(keys[:size], 2))

    assert fuse_filter.contains(keys[:size]).all()
    assert fuse_filter.contains(keys[size:]).sum() < 12
    assert len(fuse_filter.cells) < 1.2 * size + 500


def test_reopened_snapshots_resolve_digest_collisions_by_comparing_bytes(
    spark, tmp_path
):
    batches = [
        [(5, "ab"), (6, "cd"), (7, "c d"), (8, "xyz")],
        [(3, "a b"), (4, "ef"), (9, "ef"), (10, "four")],
        [(1, "ab"), (2, "e  f"), (11, "gh")],
    ]
    # Force hash collisions: all bodies of the same length share this digest.
    weak_digest = length("body").cast("string").cast("binary")
    for batch_no, rows in enumerate(batches):
        previous_snapshots = [
            Snapshot.open(spark, f"{tmp_path}/{n}") for n in range(batch_no)
        ]
        batch = normalise(make_df(spark, DOCS_SCHEMA, rows)).withColumn(
            "digest", weak_digest
        )
        latest_snapshot = add_snapshot(
            batch, previous_snapshots, f"{tmp_path}/{batch_no}", filter_keys=1
        )

    canonical_ids = dict(
        collect_sorted_rows(
            build_duplicate_groups([*previous_snapshots, latest_snapshot]),
            "doc_id",
            "keep_id",
        )
    )
    assert canonical_ids == {
        1: 3,
        3: 3,
        5: 3,
        2: 2,
        4: 2,
        9: 2,
        6: 7,
        7: 7,
        8: 8,
        10: 10,
        11: 11,
    }
    incoming_digests = previous_snapshots[1].texts.select("digest").distinct()
    assert collect_sorted_rows(previous_snapshots[0].screen(incoming_digests)) == [
        (b"2",)
    ]


@pytest.mark.parametrize("limit, shuffled", [(1_000, False), (20, False), (-1, True)])
def test_fetch_texts_shuffles_only_when_masks_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch, capsys, limit, shuffled
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    texts = spark.range(900, numPartitions=3).selectExpr(
        "named_struct('snapshot', 0, 'row', monotonically_increasing_id()) AS place",
        "BINARY(STRING(id % 450)) AS digest",
        "BINARY(STRING(id)) AS body",
    )
    digests = spark.range(0, 600, 3).selectExpr("BINARY(STRING(id)) AS digest")

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        fetched_df = fetch_texts_by_digest(texts, digests.union(digests), str(tmp_path))
        fetched_df.explain()
        assert collect_sorted_rows(fetched_df, "INT(STRING(body))") == [
            (n,) for n in range(0, 900, 3)
        ]
    assert ("hashpartitioning" in capsys.readouterr().out) == shuffled
