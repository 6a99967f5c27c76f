"""Tests for skewed joins and connected components."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import (
    count,
    count_if,
    expr,
    greatest,
    lit,
    spark_partition_id,
)

from pulsegrid.llm import joins, key_filter
from pulsegrid.llm.components import connected_components
from tests.llm.brute_force import lowest_in_reach
from tests.llm.made_up import table


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins and AQE disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def test_lookup_join_spreads_skewed_key_across_partitions(large, monkeypatch):
    monkeypatch.setattr(joins, "MOST_BROADCAST_BYTES", 100)
    skewed_df = large.range(60_000).select(
        "id", greatest("id", lit(50_000)).alias("key")
    )
    lookup_df = large.range(50_000, 55_000).selectExpr("id AS key", "-id AS name")
    joined_df = joins.lookup_join(skewed_df, lookup_df, "key", "left")
    n_matches = count_if(expr("name = -key"))
    partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
        count("*"), n_matches
    )
    _, partition_sizes, match_counts = zip(*partition_stats_df.collect())
    assert (sum(partition_sizes), sum(match_counts)) == (60_000, 55_000) and max(
        partition_sizes
    ) < 60_000 / 4


def test_wide_table_join_spreads_skewed_key_across_partitions(large, monkeypatch):
    monkeypatch.setattr(joins, "MOST_BROADCAST_BYTES", 100)
    requests_df = large.range(60_000).select(
        "id", greatest("id", lit(50_000)).alias("key")
    )
    wide_df = large.range(50_000, 60_000).selectExpr(
        "id AS key", "sequence(id, id + 9) AS values"
    )
    joined_df = joins.join_wide_table(
        requests_df, wide_df, "key", request_bytes=16
    ).filter("values[0] = key")
    _, partition_sizes = zip(*joined_df.groupBy(spark_partition_id()).count().collect())
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 60_000 / 4


def test_broadcasts_only_tables_within_size_limit(large, capsys):
    for row_bytes, expected in ((8, True), (joins.MOST_BROADCAST_BYTES, False)):
        large.range(9).join(
            joins.broadcast_if_small(large.range(3), row_bytes), "id"
        ).explain()
        assert ("Broadcast" in capsys.readouterr().out) == expected


@pytest.mark.parametrize(
    "most_blocks, most_mistaken", [(key_filter.MOST_BLOCKS, 400), (1, 80_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    large, monkeypatch, most_blocks, most_mistaken
):
    monkeypatch.setattr(key_filter, "MOST_BLOCKS", most_blocks)
    candidates_df, unmatched_df = key_filter.split_by_bloom_filter(
        large.range(100_000), large.range(0, 100_000, 5)
    )
    n_candidates, n_matches = candidates_df.selectExpr(
        "count(*)", "count_if(id % 5 = 0)"
    ).first()
    assert n_matches == 20_000 and n_candidates - n_matches <= most_mistaken
    assert n_candidates + unmatched_df.count() == 100_000


@pytest.mark.parametrize("ids", [[2, 2, 9, None], [1], []])
def test_anti_and_semi_joins_handle_keys_exceeding_broadcast_limit(
    large, monkeypatch, ids
):
    monkeypatch.setattr(joins, "MOST_BROADCAST_BYTES", -1)
    rows = [
        ("a", 1, "x"),
        ("a", 1, "x"),
        ("b", 2, None),
        (None, 3, "z"),
        ("d", None, "y"),
    ]
    docs_df = table(large, rows, "block string, doc_id int, bitmap string")
    docs_df = docs_df.select("block", "doc_id", "bitmap")
    keys_df = table(large, zip(ids), "doc_id bigint").select("doc_id")
    unmatched_rows = joins.exclude_documents(docs_df, keys_df).collect()
    assert Counter(unmatched_rows) == Counter(row for row in rows if row[1] not in ids)
    matched_rows = joins.semi_join(docs_df, keys_df).select(*docs_df.columns).collect()
    assert Counter(matched_rows) == Counter(
        row for row in rows if row[1] and row[1] in ids
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-30, 30), 40)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(400, 460))]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    degenerate_edges = [(7000, 7000), (7001, None), edges[0]]
    components_df = connected_components(
        table(spark, edges + degenerate_edges, "a bigint, b bigint").select("a", "b")
    )
    expected = {
        node: component_id
        for node, component_id in lowest_in_reach(edges).items()
        if node != component_id
    }
    assert sorted(components_df.collect()) == sorted(expected.items())
