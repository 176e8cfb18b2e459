"""Tests that source mixing and sharding match their reference definitions."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from firstlook import lookups
from firstlook.llm import mixing, queries, sharding
from firstlook.scratch import create_literal_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    prose,
    split_words,
)
from tests.support import assert_rows, rows, run_sql, read_table_rows

PYTHON_OPERATOR_PATTERN = "Python|Pandas|Arrow|ExistingRDD"


def test_hypergeometric_samples_match_expected_distribution(spark):
    successes, population, draws = (F.lit(value).cast("long") for value in (7, 20, 12))
    samples_df = spark.range(20_000).select(
        mixing.sample_hypergeometric(successes, population, draws, F.col("id"))
    )
    histogram = Counter(count for (count,) in rows(samples_df))
    for count in range(8):
        probability = (
            math.comb(7, count) * math.comb(13, 12 - count) / math.comb(20, 12)
        )
        assert histogram[count] / 20_000 == pytest.approx(probability, abs=0.012)


@pytest.mark.parametrize("per_node", [2, 256])
def test_split_quotas_assigns_each_draw_once_and_balances_shards(
    spark, monkeypatch, per_node
):
    monkeypatch.setattr(mixing, "QUOTAS_PER_NODE", per_node)
    quotas = {1: 3000, 2: 1000, 3: 1, 4: 0, 5: 2999}
    quotas_df = create_literal_table(spark, quotas.items(), "colour long, quota long")
    assignments = rows(mixing.split_quotas(quotas_df, len(quotas), shards=7, seed=3))
    assert sorted(row[:2] for row in assignments) == [
        (key, n) for key in quotas for n in range(quotas[key])
    ]
    assert Counter(shard for *_, shard in assignments) == dict.fromkeys(range(7), 1000)
    shard_counts = list(
        Counter(
            shard for source_key, _, shard in assignments if source_key == 1
        ).values()
    )
    assert 2 < np.std(shard_counts) < 40


def test_source_mix_meets_capped_targets(spark, tmp_path):
    doc_counts = {"b": 300, "B": 60, "é": 2, "c": 12, None: 40}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs = [(n, prose(5 + n % 40, n), source) for n, source in enumerate(sources)]
    docs += [(1000 + n, text, "b") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (2000, None, "empty")
    ]
    create_literal_table(spark, docs, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.source_mix(spark, str(tmp_path))
    assert not re.search(PYTHON_OPERATOR_PATTERN, get_physical_plan(result_df))

    word_counts = Counter()
    for _, text, source in docs:
        word_counts[source] += len(split_words(text))
    weights, targets = {"B": 1, "b": 2, "c": 3, "empty": 1, "é": 2, None: 3}, {}
    while True:
        uncapped = [source for source in weights if source not in targets]
        words_per_weight = (word_counts.total() - sum(targets.values())) / sum(
            weights[src] for src in uncapped
        )
        over_cap = [
            src
            for src in uncapped
            if words_per_weight * weights[src] > 3 * word_counts[src]
        ]
        if not over_cap:
            break
        targets |= {src: 3 * word_counts[src] for src in over_cap}
    assert {"c", "é", "empty"} <= set(targets)
    targets |= {src: words_per_weight * weights[src] for src in uncapped}

    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    sampled_words = Counter()
    assert len(rows_by_id) == len(docs)
    for doc_id, text, source in docs:
        row = rows_by_id[doc_id]
        assert (row["size"], row.source_size) == (
            len(split_words(text)),
            word_counts[source],
        )
        assert row.target == pytest.approx(targets[source])
        assert row.taken == row.copies * row["size"] and row.copies <= 3
        sampled_words[source] += row.taken
    assert all(abs(sampled_words[source] - targets[source]) <= 22 for source in targets)


def test_mixed_shards_are_balanced_and_deterministic_across_join_strategies(
    spark, monkeypatch
):
    docs = [(n, prose(10, n), "hot" if n % 3 else "rare") for n in range(1500)]
    docs += [(None, "no id", "hot"), docs[0], (5000, "not weighted", "other")]
    docs_df = create_literal_table(spark, docs, DOCUMENT_SCHEMA)
    docs_df = docs_df.withColumns(
        {name: F.lit(name) for name in ("size", "row", "a.b", "shard")}
    )
    weights_df = create_literal_table(
        spark, [("hot", 1), ("rare", 1)], "source string, weight int"
    )
    mixed_df = mixing.mix_sources(docs_df, weights_df, shards=3).rows
    assert mixed_df.columns == [*docs_df.columns[:-1], "doc_size", "shard", "epoch"]
    baseline_rows = rows(mixed_df.withColumn("task", F.spark_partition_id()))
    assert all(row[-1] == row[-3] for row in baseline_rows)
    counts = Counter((row[2], row[-3]) for row in baseline_rows)
    assert len(counts) == 6 and all(170 < count < 330 for count in counts.values())
    assert len({row[2] for row in baseline_rows[:20]}) == 2

    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    rerun_df = mixing.mix_sources(docs_df.repartition(5), weights_df, shards=3).rows
    assert rows(rerun_df) == [row[:-1] for row in baseline_rows]


def test_split_quotas_draws_hypergeometric_sample_for_each_of_5000_sources(spark):
    quotas_df = spark.range(5000).selectExpr("xxhash64(id) AS colour", "8L AS quota")
    assignments = rows(mixing.split_quotas(quotas_df, 5000, shards=2, seed=1))
    assert len({row[:2] for row in assignments}) == len(assignments) == 40_000
    first_shard_counts = Counter(
        source_key for source_key, _, shard in assignments if shard == 0
    )
    assert first_shard_counts.total() == 20_000
    for count, num_sources in Counter(first_shard_counts.values()).items():
        assert num_sources / 5000 == pytest.approx(math.comb(8, count) / 2**8, abs=0.02)


def test_mix_meets_target_for_each_of_5000_sources(spark):
    docs_df = spark.range(10_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "id % 5000 AS source"
    )
    weights_df = docs_df.select("source").distinct().withColumn("weight", F.lit(1))
    mixed_rows = rows(mixing.mix_sources(docs_df, weights_df, share=1.5, shards=2).rows)
    assert Counter(row[2] for row in mixed_rows) == dict.fromkeys(range(5000), 3)
    assert {row[3:5] for row in mixed_rows} == {(2, 0), (2, 1)}


@pytest.mark.parametrize(
    "texts", [[], ["word " * 1_000_000]], ids=["no rows", "giant text"]
)
def test_mix_handles_empty_input_and_single_large_document(spark, texts):
    weights_df = create_literal_table(spark, [("web", 1)], "source string, weight int")
    mixed_df = mixing.mix_sources(
        make_documents_df(spark, texts), weights_df, share=2, shards=1
    ).rows
    assert (
        rows(mixed_df.select("text", "doc_size"))
        == [(text, 1_000_000) for text in texts] * 2
    )


def test_source_mix_query_mixes_full_texts(spark, data_dir):
    with mock.patch.object(mixing, "Mix", wraps=mixing.Mix) as mix_spy:
        result_df = queries.source_mix(spark, data_dir)
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    copy_counts = rows(result_df.select("doc_id", "copies"))
    expected = [
        (doc_id, texts[doc_id]) for doc_id, count in copy_counts for _ in range(count)
    ]
    assert_rows(mix_spy.call_args.args[0].select("doc_id", "text"), expected)


def test_shard_query_reads_from_written_shards(spark, data_dir):
    files = queries.balanced_shards(spark, data_dir).inputFiles()
    assert {path.split("/")[-2] for path in files} == {
        f"shard={n}" for n in range(queries.NUM_SHARDS)
    }
    expected = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert_rows(spark.read.parquet(*files).select("doc_id", "text"), expected)


def test_shard_assignments_match_running_sum_reference(spark, data_dir):
    with mock.patch.object(
        sharding, "write_shards", wraps=sharding.write_shards
    ) as write_spy:
        result_df = queries.balanced_shards(spark, data_dir)
    expected = run_sql(data_dir, queries.BALANCED_SHARDS_SQL)
    assert_rows(result_df.select(*expected.column_names), expected)
    checksums = [
        (row["doc_id"], zlib.crc32(row["text"].encode()))
        for row in read_table_rows(data_dir, "documents")
    ]
    assert_rows(result_df.select("doc_id", "text_crc32"), checksums)
    assert (
        get_physical_plan(write_spy.call_args.args[0]) + get_physical_plan(result_df)
    ).count("Exchange") == 1


def test_written_shards_contain_edge_case_rows_in_key_order(spark, tmp_path):
    docs = [(n, text, "web") for n, text in enumerate([*EDGE_CASE_TEXTS, "x" * 5000])]
    docs += [(n, prose(20, n), None) for n in range(10, 90)] + [
        (None, "no id", "web"),
        docs[3],
    ]
    docs_df = create_literal_table(spark, docs, DOCUMENT_SCHEMA).repartition(3)
    docs_df = docs_df.withColumns({"order": F.lit(1), "slot": F.lit("replaced")})
    manifest = sharding.write_shards(
        sharding.assign_shards(docs_df, 4), f"{tmp_path}/shards"
    )
    written_rows = (
        spark.read.parquet(f"{tmp_path}/shards").orderBy("shard", "slot").collect()
    )
    assert [row.doc_id for row in written_rows] == [
        None,
        *sorted(row[0] for row in docs[:-2] + docs[-1:]),
    ]
    sizes_by_shard = defaultdict(list)
    for row in written_rows:
        assert (row["size"], row.slot) == (
            len((row.text or "").encode()) + 1,
            len(sizes_by_shard[row.shard]),
        )
        sizes_by_shard[row.shard].append(row["size"])
    assert_rows(
        manifest,
        [(shard, len(sizes), sum(sizes)) for shard, sizes in sizes_by_shard.items()],
    )
    mean_shard_size = sum(map(sum, sizes_by_shard.values())) / 4
    assert all(
        abs(sum(sizes) - mean_shard_size) < 5001 for sizes in sizes_by_shard.values()
    )


def test_assign_shards_handles_string_keys_and_fewer_rows_than_shards(spark):
    docs_df = create_literal_table(
        spark, [("b", "xx"), ("a", "yy")], "name string, text string"
    )
    sharded_df = sharding.assign_shards(docs_df, 16, key="name")
    assert_rows(sharded_df, [("a", "yy", 3, 4, 0), ("b", "xx", 3, 12, 0)])
    assert rows(sharding.assign_shards(make_documents_df(spark, []), 16)) == []
