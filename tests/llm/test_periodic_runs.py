"""Tests for periodic run detection against a brute-force reference. All texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from firstlook.llm import periodic_runs, synchronising_sets
from firstlook.llm.synchronising_sets import find_maximal_repetitions
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_collapse_runs,
    reference_periodic_runs,
    get_physical_plan,
    prose,
    split_words,
)
from tests.support import rows


def find_sorted_runs(symbols) -> list[tuple[int, int, int]]:
    with_sentinels = np.array([-1, *symbols, -2], np.int32)
    starts, stops, periods = find_maximal_repetitions(
        with_sentinels, np.array([len(symbols)])
    )
    runs = zip((starts - 1).tolist(), (stops - starts).tolist(), periods.tolist())
    return sorted(runs, key=lambda run: run[::2])


def make_nested_repeats(rng: random.Random, depth: int) -> list[int]:
    """Generate nested repeats, truncated at arbitrary offsets and interleaved with noise symbols."""
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 4))
    symbols = []
    for _ in range(rng.randint(1, 2)):
        unit = make_nested_repeats(rng, depth - 1)
        repeated = unit * rng.choice([1, 2, 3, 4, 12, 30])
        symbols += repeated[rng.randrange(len(unit)) :][:700] + [3] * (
            rng.random() < 0.3
        )
    return symbols


@pytest.mark.parametrize("depth", [1, 2, 3, 4])
def test_nested_repeats_match_brute_force(depth):
    rng = random.Random(depth)
    for _ in range(150):
        symbols = make_nested_repeats(rng, depth)
        assert find_sorted_runs(symbols) == reference_periodic_runs(symbols, 2)


def test_run_rich_sequences_match_brute_force():
    fibonacci = [[0], [0, 1]]
    while len(fibonacci[-1]) < 2000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    thue_morse = [n.bit_count() % 2 for n in range(2000)]
    random_bits = random.Random(1).choices([0, 1], k=2000)
    for symbols in (fibonacci[-1], thue_morse, random_bits, [], [0], [0, 0]):
        assert find_sorted_runs(symbols) == reference_periodic_runs(symbols, 2)


def test_out_of_phase_repeats_yield_run_for_every_valid_period():
    symbols = [0, 1, 2] * 200 + [0] + [0, 1, 2] * 300
    assert len(find_sorted_runs(symbols)) > 200
    assert find_sorted_runs(symbols) == reference_periodic_runs(symbols, 2)


def test_hash_collisions_do_not_affect_results(monkeypatch):
    monkeypatch.setattr(synchronising_sets, "_joined_hashes", lambda a, b: (a + b) % 3)
    rng = random.Random(7)
    for _ in range(20):
        symbols = make_nested_repeats(rng, 2)
        assert find_sorted_runs(symbols) == reference_periodic_runs(symbols, 2)


def test_synchronising_positions_are_sparse_with_bounded_gaps():
    hashes = np.random.default_rng(1).integers(2**32, size=100_000, dtype=np.uint32)
    positions = synchronising_sets.select_synchronising_positions(
        hashes, np.zeros((3, 0), int), 64
    )
    assert len(positions) < 3 * len(hashes) / 64 and np.diff(positions).max() <= 64


def test_million_periodic_symbols_run_in_subquadratic_time():
    assert find_sorted_runs([7] * 10**6) == [(0, 10**6, 1)]
    assert find_sorted_runs([*range(400_000)] * 2 + [0]) == [(0, 800_001, 400_000)]
    assert len(find_sorted_runs([0, 1] * 250_000 + [0] + [0, 1] * 250_000)) == 250_002


def test_find_runs_returns_runs_and_collapsed_text_per_document(spark):
    repeated_text = prose(30, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        "ha " * 11,
        "ha " * 12,
        "ha " * 12,
        "Ha\tha\n" * 7 + "é é " * 14,
        f"{prose(50, 2)} {repeated_text}\n{repeated_text} {repeated_text} {'no ' * 40}",
        prose(6000, 3) + f" {prose(2500, 4)}" * 2,
    ]
    docs_df = make_documents_df(spark, texts).withColumns(
        {"RUNS": F.lit(1), "values": F.lit("kept")}
    )
    runs_df = periodic_runs.find_runs(docs_df.union(docs_df).coalesce(1))
    assert "Exchange" not in get_physical_plan(runs_df) and runs_df.count() == 2 * len(
        texts
    )
    for row in runs_df.withColumn(
        "longest", periodic_runs.longest_run(F.col("runs"))
    ).collect():
        words = split_words(texts[row.doc_id])
        expected = reference_periodic_runs(words)
        assert [tuple(run) for run in row.runs] == expected
        assert row.collapsed == reference_collapse_runs(words, expected)
        assert (row.n_words, row["values"]) == (len(words), "kept")
        assert row.n_dropped == len(words) - len(split_words(row.collapsed))
        assert row.longest == max(expected, key=lambda run: run[1], default=None)


def test_find_runs_handles_blank_texts_and_empty_input(spark):
    blank_runs_df = periodic_runs.find_runs(
        make_documents_df(spark, [None, " "]), keep=[]
    )
    assert rows(blank_runs_df) == [(0, 0, "", [])] * 2
    assert rows(periodic_runs.find_runs(make_documents_df(spark, []))) == []
