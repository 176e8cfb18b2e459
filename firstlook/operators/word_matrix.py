"""Operators on a wide word-count matrix: one row per document, one column per word.

Null cells are treated as 0. The word columns are packed into one array by a single SQL
expression, which keeps query plans small and generated code compilable for thousands of words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlook.functions.columns import (
    quoted_col,
    array_literal,
    quote_identifier,
    sql_string_literal,
)
from firstlook.functions.numbers import percent
from firstlook.operators.vocabulary import sum_by_class, densify_class_terms

# Reconstructed text uses the first MAX_TEXT_WORDS word columns, each up to MAX_REPEATS times.
# A document with none of those words gets the placeholder token "empty".
MAX_TEXT_WORDS = 200
MAX_REPEATS = 3
EMPTY_TEXT = "empty"


def word_count_array(words: Sequence[str]) -> Column:
    """Pack a row's word counts into one array, in the order of ``words``."""
    return F.expr(f"array({', '.join(map(quote_identifier, words))})").try_cast(
        "array<bigint>"
    )


def term_counts(matrix: DataFrame, words: Sequence[str], key: str) -> DataFrame:
    """Unpivot the matrix to sparse ``(key, term, position, n)`` rows, one per non-zero cell."""
    return (
        matrix.select(quoted_col(key), word_count_array(words).alias("_cells"))
        .select(quoted_col(key), F.posexplode_outer("_cells").alias("_place", "n"))
        .filter("n != 0")
        .select(
            quoted_col(key),
            array_literal(words)[F.col("_place")].alias("term"),
            (F.col("_place") + 1).alias("position"),
            "n",
        )
    )


def doc_lengths(
    matrix: DataFrame, words: Sequence[str], keep: Sequence[Column] = ()
) -> DataFrame:
    """Return ``keep`` plus ``n_words``, ``n_unique``, ``n_missing`` and ``n_zero`` per document."""
    # Most cells are 0; removing them first reduces the work for the higher-order functions.
    sparse_df = matrix.select(
        *keep, F.array_remove(word_count_array(words), 0).alias("_cells")
    )
    return sparse_df.selectExpr(
        "*",
        "aggregate(_cells, 0L, (total, n) -> total + coalesce(n, 0)) AS n_words",
        "size(filter(_cells, n -> n > 0)) AS n_unique",
        "size(filter(_cells, n -> n IS NULL)) AS n_missing",
        f"{len(words)} - size(_cells) AS n_zero",
    ).drop("_cells")


def sparsity(lengths: DataFrame, vocab_size: int) -> DataFrame:
    """Aggregate ``doc_lengths`` into one row of cell counts. Missing cells count as non-zero."""
    total_cells = F.count("*") * vocab_size
    zero_cells = F.coalesce(F.sum("n_zero"), F.lit(0))
    return lengths.select(
        total_cells.alias("total_cells"),
        F.coalesce(F.sum("n_missing"), F.lit(0)).alias("missing_cells"),
        zero_cells.alias("zero_cells"),
        (total_cells - zero_cells).alias("nonzero_cells"),
        percent(zero_cells, total_cells).alias("zero_pct"),
    )


def reconstruct_text(
    words: Sequence[str], first: int = MAX_TEXT_WORDS, max_repeats: int = MAX_REPEATS
) -> Column:
    """Build searchable text from the ``first`` words, repeated by count up to ``max_repeats``."""
    repeat_exprs = [
        f"if({count} > 0, repeat({sql_string_literal(word + ' ')}, int(least({count}, {max_repeats}))), NULL)"
        for word, count in zip(words[:first], map(quote_identifier, words))
    ]
    text = F.expr(
        f"rtrim(concat_ws({', '.join([sql_string_literal(''), *repeat_exprs])}))"
    )
    return F.regexp_replace(text, r"\A\z", EMPTY_TEXT)


def bag_of_words(
    words: Sequence[str], first: int = MAX_TEXT_WORDS, max_repeats: int = MAX_REPEATS
) -> tuple[list[str], Column]:
    """Return the vocabulary of ``reconstruct_text`` and an array column of its term counts."""
    terms = [word for word in words[:first] if word != EMPTY_TEXT]
    placeholder_count = (
        quote_identifier(EMPTY_TEXT) if EMPTY_TEXT in words[:first] else "0"
    )
    counts_sql = (
        f"array({', '.join([*map(quote_identifier, terms), placeholder_count])})"
    )
    capped_sql = (
        f"transform({counts_sql}, n -> int(least(greatest(n, 0), {max_repeats})))"
    )
    fallback_sql = f"concat(array_repeat(0, {len(terms)}), array(1))"
    bag_sql = f"transform(array({capped_sql}), bag -> if(array_max(bag) > 0, bag, {fallback_sql}))[0]"
    return [*terms, EMPTY_TEXT], F.expr(bag_sql)


def class_cell_sums(
    matrix: DataFrame, words: Sequence[str], label: Column
) -> DataFrame:
    """Aggregate the counts with ``sum_by_class``, skipping null labels. Supports streaming."""
    packed_df = matrix.select(
        label.alias("label"), word_count_array(words).alias("cells")
    )
    entries = (
        packed_df.filter("label IS NOT NULL")
        .select("label", F.posexplode_outer("cells").alias("place", "value"))
        .withColumn("opens_document", F.col("place") == 0)
        .filter("value != 0 OR opens_document")
    )
    return sum_by_class(entries)


def class_term_totals(
    matrix: DataFrame, words: Sequence[str], label: Column, classes: Sequence[str] = ()
) -> DataFrame:
    """Return each word's total count per class, including zeros; see ``densify_class_terms``."""
    return densify_class_terms(class_cell_sums(matrix, words, label), words, classes)
