"""Email word-count matrix and reports comparing spam with ham."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlook.functions.categories import map_codes
from firstlook.functions.columns import quoted_col, columns, require_columns
from firstlook.functions.numbers import parse_number, percent
from firstlook.operators import roles, word_matrix
from firstlook.operators.classifiers import naive_bayes_score
from firstlook.operators.distributions import column_summary, histogram
from firstlook.scratch import create_literal_table

# Label codes and class names, spam first.
SPAM, HAM = 1, 0
CLASS_NAMES = {SPAM: "spam", HAM: "ham"}
CLASSES = tuple(CLASS_NAMES.values())
ALL_EMAILS = "all"

# Search queries run in every analysis.
DEFAULT_QUERIES = (
    "free money win prize",
    "meeting schedule report",
    "click here buy now",
)


@dataclass(frozen=True)
class EmailMatrix:
    """A table with a unique key, a display name, a label code, and a count column per word.

    Non-numeric word columns are parsed as numbers; unparseable values become 0.
    """

    table: DataFrame
    key: str = "row_id"
    name: str = "email_no"
    label: str = "prediction"

    def __post_init__(self) -> None:
        require_columns(self.table, self.identity)
        numeric_cols = set(roles.columns_by_role(self.table, roles.NUMERIC))
        string_cols = {
            word: quoted_col(word).cast("string")
            for word in self.words
            if word not in numeric_cols
        }
        parsed_cols = {
            word: F.when(text.isNotNull(), F.coalesce(parse_number(text), F.lit(0.0)))
            for word, text in string_cols.items()
        }
        if parsed_cols:
            object.__setattr__(self, "table", self.table.withColumns(parsed_cols))

    @property
    def identity(self) -> list[str]:
        """Names of the key, display name and label columns."""
        return [self.key, self.name, self.label]

    @property
    def words(self) -> list[str]:
        """Names of the word-count columns, in table order."""
        return [name for name in self.table.columns if name not in self.identity]

    def class_name(self) -> Column:
        """Map the label code to ``spam`` or ``ham``, or to null for any other code."""
        return map_codes(quoted_col(self.label), CLASS_NAMES)

    def lengths(self, *extra_cols: Column) -> DataFrame:
        """Return the ``identity`` columns, ``extra_cols`` and ``doc_lengths`` for each email."""
        return word_matrix.doc_lengths(
            self.table, self.words, [*columns(self.identity), *extra_cols]
        )

    def texts(self) -> DataFrame:
        """Return the ``identity`` columns and a ``pseudo_text`` rebuilt from the word counts."""
        text = word_matrix.reconstruct_text(self.words).alias("pseudo_text")
        return self.table.select(*columns(self.identity), text)

    def bags(self) -> tuple[DataFrame, list[str]]:
        """Return the ``identity`` columns with each pseudo-text's word ``bag``, and the terms."""
        terms, bag = word_matrix.bag_of_words(self.words)
        return self.table.select(*columns(self.identity), bag.alias("bag")), terms

    def term_totals(self, both_classes: bool = False) -> DataFrame:
        """Return term totals per class. Set ``both_classes`` to include empty classes."""
        classes = CLASSES if both_classes else ()
        return word_matrix.class_term_totals(
            self.table, self.words, self.class_name(), classes
        )


def create_query_table(
    spark: SparkSession, queries: Sequence[str] = DEFAULT_QUERIES
) -> DataFrame:
    """Create a ``(query_no, query_text)`` table of queries, numbered from 1."""
    return create_literal_table(
        spark, enumerate(queries, start=1), "query_no int, query_text string"
    )


def explode_label_groups(lengths_df: DataFrame, class_name: Column) -> DataFrame:
    """Emit each email's lengths once with ``label`` ``all`` and once with its class, if any."""
    label = F.explode(F.array(F.lit(ALL_EMAILS), class_name)).alias("label")
    return lengths_df.select(label, "n_words", "n_unique").filter("label IS NOT NULL")


def length_histograms(lengths_df: DataFrame, bins: int = 40) -> DataFrame:
    """Compute per-label histograms of both length metrics from ``explode_label_groups`` output."""
    return histogram(
        lengths_df, ["n_words", "n_unique"], bins, by=["label"]
    ).selectExpr("label", "column_name AS metric", "bin", "bin_low", "bin_high", "n")


def class_summary(lengths_df: DataFrame) -> DataFrame:
    """Summarize count, share of labelled emails and length per ``explode_label_groups`` group."""
    summary_df = column_summary(lengths_df, ["n_words"], by=["label"])
    class_size = F.when(F.col("label") != ALL_EMAILS, F.col("n"))
    labelled_count = lengths_df.select(
        F.count_if(F.col("label") != ALL_EMAILS)
    ).scalar()
    return summary_df.select(
        "label",
        "n",
        percent(class_size, labelled_count).alias("pct"),
        F.col("mean").alias("mean_words"),
        F.col("median").alias("median_words"),
        F.col("minimum").cast("bigint").alias("min_words"),
        F.col("maximum").cast("bigint").alias("max_words"),
    )


def classify_spam(emails: EmailMatrix, is_holdout: Column) -> DataFrame:
    """Train naive Bayes on the labelled emails outside the holdout set and score every email."""
    label = quoted_col(emails.label)
    split = (
        F.when(emails.class_name().isNull(), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    score = naive_bayes_score(
        emails.table.filter(split == "train"), emails.words, label == SPAM
    )
    return emails.table.select(
        quoted_col(emails.key), split.alias("split"), label, score.alias("spam_score")
    ).withColumn("predicted", F.when(F.col("spam_score") >= 0.5, SPAM).otherwise(HAM))
