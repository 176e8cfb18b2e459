"""Queries on the email word-count matrix: lengths, vocabulary, TF-IDF, search and spam scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlook.operators import emails, search, tfidf, vocabulary, word_matrix
from firstlook.operators.emails import CLASSES, EmailMatrix
from firstlook.operators.tfidf import TfidfModel
from firstlook.plans.email_analysis import analyse_emails, save_model
from firstlook.queries import sql_parts as sql
from firstlook.queries.datasets import ROW_KEY, load
from firstlook.scratch import materialize, new_scratch_path

# Hold out one in every N labelled emails as the spam classifier's test set.
HOLD_OUT_EVERY = 5

_VOCABULARY = """
SELECT name AS term, (row_number() OVER (ORDER BY cid))::INT AS position
FROM pragma_table_info('emails') WHERE name NOT IN ('row_id', 'email_no', 'prediction')"""
_CLASS_LABEL = "CASE prediction WHEN 1 THEN 'spam' WHEN 0 THEN 'ham' END"
CELLS_SQL = f"""
SELECT row_id, prediction, {_CLASS_LABEL} AS label, term, position, cell, coalesce(cell, 0) AS n
FROM (FROM emails UNPIVOT INCLUDE NULLS (
      cell FOR term IN (COLUMNS(* EXCLUDE (row_id, email_no, prediction)))))
JOIN ({_VOCABULARY}) USING (term)"""


def _matrix(spark: SparkSession, data_dir: str) -> EmailMatrix:
    return EmailMatrix(load(spark, data_dir, "emails"))


def _grouped_lengths(matrix: EmailMatrix) -> DataFrame:
    """Return email lengths by label group, materialized first to avoid rescanning the wide table."""
    lengths = materialize(matrix.lengths().select(matrix.label, "n_words", "n_unique"))
    return emails.explode_label_groups(lengths, matrix.class_name())


def _build_tfidf_vectors(matrix: EmailMatrix) -> tuple[DataFrame, TfidfModel]:
    bags, terms = matrix.bags()
    model = TfidfModel.from_table(tfidf.tfidf_fit_counts(bags, "bag", terms))
    return tfidf.tfidf_transform_counts(bags, "bag", terms, model), model


def email_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide matrix into nonzero counts per email and term."""
    matrix = _matrix(spark, data_dir)
    return word_matrix.term_counts(matrix.table, matrix.words, matrix.key)


TERM_COUNTS_SQL = f"SELECT row_id, term, position, n FROM ({CELLS_SQL}) WHERE n != 0"


def email_pseudo_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build searchable pseudo-text for each email from its term counts."""
    matrix = _matrix(spark, data_dir)
    return matrix.texts().drop(matrix.label)


PSEUDO_TEXT_SQL = f"""
SELECT row_id, email_no, coalesce(words, 'empty') AS pseudo_text
FROM emails LEFT JOIN (
    SELECT row_id,
           rtrim(string_agg(repeat(term || ' ', least(n, 3)), '' ORDER BY position)) AS words
    FROM ({CELLS_SQL}) WHERE position <= 200 AND n > 0 GROUP BY row_id) USING (row_id)"""


def email_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and distinct word counts for each email."""
    matrix = _matrix(spark, data_dir)
    return matrix.lengths().select(matrix.key, matrix.label, "n_words", "n_unique")


LENGTHS_SQL = f"""
SELECT row_id, prediction, sum(n)::BIGINT AS n_words, (count(*) FILTER (n > 0))::INT AS n_unique
FROM ({CELLS_SQL}) GROUP BY row_id, prediction"""


def email_length_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 40-bin length histograms for spam, ham and all emails."""
    return emails.length_histograms(_grouped_lengths(_matrix(spark, data_dir)))


_GROUPED_LENGTHS = f"""
SELECT * FROM (SELECT *, unnest(['all', {_CLASS_LABEL}]) AS label FROM ({LENGTHS_SQL}))
WHERE label IS NOT NULL"""
LENGTH_HISTOGRAMS_SQL = sql.histogram(
    f"""SELECT label, metric, length::DOUBLE AS value
        FROM (UNPIVOT ({_GROUPED_LENGTHS}) ON n_words, n_unique INTO NAME metric VALUE length)""",
    "label, metric",
    40,
)


def email_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class balance and length statistics for spam and ham."""
    return emails.class_summary(_grouped_lengths(_matrix(spark, data_dir)))


CLASS_SUMMARY_SQL = f"""
SELECT label, count(*) AS n,
       if(label = 'all', NULL, 100 * n / sum(n) OVER (PARTITION BY label = 'all')) AS pct,
       avg(n_words) AS mean_words, median(n_words) AS median_words, min(n_words) AS min_words,
       max(n_words) AS max_words
FROM ({_GROUPED_LENGTHS}) GROUP BY label"""


def email_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matrix's sparsity and missing-value count."""
    matrix = _matrix(spark, data_dir)
    return word_matrix.sparsity(matrix.lengths(), len(matrix.words))


SPARSITY_SQL = f"""
SELECT count(*) AS total_cells, total_cells - count(cell) AS missing_cells,
       count(*) FILTER (cell = 0) AS zero_cells, total_cells - zero_cells AS nonzero_cells,
       100 * zero_cells / nullif(total_cells, 0) AS zero_pct
FROM ({CELLS_SQL})"""


def email_class_term_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term per class (spam or ham)."""
    return _matrix(spark, data_dir).term_totals().select("label", "term", "total")


CLASS_TERM_TOTALS_SQL = f"""
SELECT label, term, sum(n)::BIGINT AS total
FROM ({CELLS_SQL}) WHERE label IS NOT NULL GROUP BY label, term"""


def email_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent terms per class."""
    return vocabulary.top_terms(email_class_term_totals(spark, data_dir))


TOP_TERMS_SQL = f"""
SELECT label, (row_number() OVER (PARTITION BY label ORDER BY total DESC, term))::INT AS rank,
       term, total
FROM ({CLASS_TERM_TOTALS_SQL}) QUALIFY rank <= 15"""


def email_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent terms, labelled by whether they are frequent in spam, ham or both."""
    flagged_terms = vocabulary.frequent_terms(email_class_term_totals(spark, data_dir))
    return vocabulary.term_membership(flagged_terms, *CLASSES)


_TERM_TOTALS_PIVOT = f"""
SELECT term, sum(if(label = 'spam', n, 0))::BIGINT AS spam_total,
       sum(if(label = 'ham', n, 0))::BIGINT AS ham_total,
       avg(n) FILTER (label = 'spam') AS spam_mean, avg(n) FILTER (label = 'ham') AS ham_mean
FROM ({_VOCABULARY}) LEFT JOIN ({CELLS_SQL}) USING (term) GROUP BY term"""
FREQUENT_TERMS_SQL = f"""
SELECT term, CASE WHEN NOT ham THEN 'only_spam' WHEN spam THEN 'both' ELSE 'only_ham' END
                 AS membership,
       spam_total, ham_total, (count(*) OVER (PARTITION BY spam, ham))::INT AS set_size
FROM (SELECT *, spam_total > quantile_cont(spam_total, 0.7) OVER () AS spam,
             ham_total > quantile_cont(ham_total, 0.7) OVER () AS ham
      FROM ({_TERM_TOTALS_PIVOT}))
WHERE spam OR ham"""


def email_top_term_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean count per email in spam and in ham for the top terms of either class."""
    totals = _matrix(spark, data_dir).term_totals(both_classes=True)
    return vocabulary.merged_top_terms(totals, CLASSES)


TOP_TERM_MEANS_SQL = f"""
SELECT (row_number() OVER (ORDER BY least(spam_rank, 11), ham_rank))::INT AS position, term,
       spam_mean, ham_mean
FROM (SELECT *, row_number() OVER (ORDER BY spam_total DESC, term) AS spam_rank,
             row_number() OVER (ORDER BY ham_total DESC, term) AS ham_rank
      FROM ({_TERM_TOTALS_PIVOT}))
WHERE spam_rank <= 10 OR ham_rank <= 10 QUALIFY position <= 15"""


def email_tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sparse, L2-normalized TF-IDF weights per email; save the model to a new scratch path."""
    matrix = _matrix(spark, data_dir)
    bags, terms = matrix.bags()
    model = save_model(
        tfidf.tfidf_fit_counts(bags, "bag", terms), new_scratch_path(spark, "tfidf")
    )
    vectors = tfidf.tfidf_transform_counts(
        bags.select(matrix.key, "bag"), "bag", terms, model
    )
    return tfidf.tfidf_weights(vectors, model)


TFIDF_WEIGHTS_SQL = f"""
WITH bags AS (
    SELECT row_id, coalesce(term, 'empty') AS term, least(coalesce(n, 1), 3)::INT AS n
    FROM (SELECT row_id FROM emails)
    LEFT JOIN (SELECT * FROM ({CELLS_SQL}) WHERE position <= 200 AND n > 0) USING (row_id)),
model AS (
    SELECT term, ln((1 + (SELECT count(*) FROM emails)) / (1 + count(*))) + 1 AS idf
    FROM bags WHERE length(term) > 1 GROUP BY term HAVING count(*) >= 5)
SELECT row_id, term, n, idf,
       n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY row_id)) AS weight
FROM bags JOIN model USING (term)"""


def email_top_tfidf_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten terms with the highest mean TF-IDF weight per class."""
    matrix = _matrix(spark, data_dir)
    vectors, model = _build_tfidf_vectors(matrix)
    return vocabulary.top_tfidf_terms(
        tfidf.class_tfidf_means(vectors, matrix.class_name(), model)
    )


TOP_TFIDF_TERMS_SQL = f"""
WITH weights AS ({TFIDF_WEIGHTS_SQL}),
dense AS (
    SELECT row_id, {_CLASS_LABEL} AS label, unnest((SELECT list(DISTINCT term) FROM weights)) AS term
    FROM emails WHERE prediction IN (0, 1)),
means AS (
    SELECT label, term, avg(coalesce(weight, 0)) AS mean_weight
    FROM dense LEFT JOIN weights USING (row_id, term) GROUP BY label, term)
SELECT label,
       (row_number() OVER (PARTITION BY label ORDER BY round(mean_weight, 9) DESC, term))::INT
           AS rank,
       term, mean_weight
FROM means QUALIFY rank <= 10"""


def email_cosine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity for each email and default query that share a term."""
    vectors, model = _build_tfidf_vectors(_matrix(spark, data_dir))
    queries = tfidf.tfidf_transform(
        emails.create_query_table(spark), "query_text", model
    )
    return search.cosine_scores(queries, vectors, "query_no", ROW_KEY)


SEARCH_SCORES_SQL = rf"""
WITH weights AS ({TFIDF_WEIGHTS_SQL}),
typed AS (
    SELECT query_id, unnest(regexp_extract_all(lower(query_text), '[\pL\pN_]+')) AS term
    FROM search_queries),
scaled AS (
    SELECT query_id, term, sum(idf) AS w
    FROM typed JOIN (SELECT DISTINCT term, idf FROM weights) USING (term) GROUP BY query_id, term)
SELECT query_id, row_id, sum(weight * unit) AS score
FROM (SELECT *, w / sqrt(sum(w * w) OVER (PARTITION BY query_id)) AS unit FROM scaled)
JOIN weights USING (term) GROUP BY query_id, row_id"""
COSINE_SCORES_SQL = f"""
WITH search_queries(query_id, query_text) AS (
    VALUES {sql.format_per_column("({i}, '{c}')", emails.DEFAULT_QUERIES)})
SELECT query_id AS query_no, row_id, score FROM ({SEARCH_SCORES_SQL})"""


def email_search_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity for each email and ``search_queries`` row that share a term."""
    vectors, model = _build_tfidf_vectors(_matrix(spark, data_dir))
    queries = tfidf.tfidf_transform(
        load(spark, data_dir, "search_queries"), "query_text", model
    )
    return search.cosine_scores(queries, vectors, "query_id", ROW_KEY)


def email_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five emails per search query, ranked by cosine similarity."""
    vectors, model = _build_tfidf_vectors(_matrix(spark, data_dir))
    queries = tfidf.tfidf_transform(
        load(spark, data_dir, "search_queries"), "query_text", model
    )
    return search.search_top_k(queries, vectors, "query_id", ROW_KEY)


SEARCH_SQL = f"""
WITH scored AS (
    SELECT query_id, row_id, email_no, prediction, coalesce(score, 0) AS score
    FROM (SELECT row_id, email_no, prediction,
                 unnest((SELECT list(query_id) FROM search_queries)) AS query_id FROM emails)
    LEFT JOIN ({SEARCH_SCORES_SQL}) USING (query_id, row_id))
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, row_id))::INT
           AS rank,
       row_id, email_no, prediction, score
FROM scored QUALIFY rank <= 5"""


def email_spam_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a spam classifier, excluding the holdout set, and score every email."""
    return emails.classify_spam(
        _matrix(spark, data_dir), F.col(ROW_KEY) % HOLD_OUT_EVERY == 0
    )


def email_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full email analysis and return its one-row summary."""
    emails_df = load(spark, data_dir, "emails")
    return analyse_emails(
        spark, emails_df, new_scratch_path(spark, "email-analysis"), ROW_KEY
    )


ANALYSIS_SUMMARY_SQL = f"""
WITH frequent AS ({FREQUENT_TERMS_SQL})
SELECT count(*) AS total_emails, count(*) FILTER (prediction = 1) AS spam,
       count(*) FILTER (prediction = 0) AS ham, (SELECT count(*)::INT FROM ({_VOCABULARY})) AS features,
       (SELECT missing_cells FROM ({SPARSITY_SQL})) AS missing_cells, avg(n_words) AS avg_words,
       (SELECT count(*)::INT FROM frequent WHERE membership = 'only_spam') AS only_spam_words,
       (SELECT count(*)::INT FROM frequent WHERE membership = 'only_ham') AS only_ham_words,
       (SELECT count(*)::INT FROM frequent WHERE membership = 'both') AS shared_words,
       (SELECT count(DISTINCT term)::INT FROM ({TFIDF_WEIGHTS_SQL})) AS tfidf_terms
FROM ({LENGTHS_SQL})"""
