"""DuckDB SQL fragments shared across queries."""

from __future__ import annotations

from collections.abc import Iterable

from firstlook.queries.datasets import AGE_COLUMNS, ALL_AGE_COLUMNS, CENSUS_CATEGORIES

CENSUS_COLUMNS = [*CENSUS_CATEGORIES, *ALL_AGE_COLUMNS]

# Templates for ``format_per_column``.
FINITE = "CASE WHEN isfinite({c}::DOUBLE) THEN {c}::DOUBLE END"
NAN_AS_NULL = "CASE WHEN typeof({c}) != 'DOUBLE' OR lower({c}::VARCHAR) NOT LIKE '%nan' THEN {c} END"
PARSE_NUMBER = r"""CASE WHEN regexp_full_match({c}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    AND isfinite(try_cast({c} AS DOUBLE)) THEN try_cast({c} AS DOUBLE) END"""
MODE = """coalesce((SELECT {c} FROM population WHERE {c} IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'unknown')"""
CLIPPED = """CASE WHEN {c} IS NOT NULL THEN least(greatest({c},
    2.5 * quantile_cont({c}, 0.25) OVER () - 1.5 * quantile_cont({c}, 0.75) OVER ()),
    2.5 * quantile_cont({c}, 0.75) OVER () - 1.5 * quantile_cont({c}, 0.25) OVER ()) END"""


def format_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render and join the template per column; ``{c}`` is its name and ``{i}`` its 1-based index."""
    return separator.join(
        template.format(c=c, i=i) for i, c in enumerate(columns, start=1)
    )


def union_per_column(template: str, columns: Iterable[str]) -> str:
    """Build a UNION ALL of one SELECT per column."""
    return format_per_column(template, columns, " UNION ALL ")


def quartile_band(expr: str, fallback: str) -> str:
    """Build SQL that bins ``expr`` by global quartile, using ``fallback`` if bin edges repeat."""
    edges = f"(quantile_cont({expr}, [0, 0.25, 0.5, 0.75, 1]) OVER ())"
    return f"""CASE WHEN len(list_distinct({edges})) < 5 THEN '{fallback}'
        WHEN {expr} <= {edges}[2] THEN 'low' WHEN {expr} <= {edges}[3] THEN 'mid_low'
        WHEN {expr} <= {edges}[4] THEN 'mid_high' ELSE 'high' END"""


def dominant(columns: list[str]) -> str:
    """Build SQL that returns the name of the column with the largest value in each row."""
    cases = format_per_column(
        f"WHEN {{c}} = greatest({', '.join(columns)}) THEN '{{c}}'", columns, " "
    )
    return f"CASE {cases} ELSE 'nan' END"


def histogram(source_sql: str, by: str, bins: int) -> str:
    """Build SQL for a per-group, equal-width histogram of ``value`` in ``source_sql``."""
    return f"""
    WITH v AS ({source_sql}),
    spans AS (
        SELECT {by}, min(value) - if(min(value) = max(value), 0.5, 0) AS low,
               max(value) + if(min(value) = max(value), 0.5, 0) AS high
        FROM v GROUP BY {by}),
    edges AS (
        SELECT {by}, bin::INT AS bin, low + bin * ((high - low) / {bins}) AS bin_low,
               if(bin = {bins - 1}, high, low + (bin + 1) * ((high - low) / {bins})) AS bin_high
        FROM (SELECT *, unnest(range({bins})) AS bin FROM spans))
    SELECT {by}, bin, bin_low, bin_high,
           count(*) FILTER (value >= bin_low AND (value < bin_high OR bin = {bins - 1})) AS n
    FROM edges JOIN v USING ({by}) GROUP BY {by}, bin, bin_low, bin_high"""


def with_fences(source_sql: str, by: str, iqr_multiplier: float = 1.5) -> str:
    """Build SQL that adds per-group quartiles, IQR fences and an outlier flag to ``source_sql``."""
    return f"""
    SELECT *, q1 - {iqr_multiplier} * (q3 - q1) AS lower_fence, q3 + {iqr_multiplier} * (q3 - q1) AS upper_fence,
           value < lower_fence OR value > upper_fence AS outside
    FROM ({source_sql}) JOIN (
        SELECT {by}, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
               quantile_cont(value, 0.75) AS q3
        FROM ({source_sql}) GROUP BY {by}) USING ({by})"""


def box_stats(source_sql: str, by: str) -> str:
    """Build SQL for per-group box plot statistics of ``value`` in ``source_sql``."""
    return f"""
    SELECT {by}, count(value) AS n, q1, median, q3,
           least(q1, min(value) FILTER (value >= lower_fence)) AS whisker_low,
           greatest(q3, max(value) FILTER (value <= upper_fence)) AS whisker_high,
           count(*) FILTER (outside) AS outliers
    FROM ({with_fences(source_sql, by)}) WHERE value IS NOT NULL GROUP BY {by}, q1, median, q3"""


FINITE_AGES = f"(SELECT * REPLACE ({format_per_column(FINITE + ' AS {c}', AGE_COLUMNS)}) FROM population)"
AGE_TOTAL = format_per_column("coalesce({c}, 0)", AGE_COLUMNS, " + ")
AGE_VALUES = union_per_column(
    """SELECT row_id, '{c}' AS column_name, {c}::DOUBLE AS value
       FROM population WHERE isfinite({c}::DOUBLE)""",
    AGE_COLUMNS,
)
