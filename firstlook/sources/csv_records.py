"""Read numbered records from CSV files with headers, using Spark's text source and CSV parser.

Spark's CSV source cannot number records, use a separate header per file, or distinguish too few
fields from too many. Lines are therefore read as text, which Spark splits across tasks. Only files
with line breaks inside quotes are sorted in a single task, as in Spark's multiline mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firstlook.functions.columns import with_pushdown_barrier
from firstlook.scratch import collect_if_small, materialize_lookup_table, materialize
from firstlook.sources.files import read_lines

CSV_SUFFIX = ".csv"

# A quote opens a quoted section only at the start of a field. Possessive quantifiers avoid
# backtracking, so long fields cannot overflow the stack.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_ENDS_IN_QUOTES = rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'
_FIELD = rf',(?:"({_QUOTED_TEXT})"?)?+([^,]*+)'
# Records that Spark's parser reads correctly: all quotes enclose whole fields. U+FFFF is excluded
# because the parser treats it as a line ending.
_WELL_FORMED_FIELD = r'(?:"(?:[^"\uffff]++|"")*+"|[^",\uffff]*+)'
_WELL_FORMED_RECORD = rf"\A{_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD})*+\z"


def _ends_in_quotes(line: Column) -> Column:
    return F.when(line.contains('"'), line.rlike(_ENDS_IN_QUOTES)).otherwise(False)


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines spanned by a quoted field, returning each file in order as a single ``part``.

    Each line preserves the in-quotes state, toggles it, or resets it to a fixed value.
    """
    line = F.col("line")
    file_window = Window.partitionBy("file_name").orderBy("part", "at")
    running_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    toggle_count = F.count_if(from_outside & ~from_inside).over(running_window)
    reset_state = F.when(
        from_outside == from_inside, from_outside.cast("long") + F.col("turns")
    )
    quote_state = F.coalesce(
        F.last(reset_state, ignorenulls=True).over(running_window), F.lit(0)
    ) + F.col("turns")
    record_no = F.count_if("ends_record").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    record_lines = F.sort_array(F.collect_list(F.struct("part", "at", line)))["line"]
    quote_prefixed_line = F.concat(F.lit('"'), line)
    return (
        lines.repartition("file_name")
        .withColumn("from_outside", _ends_in_quotes(line))
        .withColumn(
            "from_inside", ~line.contains('"') | _ends_in_quotes(quote_prefixed_line)
        )
        .withColumn("turns", toggle_count)
        .withColumn("ends_record", quote_state % 2 == 0)
        .withColumn("number", record_no)
        .groupBy("file_name", "number")
        .agg(F.array_join(record_lines, "\n").alias("line"))
        .sortWithinPartitions("file_name", "number")
        .select("file_name", F.lit(0).cast("long").alias("part"), "line")
    )


def _read_complete_records(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Return one ``(file_name, part, line)`` row per record; each part's rows are contiguous."""
    lines = read_lines(spark, source, CSV_SUFFIX)
    multiline_files = None
    if isinstance(source, str):
        open_quote_lines = lines.filter(_ends_in_quotes(F.col("line")))
        multiline_files = collect_if_small(
            open_quote_lines.select("file_name").distinct()
        )
    if multiline_files is None:
        return _merge_multiline_records(lines)
    if not multiline_files.num_rows:
        return lines.drop("at")
    file_names = F.broadcast(spark.createDataFrame(multiline_files))
    single_line_df, multiline_df = (
        lines.join(file_names, "file_name", how) for how in ("left_anti", "left_semi")
    )
    return single_line_df.drop("at").union(_merge_multiline_records(multiline_df))


def read_records(
    spark: SparkSession, source: DataFrame | str, work_dir: str | None = None
) -> DataFrame:
    """Read UTF-8 CSVs as ``(file_name, record_no, record, fields, header_fields, header_hash)``.

    ``source`` is a file, a directory or a table of files. Records end at LF or CRLF and are
    numbered per file, skipping empty lines; the header is record 0. ``fields`` is the field count.
    """
    line, record = F.col("line"), F.col("record")
    trimmed = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    comma_count = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    regex_field_count = F.regexp_count(F.concat(F.lit(","), record), F.lit(_FIELD))
    records = (
        _read_complete_records(spark, source)
        .filter(~line.isin("", "\r"))
        .select("file_name", "part", trimmed.alias("record"))
        .withColumn(
            "fields",
            F.when(record.contains('"'), regex_field_count).otherwise(comma_count + 1),
        )
        .withColumn("serial", F.monotonically_increasing_id())
    )
    records = materialize(records, work_dir)
    file_window = Window.partitionBy("file_name").orderBy("part")
    prior_count = F.sum(F.count("*")).over(file_window) - F.count("*")
    part_metadata = records.groupBy("file_name", "part").agg(
        (prior_count - F.min("serial")).alias("shift"),
        F.first(F.min_by("fields", "serial")).over(file_window).alias("header_fields"),
        F.first(F.min_by(F.xxhash64(record), "serial"))
        .over(file_window)
        .alias("header_hash"),
    )
    joined = records.join(
        materialize_lookup_table(part_metadata), ["file_name", "part"]
    )
    record_no = F.expr("serial + shift AS record_no")
    return joined.select(
        "file_name", record_no, "record", "fields", "header_fields", "header_hash"
    )


def parse_fields_lenient(record: Column) -> Column:
    """Split any record into fields. Stray quotes are literal; unclosed quotes run to the end."""
    quoted_parts, unquoted_parts = (
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), group)
        for group in (1, 2)
    )
    unescaped = F.transform(
        quoted_parts, lambda text: F.replace(text, F.lit('""'), F.lit('"'))
    )
    return F.zip_with(
        unescaped, unquoted_parts, lambda prefix, suffix: F.concat(prefix, suffix)
    )


def with_cells(records: DataFrame, max_fields: int) -> DataFrame:
    """Parse records of up to ``max_fields`` fields into a ``cells`` array, possibly null-padded."""
    record = F.col("record")
    names = [f"_{i}" for i in range(max(max_fields, 1))]
    is_well_formed = F.when(record.contains('"'), record.rlike(_WELL_FORMED_RECORD))
    schema = ", ".join(f"{name} string" for name in names)
    options = {"escape": '"', "maxColumns": len(names) + 1}
    parsed = records.withColumn(
        "parsed", F.when(is_well_formed, F.from_csv(record, schema, options))
    )
    cells = (
        F.when(~record.contains('"'), F.split(record, ","))
        .when(
            F.isnotnull("parsed"),
            F.expr(f"array({', '.join(f'parsed.{n}' for n in names)})"),
        )
        .otherwise(parse_fields_lenient(record))
    )
    return parsed.withColumn("cells", with_pushdown_barrier(cells)).drop("parsed")
