"""Line-level deduplication using only DataFrame operations.

Each document is encoded as a sequence of line ids. The LCP intervals of a suffix array over those
sequences identify repeated runs of lines, and only the first occurrence of each run is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    col,
    collect_list,
    count_if,
    expr,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from hailstar.llm import documents, suffix_array
from hailstar.llm.documents import KEY
from hailstar.sources import scratch

_LINE_ID_BYTES = 16
_BYTES_PER_RUN = 48


def _has_content(line: Column) -> Column:
    return line.rlike(r"\S")


def _line_ids(docs: DataFrame) -> DataFrame:
    lines = F.filter(split("text", "\n"), _has_content)
    line_id = substring(unhex(sha2("line", 256)), 1, _LINE_ID_BYTES)
    return (
        docs.select(*documents.key_columns(), lines.alias("lines"))
        .select(*KEY, posexplode_outer("lines").alias("position", "line"))
        .filter(col("position").isNotNull())
        .select(*KEY, "position", line_id.alias("symbol"))
    )


def _find_duplicate_runs(docs: DataFrame, min_lines: int) -> DataFrame:
    """Return each document's sorted, maximal ``runs`` of positions that duplicate earlier lines."""
    occurrences = suffix_array.find_repeats(
        suffix_array.suffix_array(_line_ids(docs), min_lines), min_lines
    )
    duplicates = occurrences.filter(struct(*KEY, "position") != col("first"))
    doc_window = Window.partitionBy(*KEY).orderBy("position")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates.selectExpr(*KEY, "position", "position + length AS stop")
        .withColumn("after_gap", col("position") > prev_max_stop)
        .withColumn("run", count_if("after_gap").over(doc_window))
        .groupBy(*KEY, "run")
        .agg(expr("struct(min(position) AS first, max(stop) - 1 AS last) AS span"))
        .groupBy(*KEY)
        .agg(sort_array(collect_list("span")).alias("runs"))
    )


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, broadcast_bytes: int = 64 << 20
) -> DataFrame:
    """Remove every run of at least ``min_lines`` lines that also starts earlier in the corpus.

    Returns ``(doc_id, text, n_lines, n_removed, removed_runs)`` for every row. ``removed_runs``
    holds the zero-based ``start`` and exclusive ``stop`` of each removed line range.

    Lines are split on line feeds and compared by 128 bits of their SHA-256. Occurrences are ordered
    by document id (nulls last), then by text hash for rows that share an id, then by position.
    Blank lines don't count towards or break a run, and are removed only if the lines on both sides
    are. Null text stays null and has no lines; empty text has one. Rows with the same id and text
    are not deduplicated against each other and get the same result. Empty input returns no rows.

    The texts are shuffled only if the size of the ranges to remove exceeds ``broadcast_bytes``.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    docs = docs.select("doc_id", "text")
    duplicates, metrics = scratch.materialize_with_metrics(
        _find_duplicate_runs(docs, min_lines),
        size=F.sum(size("runs") + 1) * _BYTES_PER_RUN,
    )
    can_broadcast = (metrics["size"] or 0) <= broadcast_bytes
    line_numbers = transform(
        "lines", lambda line, index: when(_has_content(line), index)
    )
    removed_runs_sql = """transform(
        coalesce(runs, array()),
        run -> struct(numbers[run.first] AS start, numbers[run.last] + 1 AS stop))"""
    kept_lines_sql = """flatten(zip_with(
        array_prepend(removed_runs.stop, 0), array_append(removed_runs.start, array_size(lines)),
        (start, stop) -> slice(lines, start + 1, stop - start)))"""
    return (
        documents.left_join_by_key(
            docs, broadcast(duplicates) if can_broadcast else duplicates
        )
        .withColumn("lines", split("text", "\n"))
        .withColumn(
            "numbers", when(col("runs").isNotNull(), array_compact(line_numbers))
        )
        .withColumn("removed_runs", expr(removed_runs_sql))
        .withColumn("kept", expr(kept_lines_sql))
        .selectExpr(
            "doc_id",
            "if(runs IS NULL, text, array_join(kept, '\\n')) AS text",
            "bigint(coalesce(array_size(lines), 0)) AS n_lines",
            "bigint(coalesce(array_size(lines) - array_size(kept), 0)) AS n_removed",
            "removed_runs",
        )
    )
