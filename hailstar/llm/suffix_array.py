"""A distributed suffix array with longest common prefixes (LCP), using only DataFrame operations.

The input has one row per symbol: a document key, a ``position`` and a ``symbol``. A symbol that
occurs only once cannot be part of a repeat, so it acts as a boundary, like the end of a document.
The array sorts the suffixes of the *segments* between these boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    row_number,
    sequence,
    struct,
    when,
)

from hailstar.llm import ordering
from hailstar.llm.documents import KEY
from hailstar.llm.skew import join_salted
from hailstar.operators.combine import union_all
from hailstar.sources import scratch

_SUFFIX_KEY = [*KEY, "position"]


def _position_window() -> Window:
    return Window.partitionBy(*KEY).orderBy("position")


def _with_rank(
    df: DataFrame, prefix_cols: Sequence[str], least_count: int = 1
) -> DataFrame:
    """Replace ``prefix_cols`` with a ``rank`` column that preserves their sort order."""
    prefix_counts = df.groupBy(*prefix_cols).count().filter(col("count") >= least_count)
    ranks = ordering.with_sparse_rank(prefix_counts, prefix_cols)
    return join_salted(df, ranks, prefix_cols, "count", _SUFFIX_KEY).drop(
        *prefix_cols, "count"
    )


def _build_segments(symbols: DataFrame, min_length: int) -> DataFrame:
    """Materialize the ranked symbols of segments that are long enough to contain a repeat.

    ``remaining`` counts the symbols from a row to its segment's end; ``length`` is the total.
    """
    repeated_symbols = _with_rank(
        scratch.materialize(symbols), ["symbol"], least_count=2
    )
    segment_window = Window.partitionBy(*KEY, "stretch")
    return ordering.materialize_compacted(
        repeated_symbols.repartition(*KEY)
        .distinct()
        .withColumn("stretch", col("position") - row_number().over(_position_window()))
        .select(
            *_SUFFIX_KEY,
            "rank",
            (F.max("position").over(segment_window) - col("position") + 1).alias(
                "remaining"
            ),
            count("*").over(segment_window).alias("length"),
        )
        .filter(col("length") >= min_length)
    )


def _rank_by_prefix_doubling(segments: DataFrame) -> DataFrame:
    """Compute each suffix's ``path``: the ranks of its first 1, 2, 4, ... symbols, up to its end.

    Paths have the same sort order as suffixes. A segment is finished once the ranked prefixes cover
    it, so the total work is the sum of ``length * log(length)``, regardless of the longest segment.
    ``before`` is the symbol that precedes the suffix in its segment.
    """
    max_length = segments.select(F.max("length")).head()[0] or 0
    prev_rank = when(
        col("remaining") < col("length"), lag("rank").over(_position_window())
    )
    suffixes = segments.withColumns({"path": array("rank"), "before": prev_rank})
    finished_dfs, span = [], 1
    while span < max_length:
        has_tail = col("remaining") > span
        tail_rank = when(
            has_tail, lead("rank", span).over(_position_window())
        ).otherwise(-1)
        rank_pairs = ordering.materialize_compacted(
            suffixes.withColumn("tail", tail_rank).withColumnRenamed("rank", "head")
        )
        finished_dfs.append(rank_pairs.filter(col("length") <= span))
        suffixes = _with_rank(
            rank_pairs.filter(col("length") > span), ["head", "tail"]
        ).withColumn(
            "path",
            when(has_tail, array_append("path", col("rank"))).otherwise(col("path")),
        )
        span *= 2
    columns = [*_SUFFIX_KEY, "remaining", "before", "path"]
    return union_all(df.select(columns) for df in [*finished_dfs, suffixes])


def _with_lcp_bounds(suffixes: DataFrame) -> DataFrame:
    """Materialize each suffix with its predecessor and their ``low`` and ``high`` LCP bounds.

    The bounds come from the number of matching ranks in their paths. A pair is ``reducible`` if
    both follow the same symbol: its LCP is then one less than that of the pair a position earlier.
    """
    predecessors = suffixes.select(
        (col("index") + 1).alias("index"),
        struct(*_SUFFIX_KEY, "remaining", "before", "path").alias("other"),
    )
    num_matches = (
        "array_size(filter(zip_with(path, other.path, (a, b) -> a = b), same -> same))"
    )
    return ordering.materialize_compacted(
        suffixes.join(predecessors, "index", "left")
        .withColumn("limit", expr(f"shiftleft(1L, coalesce({num_matches}, 0))"))
        .selectExpr(
            *_SUFFIX_KEY,
            "index",
            "block",
            *(f"other.{name} AS other_{name}" for name in _SUFFIX_KEY),
            "int(least(limit div 2, remaining, other.remaining)) AS low",
            "int(least(limit - 1, remaining, other.remaining)) AS high",
            "coalesce(before = other.before, false) AS reducible",
        )
    )


def _first_mismatches(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    """Find each irreducible pair's first mismatch by comparing symbols between its LCP bounds.

    Irreducible LCPs sum to O(n log n) on any input (Kärkkäinen, Manzini and Puglisi, 2009).
    """

    def with_symbol(df: DataFrame, prefix: str) -> DataFrame:
        join_keys = [f"{prefix}{name}" for name in _SUFFIX_KEY]
        shifted_df = df.withColumn(join_keys[-1], col(join_keys[-1]) + col("offset"))
        return shifted_df.join(
            segments.select(*_SUFFIX_KEY, "rank").toDF(*join_keys, f"{prefix}symbol"),
            join_keys,
        )

    offsets = pairs.filter("low < high AND NOT reducible").withColumn(
        "offset", explode(sequence("low", col("high") - 1))
    )
    return (
        with_symbol(with_symbol(offsets, ""), "other_")
        .filter("symbol != other_symbol")
        .groupBy("index")
        .agg(F.min("offset").alias("mismatch"))
    )


def suffix_array(symbols: DataFrame, min_length: int = 1) -> DataFrame:
    """Build and materialize the suffix array of all segments with at least ``min_length`` symbols.

    Each row has a suffix's key and ``position``, its ``index`` and ``block`` in sort order, and its
    ``lcp`` with the previous suffix. Duplicate input rows are counted once.
    """
    segments = _build_segments(symbols, min_length)
    pairs = _with_lcp_bounds(
        ordering.with_row_index(
            _rank_by_prefix_doubling(segments), ["path", *_SUFFIX_KEY]
        )
    )
    # The common prefix's end position is non-decreasing in a text and unchanged at reducible pairs.
    prefix_end = expr("position + if(reducible, low, coalesce(mismatch, high))")
    lcp = F.max(prefix_end).over(_position_window()) - col("position")
    return ordering.materialize_compacted(
        pairs.join(_first_mismatches(pairs, segments), "index", "left").select(
            *_SUFFIX_KEY, "index", "block", lcp.alias("lcp")
        )
    )


def find_repeats(suffixes: DataFrame, min_length: int) -> DataFrame:
    """Return the suffixes in maximal LCP intervals that share at least ``min_length`` symbols.

    Each row is an occurrence of a repeat that can't be extended across all its ``copies``. It has a
    key and ``position``, the repeat's ``length``, and the key and position of the ``first`` copy.
    """
    is_start = col("lcp") < min_length
    members = ordering.with_running_max(
        suffixes, "interval", when(is_start, col("index"))
    )
    intervals = ordering.materialize_compacted(
        members.groupBy("interval")
        .agg(
            count("*").alias("copies"),
            F.min(when(~is_start, col("lcp"))).alias("length"),
            F.min(struct(*_SUFFIX_KEY)).alias("first"),
        )
        .filter("copies > 1")
    )
    members = members.select(*_SUFFIX_KEY, "interval")
    return join_salted(members, intervals, ["interval"], "copies", _SUFFIX_KEY).drop(
        "interval"
    )
