"""Load source data delivered as tables: initial loads and revisions of monthly files.

A delivery has the trip columns and ``monthly_files.LINEAGE_COLUMNS``. Revisions also have
``issued_at``. Rows with the same month and ``issued_at`` form one revision, a full snapshot of the
file that supersedes earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, md5, regexp_replace

from hailstar.bronze.store import Run, with_lineage
from hailstar.months import SOURCE_MONTH, Month
from hailstar.sources import files
from hailstar.sources.literals import create_literal_df
from hailstar.sources.table import Table

_REVISION_KEY = (*SOURCE_MONTH, "issued_at")


def load_delivery(delivery_df: DataFrame, table: Table, run: Run | None = None) -> None:
    """Overwrite the month partitions present in ``delivery_df``, using a single run id."""
    table.replace_partitions((run or Run()).stamp(table.spread(delivery_df)))


def _revision_run_id(run: Run) -> Column:
    """Derive a deterministic UUID per revision that is stable across tasks and retries."""
    digest = md5(concat_ws("/", lit(run.run_id), *_REVISION_KEY))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def append_revisions(
    revisions_df: DataFrame, table: Table, run: Run | None = None
) -> None:
    """Append all revisions in one write, each with its own run id. Existing rows are kept."""
    run = run or Run()
    lineage = run.columns() | {"run_id": _revision_run_id(run)}
    table.append(with_lineage(table.spread(revisions_df), **lineage))


def get_latest_revision_times(df: DataFrame) -> dict[Month, datetime]:
    """Return the latest ``issued_at`` for each month that has a revision in ``df``."""
    if "issued_at" not in df.columns:
        return {}
    latest_df = (
        df.filter("issued_at IS NOT NULL")
        .groupBy(*SOURCE_MONTH)
        .agg(F.max("issued_at"))
    )
    return {
        Month(year, month): issued_at for year, month, issued_at in latest_df.collect()
    }


def select_revisions(
    revisions_df: DataFrame, revision_times: Mapping[Month, datetime]
) -> DataFrame:
    """Return the rows whose month and ``issued_at`` match an entry in ``revision_times``."""
    keys_df = create_literal_df(
        revisions_df.sparkSession,
        [(*month, issued_at) for month, issued_at in revision_times.items()],
        "source_year INT, source_month INT, issued_at TIMESTAMP_NTZ",
    )
    return revisions_df.join(keys_df, list(_REVISION_KEY), "left_semi").to(
        revisions_df.schema
    )


def apply_new_revisions(
    revisions_df: DataFrame,
    checkpoint_path: str,
    apply_fn: Callable[[DataFrame, list[Month]], None],
) -> None:
    """Apply each month's latest revision if it is newer than the last one applied.

    ``apply_fn`` receives the rows and their months. The file at ``checkpoint_path`` tracks applied
    revisions and is updated only after ``apply_fn`` succeeds.
    """
    spark = revisions_df.sparkSession
    applied_times = files.read_json(spark, checkpoint_path) or {}
    pending_times = {
        month: issued_at
        for month, issued_at in get_latest_revision_times(revisions_df).items()
        if str(month) not in applied_times
        or issued_at > datetime.fromisoformat(applied_times[str(month)])
    }
    if pending_times:
        apply_fn(select_revisions(revisions_df, pending_times), sorted(pending_times))
        applied_times |= {
            str(month): issued_at.isoformat()
            for month, issued_at in pending_times.items()
        }
        files.write_json_atomic(spark, checkpoint_path, applied_times)


def reload_revised_months(
    revisions_df: DataFrame, table: Table, run: Run | None = None
) -> list[Month]:
    """Overwrite each revised month with its latest revision, and return the months written.

    Revisions older than the stored one are ignored, so out-of-order delivery is safe. A revision
    with the same timestamp is rewritten, so a retry completes an interrupted run.
    """
    incoming_times = get_latest_revision_times(revisions_df)
    stored_times = (
        get_latest_revision_times(table.read(incoming_times)) if table.exists() else {}
    )
    pending_times = {
        month: ts
        for month, ts in incoming_times.items()
        if ts >= stored_times.get(month, ts)
    }
    if pending_times:
        load_delivery(select_revisions(revisions_df, pending_times), table, run)
    return sorted(pending_times)
