"""Resumable full refresh of a lake, from raw lines through to audits."""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.audit import union_table_results
from tillroll.operators.reconciliation import compute_table_totals
from tillroll.plans.audits import audit_bronze, audit_gold, audit_silver
from tillroll.plans.gold import GOLD_TABLES, build_segments, publish
from tillroll.plans.lake import Lake
from tillroll.plans.silver import build_silver
from tillroll.session import run_concurrently
from tillroll.sources import files
from tillroll.sources.csv_export import (
    get_export_fingerprint,
    read_by_header,
    read_export,
)
from tillroll.sources.scratch import shared_folder
from tillroll.sources.tables import replace_table

log = logging.getLogger(__name__)

LAKE_TABLES = ("bronze", "marker", "silver", *GOLD_TABLES, "customer_segments")


@dataclass(frozen=True)
class Stage:
    """A single refresh job. ``touches`` lists all lake tables and reports it reads or writes.

    ``source_version`` identifies the version of any input from outside the lake.
    """

    name: str
    touches: Sequence[str]
    job: Callable[[], object]
    source_version: str | None = None


@dataclass(frozen=True)
class RefreshRunLog:
    """Persistent log of the stages completed by each run, stored under ``<root>/_runs``."""

    lake: Lake

    def _uri(self, *names: str) -> str:
        return files.join_uri(self.lake.root, "_runs", *names)

    def _fingerprints(self, stage: Stage) -> dict[str, str | None]:
        fingerprints = {
            n: files.fingerprint(self.lake.spark, self.lake.uri(n))
            for n in stage.touches
        }
        return {**fingerprints, "source": stage.source_version}

    def start_run(self, refresh_id: str) -> int:
        """Record the start of a run and return its run number."""
        run = len(files.glob_uris(self.lake.spark, self._uri("[0-9]*"))) + 1
        files.write_text(
            self.lake.spark, self._uri(f"{run:06d}", "refresh_id"), refresh_id
        )
        return run

    def finish(self, stage: Stage, refresh_id: str, run: int) -> None:
        """Record a stage as complete, along with the current fingerprints of its files."""
        entry = {
            "refresh_id": refresh_id,
            "run": run,
            "files": self._fingerprints(stage),
        }
        files.write_json(
            self.lake.spark, self._uri(f"{run:06d}", f"{stage.name}.json"), entry
        )

    def last_entry(self, stage_name: str) -> dict:
        """Return a stage's latest log entry, or an empty dict if missing or partially written."""
        entry_uris = files.glob_uris(
            self.lake.spark, self._uri("*", f"{stage_name}.json")
        )
        return (
            files.read_progress(self.lake.spark, entry_uris[-1]) if entry_uris else {}
        )

    def is_finished(self, stage: Stage, refresh_id: str) -> bool:
        """Check whether this refresh completed the stage and its input and output are unchanged."""
        entry = self.last_entry(stage.name)
        return entry.get("refresh_id") == refresh_id and entry[
            "files"
        ] == self._fingerprints(stage)


def _build_stage_groups(
    lake: Lake, lines: DataFrame, version: str | None
) -> list[list[Stage]]:
    """Return stage groups in execution order. Stages within a group are independent."""
    spark = lake.spark
    uri = lake.uri
    gold_format = lake.gold_format

    def make_stage(name: str, job: Callable[..., object], *datasets: str) -> Stage:
        return Stage(name, datasets, partial(job, spark, *map(uri, datasets)))

    def make_gold_stage(name: str) -> Stage:
        return Stage(
            name,
            ["silver", name],
            lambda: publish(name, lake.read("silver"), lake.gold_uri, gold_format),
        )

    segments_job = partial(build_segments, file_format=gold_format)
    gold_audit_job = partial(
        audit_gold, spark, lake.gold_uri, uri("gold_report"), gold_format
    )
    return [
        [
            Stage(
                "bronze",
                ["bronze"],
                partial(replace_table, lines, uri("bronze")),
                version,
            )
        ],
        [
            make_stage("silver", build_silver, "bronze", "silver"),
            make_stage(
                "bronze_audit", audit_bronze, "bronze", "marker", "bronze_report"
            ),
        ],
        [
            *map(make_gold_stage, GOLD_TABLES),
            make_stage("silver_audit", audit_silver, "silver", "silver_report"),
        ],
        [
            make_stage(
                "customer_segments",
                segments_job,
                "customer_features",
                "customer_segments",
            ),
            Stage("gold_audit", [*GOLD_TABLES, "gold_report"], gold_audit_job),
        ],
    ]


def refresh_lake(
    lake: Lake,
    lines: DataFrame,
    refresh_id: str | None = None,
    only: Collection[str] | None = None,
    source_version: str | None = None,
) -> None:
    """Rebuild every layer of a lake from raw lines. A failed stage raises and aborts the run.

    ``refresh_id`` identifies the input, for example by export date. Rerunning with the same id
    skips completed stages and reruns those whose output is stale, partially written or built
    from input that has changed. Changes to ``lines`` are detected through ``source_version``.
    ``only`` restricts the run to the named stages.
    """
    # Fail fast if the cluster has no scratch space, before any layer is overwritten.
    shared_folder(lake.spark)
    stage_groups = _build_stage_groups(lake, lines, source_version)
    available = {stage.name for group in stage_groups for stage in group}
    selected = available if only is None else set(only)
    if selected - available:
        raise ValueError(
            f"Unknown stages {sorted(selected - available)}; choose from {sorted(available)}"
        )
    run_log, refresh_id = RefreshRunLog(lake), refresh_id or uuid4().hex
    run = run_log.start_run(refresh_id)

    def run_stage(stage: Stage) -> None:
        if run_log.is_finished(stage, refresh_id):
            log.info("Run %d keeps %s", run, stage.name)
            return
        log.info("Run %d builds %s", run, stage.name)
        stage.job()
        run_log.finish(stage, refresh_id, run)

    for group in stage_groups:
        run_concurrently(
            lake.spark, (partial(run_stage, s) for s in group if s.name in selected)
        )


def compute_lake_totals(lake: Lake, names: Sequence[str] = LAKE_TABLES) -> DataFrame:
    """Return each table's row count and total amount. Amounts should match from silver onward."""
    tables = zip(
        names,
        run_concurrently(lake.spark, (partial(lake.read, name) for name in names)),
    )
    totals = {
        name: compute_table_totals(df, with_amount=name != "marker")
        for name, df in tables
    }
    return union_table_results(totals).drop("column_count")


def refresh_from_export(
    spark: SparkSession,
    csv_uri: str,
    root: str,
    refresh_id: str | None = None,
    file_format: str = "parquet",
    by_header: bool = False,
) -> DataFrame:
    """Process a CSV export through bronze, silver, gold, segments and audits; return the totals.

    Columns are mapped by position. With ``by_header`` they are mapped by each file's header, and
    unknown columns are preserved in bronze and silver.
    """
    lake = Lake(spark, root, file_format)
    version = get_export_fingerprint(spark, csv_uri) if refresh_id else None
    lines = (read_by_header if by_header else read_export)(spark, csv_uri)
    refresh_lake(lake, lines, refresh_id, source_version=version)
    return compute_lake_totals(lake)
