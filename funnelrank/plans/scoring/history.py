"""Daily and monthly scoring jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelrank.config import (
    DEFAULT_SCHEDULE,
    FULL_MODEL,
    DateRange,
    RunSchedule,
    ScoreModel,
)
from funnelrank.functions.times import month_start, date_in_range
from funnelrank.operators.drift import MONTH, apply_previous_calibration, calibration
from funnelrank.operators.rolling import (
    SCORE_HISTORY_SCHEMA,
    score_history,
    repartition_for_write,
)
from funnelrank.operators.scoring import score_sessions
from funnelrank.operators.sync import DELETE, SAME, diff_scores
from funnelrank.session import run_concurrently
from funnelrank.sources.incremental import KeyedTable
from funnelrank.sources.outputs import DatePartitionedTable, OutputFolder
from funnelrank.sources.schemas import DOUBLE, STRING, VISITOR_ID_COLUMN, struct
from funnelrank.sources.tables import scan_sessions

HISTORY_TABLE = "score_history"
CURRENT_SCORES = struct(
    fullvisitorid=STRING, propensity_score=DOUBLE, activation_tier=STRING
)


def rolling_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: RunSchedule = DEFAULT_SCHEDULE,
    model: ScoreModel = FULL_MODEL,
    output: str | None = None,
) -> DataFrame:
    """Backfill the daily scoring runs, each over its own trailing window, into a table partitioned by run date."""
    table = DatePartitionedTable(
        OutputFolder(spark, output).child(HISTORY_TABLE), SCORE_HISTORY_SCHEMA, "as_of"
    )
    history = score_history(scan_sessions(spark, data_dir), schedule, model)
    table.replace(repartition_for_write(history), schedule.runs.days())
    return table.read(schedule.runs)


def get_current_scores_table(out: OutputFolder) -> KeyedTable:
    """Return the table that stores each visitor's current score and tier."""
    return KeyedTable(out.child("current_scores"), CURRENT_SCORES, [VISITOR_ID_COLUMN])


def current_scores_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: RunSchedule = RunSchedule(DateRange(date(2017, 5, 1), date(2017, 5, 2))),
    model: ScoreModel = FULL_MODEL,
    output: str | None = None,
) -> DataFrame:
    """Merge the schedule's last run into the current scores table and return the change set.

    If the table does not exist, it is initialized from the schedule's first run. The change set is first written
    under the target table version, then applied atomically.
    """
    sessions = scan_sessions(spark, data_dir)
    out = OutputFolder(spark, output)
    table = get_current_scores_table(out)

    def compute_scores(as_of: date) -> DataFrame:
        return score_sessions(
            sessions.filter(date_in_range(schedule.window(as_of))), model
        )

    def initialize_table() -> None:
        if table.next_batch() == 0:
            table.apply(compute_scores(schedule.runs.start))

    latest_scores, _ = run_concurrently(
        spark, lambda: compute_scores(schedule.runs.end), initialize_table
    )
    changes = out.save(
        f"changes/version={table.next_batch()}",
        diff_scores(table.read(), latest_scores),
    )
    merge_source = changes.withColumnsRenamed(
        {"new_score": "propensity_score", "new_tier": "activation_tier"}
    )
    change_type = F.col("change_type")
    table.apply(
        upserts=merge_source.filter(~change_type.isin(SAME, DELETE)),
        deletes=merge_source.filter(change_type == DELETE),
    )
    return changes


def frozen_bounds_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ScoreModel = FULL_MODEL,
    output: str | None = None,
) -> DataFrame:
    """Write each month's score bounds and tier cut-offs, and apply them unchanged to the next month's leads."""
    ranked = score_sessions(
        scan_sessions(spark, data_dir).select("*", month_start()), model, [MONTH]
    )
    monthly_calibration = OutputFolder(spark, output).save(
        "calibration", calibration(ranked, [MONTH])
    )
    return apply_previous_calibration(ranked, monthly_calibration)
