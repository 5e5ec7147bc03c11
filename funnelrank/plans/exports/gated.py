"""End-to-end activation pipeline, with the export gated on holdout validation."""

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from funnelrank.config import (
    DEFAULT_SPLIT,
    DEFAULT_WINDOW,
    EXPORT_MODEL,
    DateRange,
    ExportSettings,
    HoldoutSplit,
)
from funnelrank.functions.times import date_in_range
from funnelrank.operators.features import build_visitor_features
from funnelrank.operators.kpis import session_kpis
from funnelrank.operators.scoring import build_score_table, select_audience
from funnelrank.operators.validation import (
    MIN_LIFT,
    holdout_deciles,
    evaluate_lift_gate,
)
from funnelrank.plans.exports.feeds import COUNTS, export_leads
from funnelrank.plans.reporting.traffic import BASELINE_REPORT
from funnelrank.plans.scoring.snapshot import SCORE_TABLE
from funnelrank.sources.outputs import OutputFolder
from funnelrank.sources.schemas import LONG, struct
from funnelrank.sources.tables import scan_sessions

logger = logging.getLogger(__name__)

FEATURE_TABLE = "visitor_features"
VALIDATION_REPORT = "holdout_validation"


def gated_activation_run(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateRange = DEFAULT_WINDOW,
    split: HoldoutSplit = DEFAULT_SPLIT,
    settings: ExportSettings = ExportSettings(),
    min_lift: float = MIN_LIFT,
    output: str | None = None,
) -> DataFrame:
    """Run the baseline, scoring and validation stages, then export only if the holdout lift gate passes.

    Each stage saves its output, and the returned summary row is built from those outputs. A rerun with the same
    ``output`` skips completed stages and recomputes partially written ones. An error in any stage fails the run.
    """
    sessions = scan_sessions(spark, data_dir)
    out = OutputFolder(spark, output)
    out.pin_settings(data_dir, window, split, settings, min_lift)
    window_sessions = sessions.filter(date_in_range(window))

    def should_run_stage(output_name: str) -> bool:
        is_complete = out.holds(output_name)
        logger.info(
            "%s: %s", output_name, "already finished" if is_complete else "running"
        )
        return not is_complete

    if should_run_stage(BASELINE_REPORT):
        out.save_report(BASELINE_REPORT, session_kpis(window_sessions))
    if should_run_stage(FEATURE_TABLE):
        out.save(FEATURE_TABLE, build_visitor_features(window_sessions))
    features = out.load(FEATURE_TABLE)
    if should_run_stage(SCORE_TABLE):
        out.save(SCORE_TABLE, build_score_table(features))
    if should_run_stage(VALIDATION_REPORT):
        out.save(VALIDATION_REPORT, holdout_deciles(sessions, split))

    gate_result = evaluate_lift_gate(
        out.load(VALIDATION_REPORT), min_lift=min_lift
    ).first()
    if gate_result["pause"]:
        logger.warning("the holdout lift is below %s; nothing is exported", min_lift)
    elif should_run_stage(COUNTS):
        export_leads(
            select_audience(features, EXPORT_MODEL, settings.minimum_tier),
            settings,
            out,
        )
    return _load_run_summary(out, gate_result)


def _load_run_summary(out: OutputFolder, gate_result: Row) -> DataFrame:
    gate_passed = not gate_result["pause"]
    exported_count, rejected_count = (
        out.load_report(COUNTS, struct(transformed=LONG, failed=LONG)).first()
        if gate_passed
        else (0, 0)
    )
    holdout_columns = (
        "top_users",
        "top_converters",
        "bottom_users",
        "bottom_converters",
    )
    return out.load_report(
        BASELINE_REPORT, struct(total_sessions=LONG, total_conversions=LONG)
    ).select(
        "*",
        out.load(SCORE_TABLE).agg(F.count("*")).scalar().alias("scored_visitors"),
        *[F.lit(gate_result[name]).cast(LONG).alias(name) for name in holdout_columns],
        F.lit(gate_passed).alias("gate_passed"),
        F.lit(exported_count).cast(LONG).alias("exported_rows"),
        F.lit(rejected_count).cast(LONG).alias("rejected_rows"),
    )
