"""Jobs that evaluate and tune the heuristic weights against purchase outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelrank.config import (
    DEFAULT_SPLIT,
    FULL_MODEL,
    SIGNALS,
    HoldoutSplit,
    ScoreModel,
)
from funnelrank.operators.logistic import DEFAULT_PENALTY, fit_logistic
from funnelrank.operators.segments import with_vertical
from funnelrank.operators.tuning import retune_weights
from funnelrank.operators.validation import build_holdout_population
from funnelrank.sources.outputs import OutputFolder
from funnelrank.sources.tables import read_table, scan_sessions


def vertical_weight_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    split: HoldoutSplit = DEFAULT_SPLIT,
    model: ScoreModel = FULL_MODEL,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Regress holdout purchases on the seven capped signals for each vertical, to audit the default weights."""
    population = build_holdout_population(
        scan_sessions(spark, data_dir), split, ["account_id"]
    )
    train_df = with_vertical(population, read_table(spark, data_dir, "ad_accounts"))
    return fit_logistic(train_df, "vertical", model, penalty)


def weight_retuning(
    spark: SparkSession,
    data_dir: str,
    *,
    split: HoldoutSplit = DEFAULT_SPLIT,
    model: ScoreModel = FULL_MODEL,
    output: str | None = None,
) -> DataFrame:
    """Propose integer weights that improve top-tier recall of holdout buyers. Production settings are not changed."""
    tuning_result = retune_weights(
        build_holdout_population(scan_sessions(spark, data_dir), split), model
    )
    signal_index = F.col("id")
    proposal = spark.range(len(SIGNALS), numPartitions=1).select(
        F.lit(list(SIGNALS))[signal_index].alias("feature"),
        F.lit(list(tuning_result.default_weights))[signal_index]
        .cast("long")
        .alias("default_weight"),
        F.lit(list(tuning_result.tuned_weights))[signal_index]
        .cast("long")
        .alias("tuned_weight"),
        F.lit(tuning_result.default_caught).cast("long").alias("default_caught"),
        F.lit(tuning_result.tuned_caught).cast("long").alias("tuned_caught"),
    )
    return OutputFolder(spark, output).save_report("weight_proposal", proposal)
