"""Predict the probability that an inactive state becomes active at a device's next reading.

One logistic regression per state is trained on the state's history on that device and on the
measurements in the current reading.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    expr,
    isnotnull,
    lit,
    log,
    log1p,
    stddev_pop,
    when,
)

from fleetring.functions.times import SECONDS_PER_HOUR, seconds_between
from fleetring.models.regression import Loss, clamp, fit_by_group, linear_score
from fleetring.operators.status import DEVICE_STATE_KEY
from fleetring.scale.blocks import Blocks
from fleetring.scale.joins import broadcast_if_small
from fleetring.scale.scans import (
    next_value,
    last_seen,
    previous,
    running_aggregate,
    scan,
)

CONDITION_COLUMNS = ["temp_c", "rh", "pm25", "co2", "vbat"]
# Each device's onset rate is smoothed with a prior of this many onsets in this many trials.
PRIOR_ONSETS = 0.5
PRIOR_TRIALS = 30
N_ITERATIONS = 4


def build_onset_examples(
    flags: DataFrame, wide_readings: DataFrame, blocks: Blocks
) -> DataFrame:
    """Build one example per inactive flag, with point-in-time features and the next flag as the ``label``."""
    scan_args = (DEVICE_STATE_KEY, ["ts"], blocks)
    with_lag_lead = scan(
        flags.select(*DEVICE_STATE_KEY, "ts", "active"),
        *scan_args,
        was=previous("active"),
        previous_ts=previous("ts"),
        last_active_ts=last_seen(when(col("active") == 1, col("ts"))),
        label=next_value("active"),
        label_ts=next_value("ts"),
    )
    with_counts = scan(
        with_lag_lead,
        *scan_args,
        n_chances=running_aggregate(F.sum, expr("if(was = 0, 1, 0)")),
        n_onsets=running_aggregate(F.sum, expr("if(was = 0 AND active = 1, 1, 0)")),
    )
    examples = with_counts.filter("active = 0").select(
        *DEVICE_STATE_KEY,
        "ts",
        "label",
        "label_ts",
        "was",
        ((col("n_onsets") + PRIOR_ONSETS) / (col("n_chances") + PRIOR_TRIALS)).alias(
            "own_rate"
        ),
        seconds_between("last_active_ts", "ts").alias("quiet_s"),
        log1p(seconds_between("previous_ts", "ts")).alias("log_gap"),
    )
    return examples.join(
        wide_readings.select("devname", "ts", *CONDITION_COLUMNS),
        ["devname", "ts"],
        "left",
    )


def fit_onset(examples: DataFrame) -> DataFrame:
    """Fit one model per state, returning its base log-odds, feature scaling statistics and coefficients."""
    labelled = examples.filter(isnotnull("label"))
    group_stats = labelled.groupBy("state").agg(
        expr("ln((sum(label) + 0.5D) / (sum(1 - label) + 0.5D))").alias(
            "base_log_odds"
        ),
        avg(log("own_rate")).alias("usual_log_rate"),
        *(avg(name).alias(f"{name}_mean") for name in ["log_gap", *CONDITION_COLUMNS]),
        *(
            stddev_pop(name).alias(f"{name}_spread")
            for name in ["log_gap", *CONDITION_COLUMNS]
        ),
    )
    risk = _onset_probability(col("score"))
    loss = Loss(
        pull=col("label") - risk, weight=risk * (1 - risk), ridge=5, max_step=1.5
    )
    return fit_by_group(
        labelled, group_stats, ["state"], _feature_columns(), loss, N_ITERATIONS
    )


def score_onset(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``risk``. States not seen in training fall back to the device's own onset rate."""
    risk = coalesce(_onset_probability(linear_score(_feature_columns())), "own_rate")
    joined = examples.join(broadcast_if_small(model), "state", "left")
    return joined.select(*DEVICE_STATE_KEY, "ts", "label", risk.alias("risk"))


def _onset_probability(score: Column) -> Column:
    return 1 / (1 + exp(-col("base_log_odds") - score))


def _feature_columns() -> dict[str, Column]:
    def standardize(name: str) -> Column:
        return clamp(
            expr(f"coalesce(try_divide({name} - {name}_mean, {name}_spread), 0)"), -3, 3
        )

    return {
        "intercept": lit(1.0),
        "own_rate": log("own_rate") - col("usual_log_rate"),
        "just_ended": coalesce("was", lit(0)),
        "recently_active": coalesce(exp(-col("quiet_s") / SECONDS_PER_HOUR), lit(0.0)),
        **{name: standardize(name) for name in ["log_gap", *CONDITION_COLUMNS]},
    }
