"""Predict which runs will fail visual inspection, so that the likeliest failures can be reviewed first.

The model is a logistic regression on a few quality metrics. Subjects are assigned to cross-validation folds,
and each fold is scored by a model trained without its labels.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame

from voxelmill.functions.arrays import total
from voxelmill.functions.columns import derive_columns, literal, aliased_columns
from voxelmill.functions.concurrency import concurrent_actions
from voxelmill.functions.shuffles import merge_join
from voxelmill.operators.quality import filter_measured_steps
from voxelmill.protocol import RUN_KEY

N_FOLDS = 5
INTERCEPT = "intercept"

# Each feature's value for a typical run. Missing features are imputed with this baseline.
FEATURE_BASELINES = {
    "mean_fd": 0.15,
    "max_fd": 1.0,
    "percent_moving": 5.0,
    "mean_dvars": 15.0,
    "max_dvars": 30.0,
    "median_tsnr": 70.0,
    "percent_outliers": 5.0,
    "percent_noisy": 1.0,
}

_HIGHER_IS_BETTER = ("median_tsnr",)
_MOTION_THRESHOLD_MM = 0.5
_PRIOR_PRECISION = 0.3
# The bounds must be finite because Spark scales them by each feature's standard deviation, which may be 0.
_MAX_WEIGHT = 1000.0
# Weight of each of two synthetic training runs: a baseline run that passed, and one that failed with 0.7 mm mean FD.
_PRIOR_PSEUDO_COUNT = 2.0
_RUNS_PER_PARTITION = 500_000

Model = Mapping[str, float]


def build_run_features(
    outliers: DataFrame, fd: DataFrame, dvars_steps: DataFrame, median_tsnr: DataFrame
) -> DataFrame:
    """Return the ``FEATURE_BASELINES`` features for each imaged run, log-scaled so that the baseline maps to 0."""
    percent_moving_sql = f"100 * avg(int(fd > {literal(_MOTION_THRESHOLD_MM)}))"
    motion_stats = (
        filter_measured_steps(fd)
        .groupBy(*RUN_KEY)
        .agg(
            *aliased_columns(
                mean_fd="avg(fd)", max_fd="max(fd)", percent_moving=percent_moving_sql
            )
        )
    )
    dvars_columns = aliased_columns(
        mean_dvars=f"try_divide({total('steps')}, size(steps))",
        max_dvars="array_max(steps)",
    )
    runs = derive_columns(
        outliers, percent_noisy="100 * size(noise_spikes) / n_volumes"
    )
    runs = merge_join(
        runs,
        motion_stats,
        dvars_steps.select(*RUN_KEY, *dvars_columns),
        median_tsnr,
        on=RUN_KEY,
    )
    log_features = {
        name: f"round(coalesce(ln((1 + {name} / {literal(baseline)}) / 2), 0), 9)"
        for name, baseline in FEATURE_BASELINES.items()
    }
    return runs.select(*RUN_KEY, *aliased_columns(**log_features))


def with_labels(
    features: DataFrame, volumes: DataFrame, roster: DataFrame
) -> DataFrame:
    """Add the ``was_failed`` label (null for uninspected sessions) and the ``fold`` of the run's subject."""
    folds = volumes.where("t = 0").selectExpr(
        "session_id", f"int(pmod(xxhash64(subject_id), {N_FOLDS})) AS fold"
    )
    sessions = folds.distinct().join(
        roster.select("session_id", "failed_runs"), "session_id", "left"
    )
    runs = features.join(sessions, "session_id")
    return derive_columns(runs, was_failed="array_contains(failed_runs, run)").drop(
        "failed_runs"
    )


def train_models(labelled: DataFrame) -> tuple[Model, list[Model]]:
    """Fit one model on all labelled runs and one per held-out fold. The input should be materialised or cached."""
    inspected = labelled.where("was_failed IS NOT NULL")
    fold_sizes = dict(inspected.groupBy("fold").count().collect())
    n_runs = sum(fold_sizes.values())
    with concurrent_actions(labelled.sparkSession) as submit:
        final_future = submit(_fit_model, inspected, n_runs)
        training_sets = [
            (inspected.where(f"fold != {fold}"), n_runs - fold_sizes.get(fold, 0))
            for fold in range(N_FOLDS)
        ]
        fold_futures = [
            submit(_fit_model, *training_set) for training_set in training_sets
        ]
    return final_future.result(), [future.result() for future in fold_futures]


def _fit_model(inspected: DataFrame, n_runs: int) -> Model:
    """Fit a logistic regression with sign-constrained coefficients. Synthetic runs act as a prior when labels are few."""
    prior_features_sql = ", ".join(
        "double(id)" if name == "mean_fd" else "0D" for name in FEATURE_BASELINES
    )
    rows = inspected.select(
        *aliased_columns(
            measures=f"array({', '.join(FEATURE_BASELINES)})",
            label="double(was_failed)",
            weight="1D",
        )
    )
    rows = rows.union(
        inspected.sparkSession.range(2).selectExpr(
            f"array({prior_features_sql})", "id", literal(_PRIOR_PSEUDO_COUNT)
        )
    )
    # Deterministic partitioning and row order make the sums, and therefore the fit, reproducible.
    rows = rows.repartition(
        n_runs // _RUNS_PER_PARTITION + 1, "measures"
    ).sortWithinPartitions(*rows.columns)
    penalty = _PRIOR_PRECISION / (n_runs + 2 * _PRIOR_PSEUDO_COUNT)
    bounds = [
        (-_MAX_WEIGHT, 0.0) if name in _HIGHER_IS_BETTER else (0.0, _MAX_WEIGHT)
        for name in FEATURE_BASELINES
    ]
    lower, upper = (
        Matrices.dense(1, len(FEATURE_BASELINES), values) for values in zip(*bounds)
    )
    estimator = LogisticRegression(
        regParam=penalty,
        standardization=False,
        weightCol="weight",
        tol=1e-4,
        lowerBoundsOnCoefficients=lower,
        upperBoundsOnCoefficients=upper,
    )
    model = estimator.fit(rows.withColumn("features", array_to_vector("measures")))
    return {
        INTERCEPT: model.intercept,
        **dict(zip(FEATURE_BASELINES, model.coefficients.toArray().tolist())),
    }


def _fail_probability_sql(model: Model) -> str:
    log_odds = " + ".join(
        [
            literal(model[INTERCEPT]),
            *(f"{literal(model[name])} * {name}" for name in FEATURE_BASELINES),
        ]
    )
    return f"round(1 / (1 + exp(-({log_odds}))), 6)"


def score(features: DataFrame, model: Model) -> DataFrame:
    """Add ``fail_score``, the predicted probability of rejection, to the output of ``build_run_features``."""
    return derive_columns(features, fail_score=_fail_probability_sql(model))


def score_held_out(labelled: DataFrame, fold_models: list[Model]) -> DataFrame:
    """Add an out-of-fold ``fail_score``, using the model trained without the run's fold."""
    when_clauses = " ".join(
        f"WHEN {fold} THEN {_fail_probability_sql(model)}"
        for fold, model in enumerate(fold_models)
    )
    return derive_columns(labelled, fail_score=f"CASE fold {when_clauses} END")


def evaluate_auc(scored: DataFrame) -> DataFrame:
    """Compute the area under the ROC curve per fold and overall. The overall row has a null ``fold``.

    Scores are first grouped into 10,001 bins, so the cumulative sum's window stays bounded at any study size.
    """
    predictions = scored.where("was_failed IS NOT NULL").selectExpr(
        "explode(array(fold, NULL)) AS fold",
        "was_failed",
        "round(fail_score, 4) AS step",
    )
    counts = aliased_columns(
        failed="count_if(was_failed)", passed="count_if(NOT was_failed)"
    )
    score_bins = predictions.groupBy("fold", "step").agg(*counts)
    score_bins = derive_columns(
        score_bins,
        passed_below="sum(passed) OVER (PARTITION BY fold ORDER BY step) - passed / 2",
    )
    metrics = aliased_columns(
        n_failed="sum(failed)",
        n_passed="sum(passed)",
        auc="try_divide(sum(failed * passed_below), double(sum(failed)) * sum(passed))",
    )
    return score_bins.groupBy("fold").agg(*metrics)
