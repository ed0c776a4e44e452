"""Behavioural scores: response rate, reaction time and accuracy."""

from pyspark.sql import DataFrame

from voxelmill.functions.columns import derive_columns, lookup, aliased_columns
from voxelmill.operators.event_rules import (
    GO_LOAD,
    IS_GNG_TRIAL,
    IS_RECALL_TRIAL,
    RECALL_TYPE,
)
from voxelmill.operators.trials import LINE_KEY, run_column_sql, get_task_run_trials
from voxelmill.protocol import RUN_KEY

# Block names and stimulus labels for the recall test taken outside the scanner.
MEMORY_BLOCKS = {"ExtinctionRecallMemory1": 1, "ExtinctionRecallMemory2": 2}
MEMORY_STIMULI = {"CSPlus_Memory": "CSPlus", "CSMinus_Memory": "CSMinus"}


def _recall_trials(trials: DataFrame) -> DataFrame:
    columns = aliased_columns(
        trial_type=RECALL_TYPE,
        rt=run_column_sql("threat_resp_rt"),
        rating="threat_rating",
    )
    return (
        get_task_run_trials(trials)
        .where(IS_RECALL_TRIAL)
        .select(*LINE_KEY, "subject_id", "run", *columns)
        .distinct()
    )


def recall_scores(trials: DataFrame) -> DataFrame:
    """Compute response rate, mean threat rating and mean reaction time per run and stimulus."""
    scores = aliased_columns(
        n_trials="count(*)",
        percent_response="100 * count_if(rt > 0) / count(*)",
        mean_rating="avg(rating)",
        mean_rt_ms="avg(rt) FILTER (WHERE rt > 0)",
    )
    return _recall_trials(trials).groupBy(*RUN_KEY, "trial_type").agg(*scores)


def memory_scores(trials: DataFrame) -> DataFrame:
    """Compute response rate, accuracy and mean reaction time of correct responses for the memory test."""
    columns = aliased_columns(
        run_no=lookup("procedure_block", MEMORY_BLOCKS),
        trial_type=lookup("stimulus_trial", MEMORY_STIMULI),
        rt="memory_resp_rt",
        accuracy="memory_resp_acc",
    )
    responses = (
        trials.select(*LINE_KEY, *columns)
        .where("run_no IS NOT NULL AND trial_type IS NOT NULL")
        .distinct()
    )
    scores = aliased_columns(
        n_trials="count(*)",
        percent_response="100 * count_if(rt > 0) / count(*)",
        percent_correct="100 * avg(accuracy)",
        mean_correct_rt_ms="avg(rt) FILTER (WHERE accuracy = 1)",
    )
    return responses.groupBy("session_id", "run_no", "trial_type").agg(*scores)


def gng_scores(trials: DataFrame) -> DataFrame:
    """Compute accuracy, response rate and reaction time per session, load and cue across all go/no-go runs."""
    columns = aliased_columns(
        go_load=GO_LOAD,
        cue="condition_log_level5",
        rt="gng_cue_rt",
        pressed="gng_cue_rt > 0 OR jittered_iti_rt > 0",
    )
    responses = (
        get_task_run_trials(trials)
        .where(IS_GNG_TRIAL)
        .select(*LINE_KEY, "gng_acc", *columns)
        .distinct()
    )
    scores = aliased_columns(
        n_trials="count(*)",
        percent_correct="100 * avg(gng_acc)",
        percent_response="100 * count_if(pressed) / count(*)",
        mean_correct_rt_ms="avg(rt) FILTER (WHERE gng_acc = 1 AND rt > 0)",
    )
    return responses.groupBy("session_id", "go_load", "cue").agg(*scores)


def subject_ratings(trials: DataFrame) -> DataFrame:
    """Compute each subject's mean ratings of the two stimuli, their difference, and the cohort's mean difference."""
    scores = aliased_columns(
        n_sessions="count(DISTINCT session_id)",
        n_ratings="count(*)",
        mean_plus="avg(if(trial_type = 'CSPlus', rating, NULL))",
        mean_minus="avg(if(trial_type = 'CSMinus', rating, NULL))",
    )
    subjects = (
        _recall_trials(trials)
        .where("rating IS NOT NULL")
        .groupBy("subject_id")
        .agg(*scores)
    )
    gaps = derive_columns(subjects, rating_gap="mean_plus - mean_minus")
    return gaps.withColumn("cohort_gap", gaps.selectExpr("avg(rating_gap)").scalar())
