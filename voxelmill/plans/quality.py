"""Quality assurance (QA) reporting jobs for runs, sessions and the cohort."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from voxelmill.operators import (
    anatomy,
    bookkeeping,
    event_files,
    motion,
    quality,
    segmentation,
    triage,
    voxel_maps,
)
from voxelmill.plans.scans import Scans
from voxelmill.protocol import RUN_KEY, SESSION_KEY
from voxelmill.sinks.store import Outputs
from voxelmill.sources.scan_headers import PARAMETERS
from voxelmill.sources.study import Study

_SUMMARY_PARAMETERS = (
    "n_dynamics",
    "repetition_ms",
    "echo_time",
    "flip_angle",
    "orientation",
)


def qa_run_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each run's QA report: scan parameters, settings, motion and outliers.

    Upserts the reports into ``qa_report/runs`` by run, with all eighteen scan parameters. The
    returned DataFrame keeps the five parameters that are checked most often.
    """
    study = Study(spark, data_dir)
    scans = Scans(study)
    motion_stats = motion.displacement_statistics(motion.displacement(scans.motion))
    with Outputs(spark, out_dir).store("qa_report", RUN_KEY).batch(
        replacing=scans.volumes
    ) as batch:
        report = batch.write(
            "runs",
            quality.run_report(scans.outliers, motion_stats, study["scan_headers"]),
        )
    leading_columns = [*RUN_KEY, "n_volumes", "header_file_id", *_SUMMARY_PARAMETERS]
    return report.select(
        *leading_columns,
        *(
            name
            for name in report.columns
            if name not in (*leading_columns, *PARAMETERS)
        )
    )


def structural_qa_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each structural scan's QA report: skull stripping, tissue fractions and warps.

    Upserts the reports into ``structural_report/sessions`` by session.
    """
    study = Study(spark, data_dir)
    images = study["anat_images"]
    report = quality.structural_report(
        images,
        study["scan_headers"],
        anatomy.mask_agreement(images),
        segmentation.explode_segmented_voxels(segmentation.segment_tissues(images)),
        anatomy.template_similarity(images, study["std_templates"]),
    )
    with Outputs(spark, out_dir).store("structural_report", SESSION_KEY).batch(
        replacing=images
    ) as batch:
        return batch.write("sessions", report)


def session_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each scheduled session's runs have all required model inputs, and list the incomplete runs."""
    study = Study(spark, data_dir)
    scans = Scans(study)
    sessions = study["scan_sessions"]
    variables = event_files.variable_status(scans.events, sessions, study["model_evs"])
    return bookkeeping.session_completeness(
        sessions, scans.nuisance, scans.masks, variables
    )


def cohort_qa_outliers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find runs with unusually high motion or a low signal-to-noise ratio for their site and task.

    Writes both metrics for every run to ``cohort_qa/measures`` and their thresholds to ``cohort_qa/limits``.
    """
    study = Study(spark, data_dir)
    scans = Scans(study)
    sessions = study["scan_sessions"]
    metrics = quality.run_measures(
        scans.lengths,
        sessions,
        scans.fd,
        voxel_maps.compute_median_tsnr(scans.brain_slabs),
    )
    with Outputs(spark, out_dir).store("cohort_qa").batch() as batch:
        metrics = batch.write("measures", metrics)
        return quality.cohort_outliers(
            metrics, batch.write("limits", quality.peer_limits(metrics))
        )


def subject_motion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each subject's head motion across visits."""
    study = Study(spark, data_dir)
    return quality.motion_history(Scans(study).fd, study["scan_sessions"])


def approx_motion_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cohort's percentiles of framewise displacement per task, to set thresholds from the data."""
    runs = motion.by_run(Study(spark, data_dir)["motion_params"], keep=["subject_id"])
    return quality.motion_norms(
        motion.framewise_displacement(runs, keep=["subject_id"])
    )


def _build_run_features(scans: Scans) -> DataFrame:
    return triage.build_run_features(
        scans.outliers,
        scans.fd,
        scans.dvars_steps,
        voxel_maps.compute_median_tsnr(scans.brain_slabs),
    )


def run_quality_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a classifier to predict visual inspection failures, and score each run with its subject held out.

    Writes the features to ``run_triage/features``, the model trained on all labels to ``run_triage/model``
    and the ROC AUC on held-out subjects to ``run_triage/held_out_quality``.
    """
    study = Study(spark, data_dir)
    scans = Scans(study)
    with Outputs(spark, out_dir).store("run_triage").batch() as batch:
        labelled = triage.with_labels(
            _build_run_features(scans), scans.volumes, study["scan_sessions"]
        )
        labelled = batch.write("features", labelled)
        model, held_out_models = triage.train_models(labelled)
        scored = triage.score_held_out(labelled, held_out_models)
        batch.add("model", spark.createDataFrame(pa.Table.from_pylist([model])))
        batch.add("held_out_quality", triage.evaluate_auc(scored))
    return scored.select(*RUN_KEY, "was_failed", "fail_score")


def score_new_runs(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Score runs with the model that ``run_quality_classifier`` saved in ``out_dir``."""
    model = Outputs(spark, out_dir).store("run_triage").read("model").first().asDict()
    return triage.score(
        _build_run_features(Scans(Study(spark, data_dir))), model
    ).select(*RUN_KEY, "fail_score")
