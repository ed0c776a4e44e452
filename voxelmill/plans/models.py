"""Model fitting jobs: first-level, second-level, group-level and resting-state analyses."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from voxelmill.functions.columns import derive_columns
from voxelmill.functions.labels import run_to_task
from voxelmill.operators import (
    clusters,
    components,
    denoising,
    design,
    event_files,
    first_level,
    higher_levels,
    nuisance,
)
from voxelmill.operators.slabs import to_voxels
from voxelmill.plans.scans import Scans
from voxelmill.protocol import (
    CLUSTER_THRESHOLD,
    RUN_KEY,
    STANDARD_TEMPLATE,
    TASK_KEY,
    TASK_RUNS,
)
from voxelmill.sinks.store import Outputs, Store, materialise
from voxelmill.sources import work_files
from voxelmill.sources.study import Study


def _fit_runs(study: Study, store: Store, prewhiten: bool) -> DataFrame:
    scans = Scans.of_tasks(study)
    with store.batch(replacing=scans.volumes) as batch:
        maps = batch.write("maps", scans.fit(prewhiten))
        batch.add("runs", first_level.fit_report(maps))
    return first_level.contrast_voxels(maps)


def first_level_glm(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the task model to every brain voxel of every task run, and compute its contrasts.

    Writes ``first_level/maps`` and ``first_level/runs``, which records why a run was skipped and which
    variables were omitted. Refitting a run overwrites all of its stored output.
    """
    return _fit_runs(
        Study(spark, data_dir),
        Outputs(spark, out_dir).store("first_level", RUN_KEY),
        prewhiten=False,
    )


def prewhitened_glm(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the task model with prewhitening to correct for each voxel's autocorrelated noise.

    Writes the same tables as ``first_level_glm``, with the autocorrelation maps, to ``prewhitened``.
    """
    return _fit_runs(
        Study(spark, data_dir),
        Outputs(spark, out_dir).store("prewhitened", RUN_KEY),
        prewhiten=True,
    )


def event_files_to_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the task model from the three-column event files in the working directories, without a trial log.

    A variable has no events if its file is missing or it has an empty marker. Writes ``maps`` and ``runs`` to
    ``event_file_models``, as in ``first_level_glm``. In that store, ``variables`` marks each variable as present, empty,
    missing or conflicting, and ``invalid_lines`` holds the lines that failed to parse.
    """
    study = Study(spark, data_dir)
    scans = Scans.of_tasks(study)
    files = study["work_files"]
    model_evs = study["model_evs"]
    lines = work_files.parse_event_files(files)
    file_statuses = event_files.file_status(
        work_files.build_event_inventory(files), model_evs, scans.lengths
    )
    with Outputs(spark, out_dir).store("event_file_models", RUN_KEY).batch(
        replacing=scans.volumes
    ) as batch:
        batch.add(
            "invalid_lines",
            lines.where("NOT is_valid").join(scans.lengths, list(RUN_KEY), "semi"),
        )
        variables = batch.write(
            "variables", file_statuses.join(scans.lengths, list(RUN_KEY), "semi")
        )
        events = lines.where("is_valid").join(
            variables.where("status = 'present'"), [*RUN_KEY, "ev_name"], "semi"
        )
        designs = design.task_designs(events, scans.lengths, model_evs)
        maps = batch.write(
            "maps", first_level.fit(scans.brain_slabs, designs, scans.nuisance)
        )
        batch.add("runs", first_level.fit_report(maps))
    return first_level.contrast_voxels(maps)


def load_or_fit_first_level_maps(study: Study, maps_from: str | None) -> DataFrame:
    """Load first-level maps from the store ``maps_from``, or fit them if it is None.

    The stores ``study_models``, ``first_level``, ``prewhitened`` and ``registration`` contain compatible maps.
    """
    if maps_from is None:
        return materialise(Scans.of_tasks(study).fit())
    return Store(study.spark, maps_from).read("maps")


def _run_second_level(
    maps: DataFrame,
    store: Store,
    combine: Callable[[DataFrame], DataFrame],
    required_runs: tuple[str, ...],
) -> DataFrame:
    with store.batch(replacing=derive_columns(maps, task=run_to_task())) as batch:
        batch.add(
            "incomplete",
            higher_levels.incomplete_tasks(first_level.fit_report(maps), required_runs),
        )
        return batch.write("maps", combine(maps))


def second_level_combined(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    maps_from: str | None = None,
) -> DataFrame:
    """Combine a session's runs of each task into one fixed-effects map per contrast.

    Writes ``combined/maps``, overwriting by session and task, and lists tasks with a missing
    fitted run in ``combined/incomplete``. The runs are fitted first unless ``maps_from`` specifies a store.
    """
    maps = load_or_fit_first_level_maps(Study(spark, data_dir), maps_from)
    store = Outputs(spark, out_dir).store("combined", TASK_KEY)
    return _run_second_level(maps, store, higher_levels.combine_runs, TASK_RUNS)


def second_level_compared(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    maps_from: str | None = None,
) -> DataFrame:
    """Compare the second run of each task with the first, voxel by voxel.

    Writes ``compared/maps``, overwriting by session and task, and lists tasks with a missing
    fitted run in ``compared/incomplete``. The runs are fitted first unless ``maps_from`` specifies a store.
    """
    maps = load_or_fit_first_level_maps(Study(spark, data_dir), maps_from)
    store = Outputs(spark, out_dir).store("compared", TASK_KEY)
    return _run_second_level(
        maps, store, higher_levels.compare_runs, higher_levels.COMPARED_RUNS
    )


def activation_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    maps_from: str | None = None,
    threshold: float = CLUSTER_THRESHOLD,
) -> DataFrame:
    """Threshold the combined maps and return their connected clusters, with size and peak.

    Writes the active voxels with their cluster labels to ``clusters/voxels``. The runs are fitted first
    unless ``maps_from`` specifies a store.
    """
    combined = higher_levels.combine_runs(
        load_or_fit_first_level_maps(Study(spark, data_dir), maps_from)
    )
    with Outputs(spark, out_dir).store("clusters").batch() as batch:
        return clusters.describe_clusters(
            batch.write("voxels", clusters.label_clusters(combined, threshold))
        )


def group_activation_map(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    maps_from: str | None = None,
) -> DataFrame:
    """Test every contrast across subjects, after resampling their maps to the standard template's grid.

    Writes ``group/maps``. The runs are fitted first unless ``maps_from`` specifies a store.
    """
    study = Study(spark, data_dir)
    grid = (
        study["std_templates"]
        .where(f"template_name = '{STANDARD_TEMPLATE}'")
        .select("nx", "ny", "nz")
        .first()
    )
    if grid is None:
        raise ValueError(f"std_templates lacks the template {STANDARD_TEMPLATE!r}")
    maps = load_or_fit_first_level_maps(study, maps_from)
    subjects = study["bold_volumes"].select("session_id", "subject_id").distinct()
    resampled = higher_levels.resample_to_grid(
        higher_levels.combine_runs(maps), maps.join(subjects, "session_id"), tuple(grid)
    )
    with Outputs(spark, out_dir).store("group").batch() as batch:
        return batch.write("maps", higher_levels.group_test(resampled))


def rest_denoise(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply nuisance regression to every brain voxel of the resting-state runs.

    Writes the denoised ``rest_denoised/images``, the ``designs`` with their ``column_ranges``, and the
    ``skipped`` runs with the reason.
    """
    scans = Scans.resting(Study(spark, data_dir))
    with Outputs(spark, out_dir).store("rest_denoised").batch() as batch:
        designs = batch.write(
            "designs", scans.nuisance.select(*nuisance.NUISANCE_COLUMNS)
        )
        batch.add("column_ranges", nuisance.column_ranges(designs))
        images = batch.write(
            "images", denoising.regress_out(scans.brain_slabs, designs)
        )
        batch.add("skipped", denoising.skipped_runs(designs, images))
    return to_voxels(images, *denoising.DENOISE_MAPS, inside="brain")


def rest_ica(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    images_from: str | None = None,
    n_components: int = components.N_COMPONENTS,
) -> DataFrame:
    """Decompose every denoised resting-state run into spatially independent components.

    Writes the maps and time courses to ``rest_ica/components``, and the runs that had too little signal or
    did not converge to ``rest_ica/unfinished``. Unless ``images_from`` specifies a ``study_models`` store, the
    runs are denoised first, and denoising failures are listed in ``rest_ica/skipped``.
    """
    scans = Scans.resting(Study(spark, data_dir))
    with Outputs(spark, out_dir).store("rest_ica").batch() as batch:
        if images_from is None:
            designs = batch.write(
                "designs", scans.nuisance.select(*nuisance.NUISANCE_COLUMNS)
            )
            denoised = batch.cache(denoising.regress_out(scans.brain_slabs, designs))
            batch.add("skipped", denoising.skipped_runs(designs, denoised))
        else:
            denoised = Store(spark, images_from).read("rest_images")
        ica_components = components.decompose(
            denoised, "brain", n_components, at_least=n_components
        )
        ica_components = batch.write("components", ica_components)
        batch.add(
            "unfinished",
            components.find_failed_decompositions(
                denoised.where("array_contains(brain, true)"), ica_components
            ),
        )
    return components.loadings(ica_components)
