"""Composition of the image operators into derived DataFrames. Entry point for all imaging jobs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from voxelmill.operators import (
    design,
    events,
    first_level,
    intensity,
    motion,
    nuisance,
    outliers,
    preparation,
    regions,
    slabs,
)
from voxelmill.protocol import REST, RUN_KEY
from voxelmill.sources import work_files
from voxelmill.sources.study import Study

MASKS = ("brain", *regions.TISSUES)

# Mask modes for intensity metrics: high-intensity voxels, the supplied brain mask, or high-intensity voxels within it.
METRIC_MASKS = ("automatic", "supplied", "both")


@dataclass(frozen=True)
class Scans:
    """Lazily derived DataFrames for a study's runs. They share one slab query plan, so its shuffle is reused.

    ``condition`` (a SQL predicate on ``run``) and ``among`` (a DataFrame of run keys) filter all image inputs.
    ``skip_broken`` is passed to ``to_slabs``. ``n_dummies`` drops that many time points from the start
    of the image and motion series; events and noise components are not shifted.
    """

    study: Study
    condition: str = "true"
    among: DataFrame | None = None
    skip_broken: bool = False
    n_dummies: int = 0

    @classmethod
    def resting(cls, study: Study) -> "Scans":
        """Create an instance filtered to resting-state runs."""
        return cls(study, f"run = '{REST}'")

    @classmethod
    def of_tasks(cls, study: Study) -> "Scans":
        """Create an instance filtered to task runs."""
        return cls(study, f"run != '{REST}'")

    def _narrow(self, df: DataFrame) -> DataFrame:
        # Filter nulls up front: joins would infer these filters on only some plan branches, preventing shuffle reuse.
        df = df.where(
            f"session_id IS NOT NULL AND run IS NOT NULL AND ({self.condition})"
        )
        return df if self.among is None else df.join(self.among, list(RUN_KEY), "semi")

    def _without_dummies(self, series_df: DataFrame) -> DataFrame:
        return (
            slabs.select_time_range(series_df, self.n_dummies)
            if self.n_dummies
            else series_df
        )

    @cached_property
    def volumes(self) -> DataFrame:
        """The functional volumes."""
        return self._without_dummies(self._narrow(self.study["bold_volumes"]))

    @cached_property
    def masks(self) -> DataFrame:
        """The supplied masks."""
        return self._narrow(self.study["run_masks"])

    @cached_property
    def motion(self) -> DataFrame:
        """The motion estimates, one row per run."""
        return motion.by_run(
            self._without_dummies(self._narrow(self.study["motion_params"]))
        )

    @cached_property
    def noise_files(self) -> DataFrame:
        """The noise component time-course files."""
        return self._narrow(
            work_files.filter_noise_component_files(self.study["work_files"])
        )

    @cached_property
    def lengths(self) -> DataFrame:
        """The size of each run."""
        return slabs.compute_run_lengths(self.volumes)

    @cached_property
    def slabs(self) -> DataFrame:
        """The images split into slabs."""
        return slabs.to_slabs(self.volumes, skip_broken=self.skip_broken)

    @cached_property
    def brain_slabs(self) -> DataFrame:
        """The slabs joined with their brain mask."""
        return slabs.with_masks(self.slabs, self.masks, "brain")

    @cached_property
    def halo_slabs(self) -> DataFrame:
        """Slabs with one neighbouring slice on either side."""
        return slabs.to_slabs(self.volumes, 1, self.skip_broken)

    def with_all_masks(self, slabs_df: DataFrame) -> DataFrame:
        """Join slabs with their brain, CSF and white-matter masks."""
        return slabs.with_masks(slabs_df, self.masks, *MASKS)

    def for_metric(self, mask_mode: str) -> tuple[DataFrame, bool]:
        """Return the slabs for a ``METRIC_MASKS`` mode and whether to restrict their mask to high-intensity voxels."""
        if mask_mode not in METRIC_MASKS:
            raise ValueError(
                f"the mask must be one of {', '.join(METRIC_MASKS)}, not {mask_mode!r}"
            )
        return (
            self.slabs if mask_mode == "automatic" else self.brain_slabs
        ), mask_mode != "supplied"

    @cached_property
    def fd(self) -> DataFrame:
        """Framewise displacement per volume, with outlier flags."""
        return motion.framewise_displacement(self.motion)

    @cached_property
    def dvars_steps(self) -> DataFrame:
        """DVARS, one row per run."""
        return intensity.dvars(self.brain_slabs)

    @cached_property
    def dvars(self) -> DataFrame:
        """DVARS per volume, with outlier flags."""
        return outliers.flag_steps(self.dvars_steps, "dvars")

    @cached_property
    def noise_spikes(self) -> DataFrame:
        """The volumes at which a noise component spikes."""
        return outliers.component_spikes(
            work_files.parse_noise_components(self.noise_files)
        )

    @cached_property
    def flags(self) -> DataFrame:
        """Outlier flags from DVARS, framewise displacement and noise spikes."""
        return outliers.flags_by_source(self.dvars, self.fd, self.noise_spikes)

    @cached_property
    def outliers(self) -> DataFrame:
        """The outlier lists for each run with image data."""
        return outliers.run_outliers(self.lengths, self.flags)

    @cached_property
    def tissue_means(self) -> DataFrame:
        """The mean CSF and white-matter time series for each run."""
        return regions.tissue_means(
            slabs.with_masks(self.slabs, self.masks, *regions.TISSUES)
        )

    @cached_property
    def nuisance(self) -> DataFrame:
        """The nuisance regressors for each run with image data."""
        return self.nuisance_from(
            preparation.run_signals(
                preparation.measure_slabs(self.with_all_masks(self.slabs))
            )
        )

    def nuisance_from(self, signals_df: DataFrame) -> DataFrame:
        """Build nuisance regressors using the ``run_signals`` (DVARS, tissue series) of measured or prepared slabs."""
        dvars_df = outliers.flag_steps(signals_df.where("steps IS NOT NULL"), "dvars")
        outliers_df = outliers.run_outliers(
            self.lengths, outliers.flags_by_source(dvars_df, self.fd, self.noise_spikes)
        )
        return nuisance.assemble_nuisance(
            outliers_df, signals_df.drop("steps"), self.motion
        )

    @cached_property
    def events(self) -> DataFrame:
        """The event table for the whole study."""
        return events.extract_events(self.study["trial_log"])

    @cached_property
    def task_designs(self) -> DataFrame:
        """The task regressors for runs with image data whose session has a trial log."""
        designs_df = design.task_designs(
            self.events, self.lengths, self.study["model_evs"]
        )
        return designs_df.join(
            self.study["trial_log"].select("session_id").distinct(),
            "session_id",
            "semi",
        )

    def fit(self, prewhiten: bool = False) -> DataFrame:
        """Fit the first-level model to the original images and return its maps."""
        return first_level.fit(
            self.brain_slabs, self.task_designs, self.nuisance, prewhiten
        )
