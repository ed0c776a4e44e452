"""Rigid-body motion estimation and correction of 3-D images against a target image.

A *pose* is a rotation vector about the centre of the grid, in radians, followed by a translation in millimetres.
"""

import numpy as np

from voxelmill.functions.cross_products import CrossProducts
from voxelmill.functions.resampling import (
    blur,
    curvatures,
    gradients,
    grid_points,
    interpolate,
)
from voxelmill.protocol import HEAD_RADIUS_MM

_MAX_ITERATIONS = 40
_ROUGH_STEP_MM, _FINE_STEP_MM = 0.3, 0.02
# A voxel's weight is halved when its residual is this multiple of the mean absolute residual.
_OUTLIER_THRESHOLD = 4.0
# Voxels below this fraction of the maximum intensity are background.
_BACKGROUND_THRESHOLD = 0.05
# Pairwise regressor products are precomputed only if they fit in this many elements.
_MAX_PRODUCTS = 1 << 19

_MM_PER_UNIT = np.repeat([HEAD_RADIUS_MM, 1], 3)
# Multiplying a vector by this gives its flattened skew-symmetric cross-product matrix.
_CROSS = np.cross(np.eye(3), np.eye(3)[:, None, :]).reshape(3, 9)


def estimate_poses(images: np.ndarray, target: np.ndarray, voxel_mm: float) -> dict:
    """Return each image's pose, a ``converged`` flag, and its RMS residual before and after registration.

    A coarse pass on blurred images captures large movements first. All-zero slices and points outside the grid get
    zero weight. An image keeps the identity pose if the estimated pose does not improve its fit.
    """
    # Clip intensities before estimating poses, since a single saturated voxel would dominate the fit.
    max_intensity = np.float32(
        1.25 * np.quantile(target[target >= target.mean()], 0.98, method="lower")
    )
    slice_has_data = images.any(axis=(2, 3))
    images = np.minimum(_remove_slice_offsets(images, target), max_intensity)
    target = np.minimum(target, max_intensity)
    imputed = np.where(slice_has_data[:, :, None, None], images, target)
    grid = _Grid(target.shape, voxel_mm)
    identity_poses = np.zeros((len(images), 6))
    blurred = blur(imputed)
    coarse_fit = _PoseFit(blur(target), grid)
    fine_fit = _PoseFit(target, grid)
    slice_masks = np.zeros((len(images), len(target) + 2, 1, 1), np.float32)
    slice_masks[:, 1:-1, 0, 0] = slice_has_data

    identity_sample = fine_fit.sample(imputed, slice_masks, identity_poses[:1])
    rms_before = fine_fit.misfit(*identity_sample)
    poses, _ = coarse_fit.search(
        blurred,
        slice_masks,
        identity_poses,
        coarse_fit.sample(blurred, slice_masks, identity_poses[:1]),
        _ROUGH_STEP_MM,
    )
    values, weights = fine_fit.sample(imputed, slice_masks, poses)
    rejected = fine_fit.misfit(values, weights) >= rms_before
    poses[rejected], values[rejected], weights[rejected] = (
        0,
        identity_sample[0][rejected],
        identity_sample[1][rejected],
    )
    poses, converged = fine_fit.search(
        imputed, slice_masks, poses, (values, weights), _FINE_STEP_MM
    )
    rms_after = fine_fit.misfit(*fine_fit.sample(imputed, slice_masks, poses))
    poses[rms_after >= rms_before] = 0
    return {
        "poses": poses,
        "converged": converged,
        "rms_before": rms_before,
        "rms_after": np.minimum(rms_after, rms_before),
    }


def realign_images(
    images: np.ndarray, poses: np.ndarray, voxel_mm: float
) -> np.ndarray:
    """Resample each image to correct the head motion given by its pose, and return the flattened images."""
    return interpolate(images, _Grid(images.shape[1:], voxel_mm).moved(poses))


def _remove_slice_offsets(images: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Subtract slice-wide intensity offsets caused by scanner spikes, estimated at the target's background voxels."""
    corrected = images.copy()
    for z, dark_mask in enumerate(blur(target) < _BACKGROUND_THRESHOLD * target.max()):
        # If the scanner zeroed the background, the few remaining dim voxels are the edge of the head and move with it.
        background = dark_mask & (target[z] > 0)
        if background.sum() > dark_mask.sum() / 3:
            corrected[:, z] -= np.median(
                images[:, z, background] - target[z, background], axis=1
            )[:, None, None]
    return corrected


class _Grid:
    """A voxel coordinate grid that can be transformed by rigid-body poses."""

    def __init__(self, shape: tuple[int, ...], voxel_mm: float):
        points = grid_points(shape)
        self.voxel_mm = voxel_mm
        self._centre = points.mean(axis=1, keepdims=True)
        self.levers = points - self._centre
        self._homogeneous = np.vstack([self.levers, np.ones(points.shape[1])])

    def moved(self, poses: np.ndarray) -> np.ndarray:
        """Return the transformed points for each pose. The memory layout is axis-major to match the access pattern."""
        affines = np.empty((3, len(poses), 4))
        affines[:, :, :3] = _rotation_matrices(poses[:, :3]).swapaxes(0, 1)
        affines[:, :, 3] = self._centre + poses[:, 3:].T / self.voxel_mm
        return (
            (affines.reshape(-1, 4) @ self._homogeneous)
            .astype(np.float32)
            .reshape(3, len(poses), -1)
            .swapaxes(0, 1)
        )


class _Regression:
    """Batched weighted least squares with shared ``regressors`` and separate weights for each row of values."""

    def __init__(self, regressors: np.ndarray):
        self._effects, self._products = regressors, None
        if len(regressors) * regressors.size <= 2 * _MAX_PRODUCTS:
            self._products = CrossProducts(regressors)

    def solve(self, values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the regression coefficients for each row."""
        regressors = self._effects
        n_regressors = len(self._effects)
        if self._products is None:
            gram = ((regressors * weights[:, None, :]) @ regressors.T).reshape(
                len(weights), -1
            )
        else:
            gram = self._products.weighted(weights)
        diagonal = gram[:, :: n_regressors + 1]
        diagonal += 1e-9 * diagonal.sum(axis=1, keepdims=True) + 1e-12
        return np.linalg.solve(
            gram.reshape(-1, n_regressors, n_regressors),
            ((values * weights) @ regressors.T)[..., None],
        )[..., 0]

    def errors(self, values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the residuals of the fit."""
        return values - self.solve(values, weights) @ self._effects


class _PoseFit:
    """Weighted least-squares registration of a batch of images to one target.

    ``slice_masks`` are images with one voxel per slice, padded by one at each end: 1 for acquired slices, otherwise 0.
    """

    def __init__(self, target: np.ndarray, grid: _Grid):
        spatial_gradients = gradients(target)
        rotation_jacobian = np.cross(grid.levers, spatial_gradients, axis=0)
        # Model intensity scaling and per-axis interpolation blur so that they are not mistaken for motion.
        nuisance_regressors = np.vstack(
            [target.ravel(), curvatures(target)], dtype=float
        )
        self._appearance = _Regression(nuisance_regressors)
        self._effects = _Regression(
            np.vstack(
                [
                    rotation_jacobian / HEAD_RADIUS_MM,
                    spatial_gradients / grid.voxel_mm,
                    nuisance_regressors,
                ]
            )
        )
        self._in_target = np.repeat(target.any(axis=(1, 2)), target[0].size).astype(
            np.float32
        )
        self._grid = grid

    def search(
        self,
        images: np.ndarray,
        slice_masks: np.ndarray,
        start: np.ndarray,
        initial_sample: tuple,
        tolerance_mm: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run Gauss-Newton iterations from the ``start`` poses and their sample, downweighting outlier voxels."""
        poses, active, (values, weights) = (
            start.copy(),
            np.arange(len(images)),
            initial_sample,
        )
        max_step_mm = 2 * self._grid.voxel_mm
        converged = np.ones(len(images), bool)
        for iteration in range(_MAX_ITERATIONS):
            if iteration:
                values, weights = self.sample(
                    images[active], slice_masks[active], poses[active]
                )
            abs_residuals = np.abs(self._effects.errors(values, weights))
            residual_scale = _weighted_mean(abs_residuals, weights)[:, None] + 1e-6
            coefficients = self._effects.solve(
                values,
                weights
                / (
                    1 + np.square(abs_residuals / (_OUTLIER_THRESHOLD * residual_scale))
                ),
            )
            steps_mm = coefficients[:, :6] / np.maximum(coefficients[:, 6:7], 0.1)
            # Damp later steps, since full steps can oscillate on coarse grids.
            steps_mm = steps_mm.clip(-max_step_mm, max_step_mm) / (1 + iteration / 5)
            poses[active] -= steps_mm / _MM_PER_UNIT
            active = active[np.abs(steps_mm).sum(axis=1) >= tolerance_mm]
            if not len(active):
                break
        converged[active] = False
        return poses, converged

    def misfit(self, values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted RMS residual of a ``sample`` after regressing out intensity scaling and blur."""
        return np.sqrt(
            _weighted_mean(np.square(self._appearance.errors(values, weights)), weights)
        )

    def sample(
        self, images: np.ndarray, slice_masks: np.ndarray, poses: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return resampled values and their weights, using either one pose per image or a single shared pose."""
        points = self._grid.moved(poses)
        weights = interpolate(slice_masks, points + 1)
        is_fractional = (weights != 0) & (weights != 1)
        weights[is_fractional] **= 4
        return interpolate(images, points), weights * self._in_target


def _weighted_mean(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (values * weights).sum(axis=1) / np.maximum(weights.sum(axis=1), 1e-9)


def _rotation_matrices(vectors: np.ndarray) -> np.ndarray:
    """Convert rotation vectors to rotation matrices using Rodrigues' formula."""
    angles = np.maximum(np.sqrt(np.square(vectors).sum(axis=1)), 1e-20)[:, None, None]
    skew = (vectors @ _CROSS).reshape(-1, 3, 3)
    return (
        np.eye(3)
        + np.sin(angles) / angles * skew
        + 2 * np.square(np.sin(angles / 2) / angles) * (skew @ skew)
    )
