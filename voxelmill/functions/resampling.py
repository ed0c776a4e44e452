"""Interpolation and resampling of 3-D images. Images are indexed [z, y, x]; points are column vectors (x, y, z)."""

from functools import lru_cache

import numpy as np


@lru_cache(maxsize=4)
def grid_points(shape: tuple[int, ...]) -> np.ndarray:
    """Return the coordinates of all voxels in flattened image order. The result is cached per shape and read-only."""
    points = np.indices(shape, dtype=float)[::-1].reshape(3, -1).copy()
    points.flags.writeable = False
    return points


def gradients(image: np.ndarray) -> np.ndarray:
    """Return the gradient along x, y and z at every voxel: one-sided at the edges, and 0 along an axis of length 1."""
    derivatives = np.zeros((3, *image.shape), np.result_type(image, 1.0))
    for axis, component in zip((2, 1, 0), derivatives):
        if image.shape[axis] > 1:
            values = image.swapaxes(0, axis)
            derivative = component.swapaxes(0, axis)
            derivative[0], derivative[-1] = (
                values[1] - values[0],
                values[-1] - values[-2],
            )
            derivative[1:-1] = (values[2:] - values[:-2]) / 2
    return derivatives.reshape(3, -1)


def curvatures(image: np.ndarray) -> np.ndarray:
    """Return the second difference along x, y and z at every voxel, using edge padding."""
    second_diffs = [
        np.diff(image, 2, axis, image.take([0], axis), image.take([-1], axis))
        for axis in (2, 1, 0)
    ]
    return np.reshape(second_diffs, (3, -1))


def blur(images: np.ndarray) -> np.ndarray:
    """Smooth the last three axes with a [1, 2, 1] binomial filter, using edge padding."""
    for axis in (-3, -2, -1):
        images = (
            images
            + np.diff(images, 2, axis, images.take([0], axis), images.take([-1], axis))
            / 4
        )
    return images


def interpolate(images: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Trilinearly interpolate each image in a stack at its own points. Out-of-bounds points are clamped to the edge."""
    nz, ny, nx = images.shape[1:]
    flat_values = images.reshape(-1).astype(np.result_type(images, points), copy=False)
    corner_indices, offsets, fractions = np.zeros(points[:, 0].shape, np.int32), [0], []
    for axis, (size, stride) in enumerate(((nx, 1), (ny, nx), (nz, nx * ny))):
        if size > 1:
            position = points[:, axis].clip(0, size - 1)
            lower_index = np.floor(position).clip(0, size - 2)
            corner_indices += lower_index.astype(np.int32) * stride
            offsets += [offset + stride for offset in offsets]
            fractions.append(position - lower_index)
    corner_indices = (
        corner_indices + np.arange(0, flat_values.size, nz * ny * nx)[:, None]
    )
    values = [flat_values[offset:].take(corner_indices) for offset in offsets]
    for fraction in fractions:
        for low, high in zip(values[::2], values[1::2]):
            high -= low
            high *= fraction
            high += low
        values = values[1::2]
    return values[0]


def warp(images: np.ndarray, affine: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
    """Resample a stack of images onto a new grid with zero padding. ``affine`` maps output voxels to input voxels."""
    padded = np.zeros((len(images), *np.add(images.shape[1:], 2)))
    padded[:, 1:-1, 1:-1, 1:-1] = images
    points = affine[:3, :3] @ grid_points(shape) + affine[:3, 3:] + 1
    return interpolate(padded, points[None]).reshape(len(images), *shape)
