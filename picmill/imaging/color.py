"""Colour statistics and resizing for RGB images."""

import math

import numpy as np


def channel_means(picture: np.ndarray) -> tuple[float, ...]:
    """Return the means of the red, green and blue channels."""
    return tuple(picture.mean(axis=(0, 1)).tolist())


def color_stats(picture: np.ndarray) -> tuple[float, ...]:
    """Return the RGB means, RGB population standard deviations and HSV means.

    HSV uses the 8-bit convention: hue is half the angle (0-179), and saturation and value are
    0-255. Per-pixel hue and saturation are rounded half up, using integer arithmetic to keep the
    rounding exact.
    """
    channels = picture.transpose(2, 0, 1).astype(np.int32, order="C").reshape(3, -1)
    red, green, blue = channels
    value = channels.max(axis=0)
    chroma = value - channels.min(axis=0)
    hue_numerator = np.where(
        value == red,
        green - blue + 6 * chroma,
        np.where(value == green, blue - red + 2 * chroma, red - green + 4 * chroma),
    )
    hue = (60 * hue_numerator + chroma) // np.maximum(2 * chroma, 1) % 180
    saturation = (510 * chroma + value) // np.maximum(2 * value, 1)
    count = len(value)
    sums = np.vstack([channels, hue, saturation, value]).sum(axis=1).tolist()
    sums_of_squares = (channels * channels).sum(axis=1).tolist()
    scaled_stddevs = (
        math.sqrt(count * sum_sq - total**2)
        for total, sum_sq in zip(sums, sums_of_squares)
    )
    return tuple(x / count for x in (*sums[:3], *scaled_stddevs, *sums[3:]))


def resize(picture: np.ndarray, size: int) -> np.ndarray:
    """Resize to ``size`` x ``size`` floats, averaging areas to downscale and repeating pixels to upscale."""
    resized = picture
    for _ in range(2):
        starts = np.arange(size) * len(resized) // size
        lengths = np.maximum(np.diff(starts, append=len(resized)), 1)
        sums = np.add.reduceat(resized, starts, axis=0, dtype=np.float64)
        resized = (sums / lengths[:, None, None]).swapaxes(0, 1)
    return resized
