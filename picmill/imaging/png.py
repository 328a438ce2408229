"""Convert between PNG and height x width x RGB arrays, following the PNG specification."""

import functools
import struct
import zlib

import numpy as np
from numpy.lib.stride_tricks import as_strided

SIGNATURE = b"\x89PNG\r\n\x1a\n"
_GREY = 0
_RGB = 2
_PALETTE = 3
_GREY_ALPHA = 4
_RGBA = 6
_CHANNELS = {_GREY: 1, _RGB: 3, _PALETTE: 1, _GREY_ALPHA: 2, _RGBA: 4}
_NONE, _SUB, _UP = 0, 1, 2
_BAND_ROWS = 1024

# (start column, start row, column step, row step) for each Adam7 interlace pass.
_INTERLACE_PASSES = (
    (0, 0, 8, 8),
    (4, 0, 8, 8),
    (0, 4, 4, 8),
    (2, 0, 4, 4),
    (0, 2, 2, 4),
    (1, 0, 2, 2),
    (0, 1, 1, 2),
)


def _read_chunks(content: bytes) -> dict[bytes, bytes]:
    """Return the concatenated data per critical chunk type. Raise if a chunk is corrupt or truncated."""
    chunks: dict[bytes, list[bytes]] = {}
    position = len(SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, position)
        end = position + 8 + length
        (checksum,) = struct.unpack_from(">I", content, end)
        if chunk_type[:1].isupper():
            if zlib.crc32(content[position + 4 : end]) != checksum:
                raise ValueError("a PNG chunk fails its checksum")
            chunks.setdefault(chunk_type, []).append(content[position + 8 : end])
        position = end + 4
    return {chunk_type: b"".join(parts) for chunk_type, parts in chunks.items()}


def decode(content: bytes) -> np.ndarray:
    """Decode to 8-bit RGB, expanding greyscale and palette images and dropping alpha."""
    chunks = _read_chunks(content)
    width, height, depth, color_type, _, _, interlaced = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    if not width * height or depth not in (1, 2, 4, 8, 16):
        raise ValueError(
            f"unsupported PNG of {width} x {height} pixels and depth {depth}"
        )
    channels = _CHANNELS[color_type]
    data = zlib.decompressobj().decompress(
        chunks[b"IDAT"], (2 * width * channels + 8) * height
    )
    if 8 * len(data) < width * height * channels * depth:
        raise ValueError(f"the PNG data is too short for {width} x {height} pixels")

    samples = np.empty((height, width, channels), np.uint8)
    offset = 0
    for left, top, step_x, step_y in (
        _INTERLACE_PASSES if interlaced else [(0, 0, 1, 1)]
    ):
        subimage = samples[top::step_y, left::step_x]
        if subimage.size:
            rows, columns = subimage.shape[:2]
            size = rows * (1 + (columns * channels * depth + 7) // 8)
            scanlines = np.frombuffer(data, np.uint8, size, offset).reshape(rows, -1)
            unfiltered = _unfilter(scanlines, max(1, channels * depth // 8)).reshape(
                rows, -1
            )
            subimage[:] = _split_samples(unfiltered, depth)[
                :, : columns * channels
            ].reshape(subimage.shape)
            offset += size

    if color_type == _PALETTE:
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[samples[..., 0]]
    if color_type in (_GREY, _GREY_ALPHA):
        return np.repeat(
            samples[..., :1] * np.uint8(255 // (2 ** min(depth, 8) - 1)), 3, axis=2
        )
    return samples[..., :3]


def _split_samples(scanlines: np.ndarray, depth: int) -> np.ndarray:
    if depth >= 8:
        return scanlines[:, :: depth // 8]
    shifts = np.arange(8 - depth, -1, -depth, dtype=np.uint8)
    return (scanlines[..., None] >> shifts & (2**depth - 1)).reshape(len(scanlines), -1)


def _unfilter(scanlines: np.ndarray, pixel_bytes: int) -> np.ndarray:
    filters = scanlines[:, 0]
    residuals = scanlines[:, 1:].reshape(len(scanlines), -1, pixel_bytes)
    used_filters = set(filters.tolist())
    if used_filters == {_NONE}:
        return residuals
    if used_filters in ({_SUB}, {_UP}):
        return residuals.cumsum(axis=1 if used_filters == {_SUB} else 0, dtype=np.uint8)

    pixels = residuals.copy()
    for top in range(0, len(scanlines), _BAND_ROWS):
        # Start each band with the last row of the previous band, which is already unfiltered.
        band = slice(max(top - 1, 0), top + _BAND_ROWS)
        band_filters = (
            np.append(_NONE, filters[top : band.stop]) if top else filters[band]
        )
        pixels[band] = _unfilter_band(pixels[band], band_filters)
    return pixels


@functools.cache
def _build_predictor_table() -> np.ndarray:
    """Build a lookup table of predicted bytes by (filter, left, up), relative to the upper-left byte."""
    left, up = np.mgrid[-255:256, -255:256].astype(np.int16)
    up_or_upper_left = np.where(abs(left) <= abs(left + up), up, 0)
    paeth = np.where(
        abs(up) <= np.minimum(abs(left), abs(left + up)), left, up_or_upper_left
    )
    return np.stack([left, left, up, (left + up) >> 1, paeth])


def _unfilter_band(residuals: np.ndarray, filters: np.ndarray) -> np.ndarray:
    # A pixel depends on those to its left and above, so vectorise over each anti-diagonal.
    height, width, pixel_bytes = residuals.shape
    diagonals = np.zeros((height + width + 1, (height + 1) * pixel_bytes), np.int32)
    lower = diagonals[:, pixel_bytes:]
    upper = diagonals[:, :-pixel_bytes]
    diag_stride, item_stride = diagonals.strides
    picture = as_strided(
        lower[2:],
        residuals.shape,
        (diag_stride + pixel_bytes * item_stride, diag_stride, item_stride),
    )
    picture[:] = residuals
    # Re-encode unfiltered rows with the Sub filter so that all rows share one code path.
    picture[filters == _NONE, 1:] -= residuals[filters == _NONE, :-1]

    predictions = _build_predictor_table()
    offsets = np.ravel_multi_index(
        (filters.repeat(pixel_bytes), 255, 255), predictions.shape
    )
    for pixel, left, up, upper_left in zip(lower[2:], lower[1:], upper[1:], upper):
        pixel += upper_left + predictions.take(
            511 * (left - upper_left) + (up - upper_left) + offsets
        )
        pixel &= 255
    return picture


def encode(picture: np.ndarray) -> bytes:
    """Encode an RGB image losslessly, favouring speed over compression ratio."""
    height, width = picture.shape[:2]
    rows = picture.reshape(height, -1)
    scanlines = np.full((height, 1 + 3 * width), _UP, np.uint8)
    scanlines[:, 1:] = rows
    scanlines[1:, 1:] -= rows[:-1]
    chunks = (
        b"IHDR" + struct.pack(">IIBBBBB", width, height, 8, _RGB, 0, 0, 0),
        b"IDAT" + zlib.compress(scanlines, 1),
        b"IEND",
    )
    return SIGNATURE + b"".join(
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
