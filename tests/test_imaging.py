"""Tests for image decoding, encoding and colour statistics. Corrupt files are synthetic."""

import contextlib
import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from picmill.imaging import color, jpeg, png
from picmill.imaging.decode import UnreadableImageError, decode_image
from tests.support import brute_force
from tests.support.java_images import decode_jpeg, encode_jpeg
from tests.support.pictures import make_canvas, make_meme_png, make_png

# Valid PNG pixel formats as (colour type, channel count, bit depth).
PNG_PIXEL_FORMATS = [(0, 1, depth) for depth in (1, 2, 4, 8, 16)] + [
    (3, 1, depth) for depth in (1, 2, 4, 8)
]
PNG_PIXEL_FORMATS += [
    (color_type, channels, depth)
    for color_type, channels in ((2, 3), (4, 2), (6, 4))
    for depth in (8, 16)
]
SIDE_LENGTHS = st.integers(1, 19)


@settings(max_examples=300, deadline=None, database=None)
@given(
    SIDE_LENGTHS,
    SIDE_LENGTHS,
    st.sampled_from(PNG_PIXEL_FORMATS),
    st.lists(st.integers(0, 4), min_size=1),
    st.booleans(),
)
def test_decodes_all_png_pixel_formats(
    width, height, pixel_format, filters, interlaced
):
    color_type, channels, depth = pixel_format
    samples = np.random.default_rng(width).integers(
        0, 2**depth, (height, width, channels)
    )
    palette = make_canvas(2**depth, 1)[0] if color_type == 3 else None
    samples_8bit = samples >> 8 if depth == 16 else samples * 255 // (2**depth - 1)
    expected = (
        palette[samples[..., 0]]
        if color_type == 3
        else samples_8bit[..., [0, 1, 2] if channels > 2 else [0] * 3]
    )
    content = make_png(samples, color_type, filters, depth, palette, interlaced)
    assert np.array_equal(decode_image(content), expected)


def test_decodes_tall_png_in_bands():
    image = make_canvas(3, 2500)
    assert np.array_equal(decode_image(make_png(image, 2, filters=(4, 3, 2))), image)


def test_png_encoding_is_lossless_for_array_view():
    region = make_canvas()[3:20, 5:6]
    assert np.array_equal(brute_force.decode_png(png.encode(region)), region)


@pytest.mark.parametrize("size", [(1, 1), (3, 17), (16, 16), (41, 23)])
@pytest.mark.parametrize("sampling", [(1, 1), (2, 1), (2, 2)])
@pytest.mark.parametrize("restart_interval", [0, 2])
@pytest.mark.parametrize("progressive", [False, True])
def test_jpeg_decoding_matches_jvm(
    spark, size, sampling, restart_interval, progressive
):
    content = encode_jpeg(
        spark, make_canvas(*size), sampling, restart_interval, progressive
    )
    assert (b"\xff\xc2" in content) == progressive
    assert np.array_equal(decode_image(content), decode_jpeg(spark, content))


def test_progressive_jpeg_preserves_solid_color(spark):
    image = np.full((900, 1200, 3), (200, 90, 30), np.uint8)
    decoded = decode_image(encode_jpeg(spark, image, progressive=True))
    assert np.abs(decoded.astype(int) - image).max() <= 2


def test_file_truncated_at_any_offset_is_unreadable(spark):
    for content in (
        png.encode(make_canvas(6, 5)),
        encode_jpeg(spark, make_canvas(9, 9)),
    ):
        for length in range(len(content)):
            with pytest.raises(UnreadableImageError):
                decode_image(content[:length])


def test_bit_flips_raise_only_unreadable_image_error(spark):
    rng = np.random.default_rng(0)
    for content in (make_meme_png(), encode_jpeg(spark, make_canvas(9, 9))):
        for _ in range(400):
            corrupted = bytearray(content)
            corrupted[rng.integers(len(content))] ^= 1 << rng.integers(8)
            with contextlib.suppress(UnreadableImageError):
                assert decode_image(bytes(corrupted)).shape[2] == 3


def test_rejects_header_dimensions_exceeding_pixel_data(spark):
    header = b"IHDR" + struct.pack(">IIBBBBB", 2**20, 2**20, 8, 2, 0, 0, 0)
    bad_header_png = (
        make_meme_png()[:12]
        + header
        + struct.pack(">I", zlib.crc32(header))
        + make_meme_png()[33:]
    )
    bad_header_jpeg = encode_jpeg(spark, make_canvas(9, 9)).replace(
        b"\x08\x00\x09\x00\x09", b"\x08\xf0\x00\xf0\x00"
    )
    for content in (bad_header_png, bad_header_jpeg):
        with pytest.raises(UnreadableImageError, match="too short"):
            decode_image(content)


def test_memory_error_is_not_reported_as_unreadable_image(monkeypatch):
    monkeypatch.setattr(png, "_unfilter", lambda *args: np.empty(2**60, np.uint8))
    with pytest.raises(MemoryError):
        decode_image(make_meme_png())


def test_killed_codec_process_fails_task_and_restarts(spark):
    content = encode_jpeg(spark, make_canvas(9, 9))
    jpeg._get_codec_process().kill()
    with pytest.raises(OSError):
        decode_image(content)
    assert decode_image(content).shape == (9, 9, 3)


@pytest.mark.parametrize(
    ("pixel", "expected"),
    [
        ((255, 0, 0), (0, 255, 255)),
        ((0, 255, 0), (60, 255, 255)),
        ((0, 0, 255), (120, 255, 255)),
        ((0, 0, 0), (0, 0, 0)),
        ((60, 1, 0), (1, 255, 60)),
        ((60, 0, 1), (0, 255, 60)),
        ((2, 1, 1), (0, 128, 2)),
    ],
)
def test_hsv_of_single_pixels(pixel, expected):
    assert color.color_stats(np.array([[pixel]], np.uint8))[6:] == expected


def test_color_statistics_are_exact():
    image = np.random.default_rng(1).integers(0, 256, (90, 120, 3), np.uint8)
    expected = brute_force.colors([list(map(tuple, row)) for row in image.tolist()])
    assert color.color_stats(image) == pytest.approx(tuple(expected.values()), abs=1e-9)
