"""Helpers for building test images with marker pixels, PNG files and zip archives."""

import io
import struct
import warnings
import zipfile
import zlib

import numpy as np

from picmill.imaging import png


def make_canvas(width=40, height=30, seed=0):
    """Return a random-noise RGB image with no marker pixels."""
    return np.random.default_rng(seed).integers(0, 240, (height, width, 3), np.uint8)


def paint_object(image, box, class_index, shade=0):
    x1, y1, x2, y2 = box
    image[y1:y2, x1:x2] = (254, class_index, shade)
    return image


def paint_face(image, x, y, percentages):
    image[y, x : x + len(percentages)] = [(252, value, 0) for value in percentages]
    return image


def paint_text(image, x, y, text, red=249):
    image[y, x : x + len(text)] = [
        (red, *divmod(ord(character), 256)) for character in text
    ]
    return image


def make_meme_png(seed=0, text="funny cat", class_index=1):
    """Return PNG bytes for one object containing a face and a word, with a caption below."""
    image = paint_object(make_canvas(seed=seed), (4, 4, 20, 16), class_index)
    paint_face(image, 6, 6, [1, 2, 3, 80, 5, 4, 5])
    paint_text(image, 6, 10, "dog")
    return png.encode(paint_text(image, 2, 25, text))


def paeth_predictor(left, up, upper_left):
    estimate = left + up - upper_left
    return min((left, up, upper_left), key=lambda value: abs(estimate - value))


def predict(kind, scanline, prev_scanline, place, step):
    """Return the value that a PNG row filter predicts for the byte at offset ``place``."""
    left, upper_left = (
        row[place - step] if place >= step else 0 for row in (scanline, prev_scanline)
    )
    up = prev_scanline[place]
    return (
        paeth_predictor(left, up, upper_left)
        if kind == 4
        else (0, left, up, (left + up) // 2)[kind]
    )


def make_png(
    samples, color_type, filters=(0,), depth=8, palette=None, interlaced=False
):
    """Encode a (height, width, channels) array as a PNG, cycling through the given row filters."""
    height, width, channels = samples.shape
    passes = [samples]
    if interlaced:
        passes = [
            samples[::8, ::8],
            samples[::8, 4::8],
            samples[4::8, ::4],
            samples[::4, 2::4],
        ]
        passes += [samples[2::4, ::2], samples[::2, 1::2], samples[1::2]]
    data = bytearray()
    for subimage in (subimage for subimage in passes if subimage.size):
        prev_scanline = bytes(subimage[0].size * 2)
        for row_index, row in enumerate(subimage):
            bits = "".join(f"{value:0{depth}b}" for value in row.ravel())
            scanline = bytes(
                int(bits[i : i + 8].ljust(8, "0"), 2) for i in range(0, len(bits), 8)
            )
            filter_type, step = filters[row_index % len(filters)], max(
                1, channels * depth // 8
            )
            data.append(filter_type)
            data += bytes(
                (v - predict(filter_type, scanline, prev_scanline, i, step)) % 256
                for i, v in enumerate(scanline)
            )
            prev_scanline = scanline
    compressed = zlib.compress(data)
    chunks = [
        b"IHDR"
        + struct.pack(">IIBBBBB", width, height, depth, color_type, 0, 0, interlaced)
    ]
    chunks += [] if palette is None else [b"PLTE" + palette.tobytes()]
    chunks += [
        b"tEXtComment\0test",
        b"IDAT" + compressed[:5],
        b"IDAT" + compressed[5:],
        b"IEND",
    ]
    framed_chunks = (
        struct.pack(">I", len(c) - 4) + c + struct.pack(">I", zlib.crc32(c))
        for c in chunks
    )
    return png.SIGNATURE + b"".join(framed_chunks)


def make_zip(*entries, compression=zipfile.ZIP_DEFLATED):
    """Build an in-memory zip archive from (name, bytes) pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in entries:
            archive.writestr(name, content)
    return buffer.getvalue()


def write_tree(root, files):
    """Write a mapping of relative paths to bytes as files under ``root``."""
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def read_tree(root):
    return {
        str(p.relative_to(root)): p.read_bytes()
        for p in sorted(root.rglob("*"))
        if p.is_file()
    }
