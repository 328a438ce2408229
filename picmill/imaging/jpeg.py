"""Decode JPEGs to height x width x RGB arrays using the codec of the JDK that Spark runs on.

Spark's ``image`` data source uses the same codec, but only on files it lists itself. To decode a
binary column, each worker lazily starts one small Java subprocess and communicates with it over
pipes. The subprocess exits with the worker.
"""

import functools
import math
import os
import re
import struct
import subprocess
from importlib import resources

import numpy as np

SIGNATURE = b"\xff\xd8\xff"
_MARKER = re.compile(rb"\xff([^\x00\xd0-\xd7\xff])")
_END, _ADOBE = 0xD9, 0xEE
# Start-of-frame markers for baseline, extended and progressive JPEGs.
_SOF_MARKERS = (0xC0, 0xC1, 0xC2)
# Even a solid-colour image needs one bit per 8 x 8 pixel block.
_MAX_PIXELS_PER_BYTE = 8 * 64
_YCC_TO_RGB = np.array([[1, 1, 1], [0, -0.344136, 1.772], [1.402, -0.714136, 0]])
_JAVA_OPTIONS = (
    "-Djava.awt.headless=true",
    "-Xlog:disable",
    "-Xms16m",
    "-XX:+UseSerialGC",
    "-XX:-UsePerfData",
    "-XX:TieredStopAtLevel=1",
)


def decode(content: bytes) -> np.ndarray:
    """Decode to 8-bit RGB. Raise ``ValueError`` for a corrupt file and ``OSError`` if the codec fails."""
    headers = _read_segment_headers(content)
    frame_header = next(
        (headers[marker] for marker in _SOF_MARKERS if marker in headers), b""
    )
    height, width, channels = struct.unpack_from(">xHHB", frame_header)
    if height * width > _MAX_PIXELS_PER_BYTE * len(content):
        raise ValueError(f"the JPEG data is too short for {width} x {height} pixels")
    if height * width * channels >= 2**31:
        raise MemoryError(f"a Java array cannot hold {width} x {height} pixels")

    samples = _ask(_get_codec_process(), content)
    if not samples.size:
        raise ValueError("the JPEG data is damaged")
    if samples.shape[2] == 4:
        return _cmyk_to_rgb(samples, headers.get(_ADOBE, b""))
    return samples.take([2, 1, 0] if samples.shape[2] == 3 else [0, 0, 0], axis=2)


def _read_segment_headers(content: bytes) -> dict[int, bytes]:
    """Return segment headers keyed by marker. Reject truncated files, which the codec would pad."""
    headers = {}
    marker = _MARKER.search(content, 2)
    while marker and marker[1][0] != _END:
        start = marker.end()
        end = start + max(2, int.from_bytes(content[start : start + 2]))
        headers[marker[1][0]] = content[start + 2 : end]
        marker = _MARKER.search(content, end)
    if not marker:
        raise ValueError("the JPEG file is cut off")
    return headers


@functools.cache
def _get_codec_process() -> subprocess.Popen:
    java_home = os.environ.get("JAVA_HOME")
    java = os.path.join(java_home, "bin", "java") if java_home else "java"
    with resources.as_file(resources.files(__package__) / "JpegPipe.java") as source:
        command = [java, *_JAVA_OPTIONS, source]
        codec = subprocess.Popen(command, stdin=subprocess.PIPE, stdout=subprocess.PIPE)
        # Wait for the first response to confirm that the JVM has read the source file.
        _ask(codec, b"")
    return codec


def _ask(codec: subprocess.Popen, content: bytes) -> np.ndarray:
    def read_exactly(size: int) -> bytes:
        response = codec.stdout.read(size)
        if len(response) < size:
            raise OSError(
                "The JPEG codec has ended. It needs a full JDK, and memory for each picture."
            )
        return response

    try:
        codec.stdin.write(struct.pack(">i", len(content)) + content)
        codec.stdin.flush()
        shape = struct.unpack(">3i", read_exactly(12))
        return np.frombuffer(read_exactly(math.prod(shape)), np.uint8).reshape(shape)
    except BaseException:
        # A partially read response would corrupt the next one, so use a new process for the next image.
        codec.kill()
        _get_codec_process.cache_clear()
        raise


def _cmyk_to_rgb(samples: np.ndarray, adobe_header: bytes) -> np.ndarray:
    """Convert CMYK to RGB. Files with an Adobe header store inverted CMYK, possibly encoded as YCCK."""
    inverted = samples.astype(np.float32) if adobe_header else 255.0 - samples
    if adobe_header[11:12] == b"\x02":
        inverted[..., :3] = 255 - (
            (inverted[..., :3] - (0, 128, 128)) @ _YCC_TO_RGB
        ).clip(0, 255)
    return (inverted[..., :3] * inverted[..., 3:] / 255).round().astype(np.uint8)
