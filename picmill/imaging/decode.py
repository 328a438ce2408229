"""Decode image file contents into pixel arrays."""

import struct
import zlib

import numpy as np

from picmill.imaging import jpeg, png

_DECODE_ERRORS = (LookupError, OverflowError, ValueError, struct.error, zlib.error)


class UnreadableImageError(ValueError):
    """Raised when the content is not a complete PNG or JPEG image."""


def decode_image(content: bytes | None) -> np.ndarray:
    """Decode to a height x width x RGB uint8 array, detecting the format by signature, not file name.

    Only invalid content raises ``UnreadableImageError``. Out-of-memory and missing-codec errors
    propagate unchanged.
    """
    if not content or not content.startswith((png.SIGNATURE, jpeg.SIGNATURE)):
        raise UnreadableImageError("unreadable image: neither PNG nor JPEG")
    try:
        return (png if content.startswith(png.SIGNATURE) else jpeg).decode(content)
    except _DECODE_ERRORS as error:
        raise UnreadableImageError(f"unreadable image: {error}") from error
