"""Per-image helpers that run inside Spark tasks: decoding, encoding and colour statistics."""
