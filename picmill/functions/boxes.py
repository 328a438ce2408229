"""Column expressions for bounding boxes: structs of x1, y1, x2, y2, conf and class_index."""

import functools
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from picmill.functions.values import is_finite

DEFAULT_MIN_CONF = 0.25
_CORNERS = ("x1", "y1", "x2", "y2")
_LABEL_HEIGHT = 6


def meets_confidence_threshold(
    box: Column, min_conf: Column | float = DEFAULT_MIN_CONF
) -> Column:
    """Return whether a box is non-null and its confidence is null or a number above ``min_conf``."""
    conf = box["conf"]
    return box.isNotNull() & (conf.isNull() | ((conf > min_conf) & ~F.isnan(conf)))


def filter_boxes_by_confidence(
    boxes: Column | str, min_conf: Column | float = DEFAULT_MIN_CONF
) -> Column:
    """Keep the boxes that meet the confidence threshold, preserving their order."""
    return F.filter(boxes, lambda box: meets_confidence_threshold(box, min_conf))


def truncate_corners(box: Column) -> Column:
    """Return ``[x1, y1, x2, y2]`` truncated toward zero, or null if any value cannot be cast to int."""
    corners = [box[name].try_cast("int") for name in _CORNERS]
    all_valid = functools.reduce(
        operator.and_, (corner.isNotNull() for corner in corners)
    )
    return F.when(all_valid, F.array(*corners))


def clip_corners(box: Column, width: Column, height: Column) -> Column:
    """Clip a box to the image bounds in integer pixels; null if empty or a coordinate is not finite."""
    x1, y1, x2, y2 = (
        F.least(
            F.greatest(box[name], F.lit(0.0)), F.coalesce(upper_bound, F.lit(0))
        ).cast("int")
        for name, upper_bound in zip(_CORNERS, (width, height, width, height))
    )
    all_finite = functools.reduce(
        operator.and_, (is_finite(box[name]) for name in _CORNERS)
    )
    return F.when(all_finite & (x2 > x1) & (y2 > y1), F.array(x1, y1, x2, y2))


def rectangle(bbox: Column) -> Column:
    """Convert corners to ``x, y, w, h`` for drawing, with ``label_y`` for a caption above the box."""
    x1, y1, x2, y2 = (F.get(bbox, index) for index in range(4))
    return F.struct(
        x1.alias("x"),
        y1.alias("y"),
        (x2.cast("long") - x1).alias("w"),
        (y2.cast("long") - y1).alias("h"),
        (F.greatest(y1, F.lit(_LABEL_HEIGHT)) - _LABEL_HEIGHT).alias("label_y"),
    )


def caption(label: Column, conf: Column) -> Column:
    """Format a caption such as ``cat conf=0.420``, omitting the confidence unless it is finite."""
    conf_text = F.when(is_finite(conf), F.format_string("conf=%.3f", conf))
    return F.concat_ws(" ", F.coalesce(label, F.lit("?")), conf_text)
