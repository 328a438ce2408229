"""Schema definitions for every table that the library reads or writes."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()
VECTOR = ArrayType(FloatType())


def struct(**fields: DataType) -> StructType:
    """Build a ``StructType`` of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Emotions scored for each face, in tie-breaking order.
EMOTIONS = (
    "anger",
    "disgust",
    "fear",
    "happiness",
    "neutrality",
    "sadness",
    "surprise",
)
EMOTION_SCORES = struct(**dict.fromkeys(EMOTIONS, DOUBLE))

COLOR_STAT_NAMES = (
    "r_mean",
    "g_mean",
    "b_mean",
    "r_std",
    "g_std",
    "b_std",
    "h_mean",
    "s_mean",
    "v_mean",
)
COLOR_STATS = struct(**dict.fromkeys(COLOR_STAT_NAMES, DOUBLE))

IMAGE_FIELDS = {"path": STRING, "subreddit": STRING, "filename": STRING}
RECORD_KEY = ("path", "detection_id")

# Sentinel detection_id for the single placeholder record of an image with no detections.
NO_DETECTION = -1

VISUAL_FIELDS = {
    "detection_id": INT,
    "label": STRING,
    "conf": DOUBLE,
    "bbox": ArrayType(INT),
    "crop_path": STRING,
    "status": STRING,
    "yolo_error": STRING,
    **dict.fromkeys(COLOR_STAT_NAMES, DOUBLE),
    "emotions": EMOTION_SCORES,
    "dominant_emotion": STRING,
    "fer_error": BOOLEAN,
}
TEXT_FIELDS = {"ocr_text": STRING, "ocr_global_text": STRING, "embedding": VECTOR}
FAILURE_FIELDS = {"error": STRING, "traceback": STRING}
STAGE_A_FIELDS = {**VISUAL_FIELDS, **FAILURE_FIELDS}
RECORD_FIELDS = {**VISUAL_FIELDS, **TEXT_FIELDS, **FAILURE_FIELDS}

STAGE_A_RECORDS = struct(**IMAGE_FIELDS, record_index=INT, **STAGE_A_FIELDS)
FEATURE_RECORDS = struct(**IMAGE_FIELDS, **RECORD_FIELDS)
INDEXED_RECORDS = struct(**IMAGE_FIELDS, record_index=INT, **RECORD_FIELDS)

# Interchange formats: one JSON array per image, or one string map per record.
STAGE_A_JSON = struct(**IMAGE_FIELDS, stage_a_json=STRING)
STAGE_B_JSON = struct(**IMAGE_FIELDS, features_json=STRING)
STRING_MAP = MapType(STRING, STRING)
MAPPED_RECORDS = struct(
    **IMAGE_FIELDS, record_index=INT, feat=STRING_MAP, feat_json=STRING
)

# Packed tables: directories stored as Parquet, one row per file.
IMAGE_FILES = struct(
    path=STRING, modified_at=TIMESTAMP, size_bytes=LONG, content=BINARY
)
ARCHIVE_FILES = struct(archive_name=STRING, content=BINARY)
METADATA_FILES = struct(path=STRING, kind=STRING, content=STRING)
CROP_FILES = struct(crop_path=STRING, content=BINARY)

BOX_FIELDS = {
    "x1": DOUBLE,
    "y1": DOUBLE,
    "x2": DOUBLE,
    "y2": DOUBLE,
    "conf": DOUBLE,
    "class_index": LONG,
}
DETECTOR_CALLS = struct(
    path=STRING,
    attempt=INT,
    device=STRING,
    called_at=TIMESTAMP,
    width=INT,
    height=INT,
    error=STRING,
    boxes=ArrayType(struct(**BOX_FIELDS)),
)
POST_VISITS = struct(
    post_id=LONG,
    filename=STRING,
    subreddit=STRING,
    post_title=STRING,
    author=STRING,
    score=LONG,
    upvote_ratio=DOUBLE,
    num_comments=LONG,
    created_at=TIMESTAMP,
    scraped_at=TIMESTAMP,
)
OBJECT_CLASSES = struct(class_index=LONG, label=STRING)
WORD_VECTORS = struct(word=STRING, vector=VECTOR)
SEARCH_QUERIES = struct(query_id=LONG, query_text=STRING)
VISION_WEIGHTS = struct(input_index=LONG, vector=VECTOR)
PICTURE_VECTORS = struct(path=STRING, embedding=VECTOR)
SENTIMENT_LEXICON = struct(word=STRING, valence=INT)
