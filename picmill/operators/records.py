"""Format conversions and common filters for feature records."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from picmill.functions import boxes, json_lists, vectors
from picmill.functions.text import has_text
from picmill.operators.skew import salted_lookup_join
from picmill.schema import IMAGE_FIELDS, RECORD_FIELDS

# Fields included in every serialized record, even when null.
_ALWAYS_SERIALIZED_FIELDS = (
    "detection_id",
    "label",
    "conf",
    "bbox",
    "crop_path",
    "status",
)


def explode_records(
    images: DataFrame,
    column: str,
    fields: Iterable[str] = RECORD_FIELDS,
    use_record_keys: bool = False,
) -> DataFrame:
    """Explode the JSON arrays in ``column`` into one typed row per object, skipping malformed arrays.

    ``record_index`` is the object's index among all array elements. With ``use_record_keys``, a
    record's own path, subreddit or filename overrides that of its image.
    """
    field_types = {name: RECORD_FIELDS[name] for name in fields}
    parsed = json_lists.parse_records(
        column, (IMAGE_FIELDS if use_record_keys else {}) | field_types
    )
    exploded = images.select(
        *IMAGE_FIELDS, F.posexplode(parsed).alias("record_index", "record")
    )
    record = F.col("record")
    key_cols = [
        (
            F.coalesce(json_lists.record_field(record, name, dtype), name).alias(name)
            if use_record_keys
            else name
        )
        for name, dtype in IMAGE_FIELDS.items()
    ]
    value_cols = [
        json_lists.record_field(record, name, dtype).alias(name)
        for name, dtype in field_types.items()
    ]
    return exploded.filter(record.isNotNull()).select(
        *key_cols, "record_index", *value_cols
    )


def explode_as_maps(images: DataFrame, column: str) -> DataFrame:
    """Return one row per JSON object, preserving unknown keys, as the map ``feat`` and ``feat_json``."""
    maps = F.posexplode(json_lists.parse_string_maps(column)).alias(
        "record_index", "feat"
    )
    records = images.select(*IMAGE_FIELDS, maps).filter(F.isnotnull("feat"))
    return records.withColumn("feat_json", F.to_json("feat"))


def expand_string_maps(records: DataFrame) -> DataFrame:
    """Replace the ``feat`` map with typed record columns."""
    columns = {
        name: json_lists.map_field("feat", name, dtype)
        for name, dtype in RECORD_FIELDS.items()
    }
    return records.withColumns(columns).drop("feat", "feat_json")


def serialize_records(records: DataFrame, column: str = "features_json") -> DataFrame:
    """Serialize each image's records to a JSON array in ``column``, with their count in ``records``.

    Records are shuffled before serialization because the JSON is several times larger.
    """
    fields = {
        name: json_lists.json_safe(name, dtype).alias(name)
        for name, dtype in RECORD_FIELDS.items()
        if name in records.columns
    }
    required = F.struct(
        *(
            fields.pop(name, F.lit(None).alias(name))
            for name in _ALWAYS_SERIALIZED_FIELDS
        )
    )
    # ignoreNullFields applies to a whole struct, so serialize two objects and concatenate them.
    required_json = F.rtrim(
        F.to_json(required, {"ignoreNullFields": "false"}), F.lit("}")
    )
    remaining_json = F.to_json(
        F.struct(F.col("path").alias("image_path"), *fields.values())
    )
    record_json = F.concat(
        required_json, F.lit(","), F.ltrim(remaining_json, F.lit("{"))
    )
    sortable_record = F.struct(
        F.isnull("detection_id"), "detection_id", record_json.alias("json")
    )
    json_objects = F.array_join(F.sort_array(F.collect_list("ordered"))["json"], ",")
    return (
        records.repartition("path")
        .select(*IMAGE_FIELDS, sortable_record.alias("ordered"))
        .groupBy("path")
        .agg(
            F.min("subreddit").alias("subreddit"),
            F.min("filename").alias("filename"),
            F.count("*").alias("records"),
            F.concat(F.lit("["), json_objects, F.lit("]")).alias(column),
        )
    )


def audit_json(images: DataFrame, column: str) -> DataFrame:
    """Validate the JSON in ``column`` and flag data that parsing would drop.

    Adds ``records`` (object count), ``strays`` (non-object element count) and ``problem``, which is
    'missing', 'malformed', 'not_list', 'no_records', 'stray_elements' or null.
    """
    # Wrap the flags in explode so the JSON is parsed only once, even if a filter uses them.
    flagged = images.withColumn(
        "_flags", F.explode(F.array(json_lists.object_flags(column)))
    )
    with_counts = flagged.withColumns(
        {
            "records": F.zeroifnull(F.array_size(F.array_remove("_flags", False))),
            "strays": F.zeroifnull(F.array_size(F.array_remove("_flags", True))),
        }
    )
    parse_problem = (
        F.when(F.isnull(column) | ~has_text(column), "missing")
        .when(json_lists.is_json(column), "not_list")
        .otherwise("malformed")
    )
    problem = (
        F.when(F.isnull("_flags"), parse_problem)
        .when(F.col("records") == 0, "no_records")
        .when(F.col("strays") > 0, "stray_elements")
    )
    return with_counts.withColumn("problem", problem).drop("_flags")


def upsert_by_path(
    existing: DataFrame, updates: DataFrame, updated_paths: DataFrame | None = None
) -> DataFrame:
    """Upsert ``updates`` into ``existing``, replacing all rows for each matching path.

    ``updated_paths`` optionally supplies the paths in ``updates`` from a source that is cheaper to compute.
    """
    paths = (updates if updated_paths is None else updated_paths).select("path")
    return salted_lookup_join(existing, paths, "path", "anti").unionByName(updates)


def get_latest_rows(
    df: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` per key, partially aggregating before the shuffle."""
    latest_row = F.max_by(F.struct(*df.drop(*key_cols).columns), version_col).alias(
        "newest"
    )
    return df.groupBy(*key_cols).agg(latest_row).select(*key_cols, "newest.*")


def is_detection() -> Column:
    """Return whether a record is a detected object rather than a sentinel or an error record."""
    return F.col("detection_id") >= 0


def filter_detections(records: DataFrame, need_crop: bool = False) -> DataFrame:
    """Keep the detection records; with ``need_crop``, keep only those that have a crop."""
    return records.filter(
        is_detection() & F.isnotnull("crop_path") if need_crop else is_detection()
    )


def filter_nonblank_text(records: DataFrame, column: str = "ocr_text") -> DataFrame:
    """Keep the rows where ``column`` contains non-whitespace text."""
    return records.filter(has_text(column))


def filter_valid_embeddings(
    records: DataFrame, dimension: int | None = None
) -> DataFrame:
    """Keep the rows whose embedding is finite, not all zero and of length ``dimension``, if given."""
    return records.filter(vectors.is_valid_vector("embedding", dimension))


def select_existing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the ``columns`` present in ``df``, since earlier stages lack columns added downstream."""
    return df.select(*(name for name in columns if name in df.columns))


def build_box_overlays(records: DataFrame) -> DataFrame:
    """Return the rectangle, label position, label and caption needed to draw each detection."""
    has_valid_bbox = (F.array_size("bbox") == 4) & F.forall(
        "bbox", lambda corner: corner.isNotNull()
    )
    return (
        filter_detections(records)
        .filter(has_valid_bbox)
        .withColumn("rectangle", boxes.rectangle(F.col("bbox")))
        .withColumn("caption", boxes.caption(F.col("label"), F.col("conf")))
        .select("path", "detection_id", "rectangle.*", "label", "caption")
    )
