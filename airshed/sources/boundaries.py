"""Read GeoJSON boundary files (one per area) and parse them into a polygon table with Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, flatten, lit, sha2

from airshed.functions.text import parse_area_name, strip_bom
from airshed.operators.sizing import cpu_bound_task_count
from airshed.sources.texts import read_texts

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Spark's parser ignores anything after the first JSON value. Wrap the text in an array with its own hash as a
# sentinel, which the text can't contain: it parses to [value, sentinel] only if it is exactly one JSON value.
_WRAPPED_JSON = f"""from_json(concat('[', geojson, ',"', seal, '"]'), 'array<string>', {_STRICT_JSON_OPTIONS})"""
_DOCUMENT = r"if(size(wrapped) = 2 AND get(wrapped, 1) = seal AND geojson RLIKE r'^\s*\{', wrapped[0], null)"
_FEATURES = """CASE from_json(document, 'type string').type
    WHEN 'FeatureCollection' THEN from_json(document, 'features array<string>').features
    WHEN 'Feature' THEN array(document)
    ELSE array(concat('{"geometry":', document, '}')) END"""
# Parse each coordinate as a separate variant to distinguish strings from numbers and keep variants small.
_RINGS_TYPE = "array<array<array<variant>>>"
_MEMBERS = f"""CASE from_json(feature, 'geometry struct<type string>').geometry.type
    WHEN 'Polygon' THEN array(from_json(feature, 'geometry struct<coordinates {_RINGS_TYPE}>').geometry.coordinates)
    WHEN 'MultiPolygon' THEN from_json(feature, 'geometry struct<coordinates array<{_RINGS_TYPE}>>').geometry.coordinates
    END"""
_MEMBERS_2D = f"""transform({_MEMBERS}, rings ->
    transform(rings, ring ->
        transform(ring, corner -> struct(try_cast(to_json(get(corner, 0)) AS double) AS x,
                                         try_cast(to_json(get(corner, 1)) AS double) AS y))))"""
_HAS_VALID_NESTING = """forall(members, rings -> size(rings) > 0 AND
    forall(rings, ring -> size(ring) > 0 AND
        forall(ring, corner -> abs(corner.x) + abs(corner.y) < double('infinity'))))"""


def read_boundary_folder(
    spark: SparkSession, folder: str, edition: int, with_empty: bool = True
) -> DataFrame:
    """Read the ``.geojson`` files in one edition's folder as ``file_name``, ``edition`` and ``geojson``."""
    files_df = read_texts(spark, folder, "*.geojson", with_empty)
    return files_df.select(
        "file_name", lit(edition).alias("edition"), col("text").alias("geojson")
    )


def parse_polygons(boundary_files: DataFrame) -> DataFrame:
    """Return one row per polygon: ``file_name``, ``edition``, ``geometry_no``, ``member_no`` and ``rings``.

    A file may contain a bare geometry, a Feature or a FeatureCollection. A Polygon yields one row and a
    MultiPolygon one per member. Other geometry types, invalid nesting and malformed JSON yield no rows.
    ``rings`` holds the exterior ring followed by any holes, each an array of ``(x, y)``: longitude, latitude.
    """
    keys = ["file_name", "edition"]
    # Invalid input becomes null and is dropped by posexplode. A filter would make Spark parse it twice.
    return (
        boundary_files.repartition(cpu_bound_task_count(boundary_files), *keys)
        .withColumn("geojson", strip_bom("geojson"))
        .withColumn("seal", sha2("geojson", 256))
        .withColumn("wrapped", expr(_WRAPPED_JSON))
        .selectExpr(*keys, f"{_DOCUMENT} AS document")
        .selectExpr(*keys, f"posexplode({_FEATURES}) AS (geometry_no, feature)")
        .selectExpr(*keys, "geometry_no", f"{_MEMBERS_2D} AS members")
        .selectExpr(
            *keys,
            "geometry_no",
            f"posexplode(if({_HAS_VALID_NESTING}, members, null)) AS (member_no, rings)",
        )
    )


def describe_boundaries(boundary_files: DataFrame, polygons: DataFrame) -> DataFrame:
    """Summarize each file: area name, counts of polygons, holes and points, and bounding box."""
    bounds = {
        f"{agg_func}_{coordinate}": f"{agg_func}(array_{agg_func}(corners.{axis}))"
        for axis, coordinate in (("x", "longitude"), ("y", "latitude"))
        for agg_func in ("min", "max")
    }
    counts = {
        "polygon_count": "count(*)",
        "hole_count": "sum(size(rings) - 1)",
        "point_count": "sum(size(corners))",
    }
    file_stats = (
        polygons.withColumn("corners", flatten("rings"))
        .groupBy("file_name", "edition")
        .agg(
            *[
                expr(f"{agg_expr} AS {name}")
                for name, agg_expr in {**counts, **bounds}.items()
            ]
        )
    )
    return (
        extract_area_names(boundary_files)
        .join(file_stats, ["file_name", "edition"], "left")
        .fillna(0, list(counts))
    )


def extract_area_names(boundary_files: DataFrame) -> DataFrame:
    """Return ``file_name``, ``edition`` and ``area_name`` for every file, including unparseable ones."""
    return boundary_files.select(
        "file_name", "edition", parse_area_name(col("file_name")).alias("area_name")
    )
