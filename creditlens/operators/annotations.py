"""Image annotations: nested label documents to boxes, open-task matching and payloads.

Documents are exploded with `posexplode` (positions kept, so the n-th component
maps to the n-th field name); tasks are matched by image base name with one
equi-join; payloads are assembled per task with `collect_list` over that image's
boxes only, which is bounded by one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_annotations(docs: DataFrame) -> DataFrame:
    """One row per component of each image: positions, image, base name, box and value."""
    images = docs.select("doc_id", F.posexplode("label").alias("image_pos", "img"))
    comps = images.select("doc_id", "image_pos", F.col("img.image").alias("image"),
                          F.posexplode("img.component").alias("component_pos", "comp"))
    d = F.col("comp.component_detail")
    return comps.select(
        "doc_id", F.col("image_pos").cast("int"), F.col("component_pos").cast("int"), "image",
        F.substring_index("image", "/", -1).alias("image_name"),
        d["x"].alias("x"), d["y"].alias("y"), d["width"].alias("width"), d["height"].alias("height"),
        d["content_value"].alias("content_value"))


def image_names(docs: DataFrame) -> DataFrame:
    """Distinct image base names over all images, with or without components."""
    return (docs.select(F.explode("label").alias("img"))
                .select(F.substring_index("img.image", "/", -1).alias("image_name")).distinct())


def match_open_tasks(docs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Task of each image by exact base name (largest task_id on duplicates); unmatched = labelled."""
    best = tasks.groupBy("name").agg(F.max("task_id").alias("task_id"))
    j = image_names(docs).join(best.withColumnRenamed("name", "image_name"), "image_name", "left")
    return j.select("image_name", "task_id", F.col("task_id").isNotNull().alias("matched"))


def _half(c):
    # int(w / 2.0): truncation toward zero
    return F.when(c.isNotNull(), (c / F.lit(2.0)).cast("long").cast("double"))


def polygon(x, y, width, height):
    """Four corners clockwise from the top left, half sizes truncated toward zero."""
    hw, hh = _half(width), _half(height)
    pts = F.array(F.array(x - hw, y - hh), F.array(x + hw, y - hh), F.array(x + hw, y + hh), F.array(x - hw, y + hh))
    return F.when(x.isNotNull() & y.isNotNull() & width.isNotNull() & height.isNotNull(), pts)


def boxes_to_polygons(boxes: DataFrame) -> DataFrame:
    """Centre-size boxes as four corner points."""
    return boxes.select("doc_id", "image_pos", "component_pos",
                        polygon(F.col("x"), F.col("y"), F.col("width"), F.col("height")).alias("points"))


def boxes_to_rects(boxes: DataFrame) -> DataFrame:
    """Centre-size boxes as top-left corner, width, height and zero rotation."""
    return boxes.select("doc_id", "image_pos", "component_pos",
                        (F.col("x") - F.col("width") / 2).alias("left"),
                        (F.col("y") - F.col("height") / 2).alias("top"),
                        "width", "height", F.lit(0.0).alias("rotation"))


def build_label_payloads(boxes: DataFrame, tasks: DataFrame, field_names: dict[int, str] | None = None,
                         mode: str = "structuring", shape: str = "polygon",
                         rotation: int = 0, center=(100, 210)) -> DataFrame:
    """One upload payload per open task (JSON text) from an image's boxes.

    `field_names` maps component positions to field names (all positions when None,
    named by position).  'structuring' fills name and value; 'locating' leaves them
    empty.  Shapes: 'polygon' corner points or 'rect' corner-size boxes.  Where images of
    several documents have the task's name, the one of the smallest doc_id, then position, is
    uploaded.  Images without an open task produce no payload (see `match_open_tasks`).
    """
    best = tasks.groupBy("name").agg(F.max("task_id").alias("task_id")).withColumnRenamed("name", "image_name")
    b = boxes.join(best, "image_name")
    if field_names:
        names = F.create_map(*[x for k, v in field_names.items() for x in (F.lit(k), F.lit(v))])
        b = b.withColumn("_field", F.try_element_at(names, F.col("component_pos"))).where(F.col("_field").isNotNull())
    else:
        b = b.withColumn("_field", F.col("component_pos").cast("string"))
    if mode == "structuring":
        content = F.struct(F.col("_field").alias("name"), F.col("content_value").alias("value"))
    else:
        content = F.struct(F.lit("").alias("name"), F.lit("").alias("value"))
    if shape == "polygon":
        bbox = polygon(F.col("x"), F.col("y"), F.col("width"), F.col("height"))
    else:
        bbox = F.struct((F.col("x") - _half(F.col("width"))).alias("x"), (F.col("y") - _half(F.col("height"))).alias("y"),
                        F.col("width").alias("width"), F.col("height").alias("height"), F.lit(0).alias("rotation"))
    label = F.struct(F.lit(shape).alias("type"), content.alias("content"), bbox.alias("bbox"))
    per_task = b.groupBy("task_id", "doc_id", "image_pos", "image_name").agg(
        F.sort_array(F.collect_list(F.struct(F.col("component_pos").alias("pos"), label.alias("label")))).alias("_l"))
    body = F.struct(F.col("task_id").alias("taskId"), F.transform("_l", lambda e: e["label"]).alias("labels"),
                    F.lit(rotation).alias("rotation"), F.lit(center[0]).alias("centerX"),
                    F.lit(center[1]).alias("centerY"))
    payloads = per_task.select("doc_id", "image_pos", "task_id", "image_name", F.to_json(body).alias("payload"))
    first = payloads.groupBy("task_id").agg(F.min(F.struct("doc_id", "image_pos", "image_name", "payload")).alias("one"))
    return first.select("task_id", "one.*")
