"""The raw zone: one JSON file per landed API response, in a folder per day.

``write_landing`` writes each document byte for byte as its own file (file
names carry the region and page, so Spark's part-file writers cannot be
used); the writes run inside Spark tasks, spread over the cluster.
``read_landing`` reads one day's folder back: each file whole, parsed against
a schema inferred from that day's documents.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException, ParseException

from trendlake.functions.canonical_json import items_json
from trendlake.operators.documents import parse_body
from trendlake.schemas import CORRUPT, DOCUMENT_COLUMNS, S
from trendlake.sources.tables import filesystem_of, qualified, spread

WRITE_RESULT = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("batch_date", T.StringType()),
    T.StructField("bytes", T.LongType()),
])


# A document's top-level fields but its items, all read as text.
_ENVELOPE = T.StructType([T.StructField(name, kind) for name, kind in [
    ("kind", S), ("etag", S), ("nextPageToken", S),
    ("pageInfo", T.StructType([T.StructField("totalResults", S), T.StructField("resultsPerPage", S)])),
    ("error", T.StructType([T.StructField("code", S), T.StructField("message", S)]))]])
# The field that a column comes from, where their names differ.
_TOP_LEVEL = {"items_json": "items", "page_total_results": "pageInfo", "page_results_per_page": "pageInfo",
              "next_page_token": "nextPageToken", "error_code": "error", "error_message": "error"}


class LandingFolderMissing(FileNotFoundError):
    """The landing folder of a requested day does not exist."""


def _write_batches(root: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = filesystem_of(root)
        made = set()
        for pdf in batches:
            sizes = []
            for path, day, body in zip(pdf["file_path"], pdf["batch_date"], pdf["body"]):
                folder = f"{base}/{day}"
                if folder not in made:
                    filesystem.create_dir(folder, recursive=True)
                    made.add(folder)
                data = (body or "").encode("utf-8")
                final = f"{folder}/{posixpath.basename(path)}"
                # Write under a temporary name and rename, so a reader never
                # sees a half-written file and a retried task overwrites cleanly.
                tmp = f"{folder}/.{posixpath.basename(path)}.inprogress"
                with filesystem.open_output_stream(tmp) as out:
                    out.write(data)
                filesystem.move(tmp, final)
                sizes.append(len(data))
            yield pd.DataFrame({"file_path": pdf["file_path"], "batch_date": pdf["batch_date"],
                                "bytes": pd.Series(sizes, dtype="int64")})
    return write


def write_landing(landing: DataFrame, root: str) -> DataFrame:
    """Write every document as ``<root>/<batch_date>/<file name>`` with the
    body as its exact content; returns ``(file_path, batch_date, bytes)`` per
    file.  Rewriting the same input leaves the same files.  Lazy: the files
    are written when the result is evaluated."""
    rows = spread(landing.select("file_path", "batch_date", "body"))
    return rows.mapInPandas(_write_batches(qualified(landing.sparkSession, root).rstrip("/")), WRITE_RESULT)


def day_folder(root: str, day: str) -> str:
    return f"{root.rstrip('/')}/{day}"


@contextmanager
def _folders_needed(folders: list[str]) -> Iterator[None]:
    """Say which day folders a scan needs when one of them does not exist."""
    try:
        yield
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise LandingFolderMissing(", ".join(folders)) from exc
        raise


def landed_files(spark: SparkSession, root: str, days=None) -> DataFrame:
    """``(file_path, batch_date, landed_at)`` of the files in the raw zone, or in
    the folders of ``days``.  Their contents are not read."""
    folders = [f"{root.rstrip('/')}/*"] if days is None else [day_folder(root, d) for d in days]
    with _folders_needed(folders):
        found = spark.read.format("binaryFile").load(folders)
    return found.select(F.col("path").alias("file_path"), F.regexp_extract("path", r"([^/]+)/[^/]+$", 1).alias("batch_date"),
                        F.col("modificationTime").alias("landed_at"))


def read_day_files(spark: SparkSession, root: str, days) -> DataFrame:
    """``(file_path, batch_date, body)`` for every file of the given day
    folders, each file read whole; ``batch_date`` is the folder's name.  A
    missing folder raises ``LandingFolderMissing``."""
    days = [days] if isinstance(days, str) else list(days)
    folders = [day_folder(root, d) for d in days]
    with _folders_needed(folders):
        raw = spark.read.option("wholetext", "true").text(folders)
        raw.schema  # resolves the paths now
    path = F.col("_metadata.file_path")
    return raw.select(path.alias("file_path"),
                      F.regexp_extract(path, r"([^/]+)/[^/]+$", 1).alias("batch_date"),
                      F.col("value").alias("body"))


def _json_inference_types(ddl: str) -> str:
    """Variant schema DDL rewritten to the types JSON inference gives:
    objects are structs, non-integral numbers doubles, and null-only or
    mixed-type values strings."""
    ddl = re.sub(r"\bOBJECT<", "STRUCT<", ddl)
    ddl = re.sub(r"\bDECIMAL\(\s*\d+\s*,\s*\d+\s*\)", "DOUBLE", ddl)
    ddl = re.sub(r"\b(VOID|VARIANT)\b", "STRING", ddl)
    return ddl


def _schema_of(ddl: str | None) -> T.StructType:
    """The schema in a variant's DDL.  ``items`` is a plain string if their
    values would change in typed columns: where types are mixed or numbers have
    fractions."""
    parsed = T.DataType.fromDDL(_json_inference_types(ddl)) if ddl else None
    fields = [f for f in parsed.fields if f.name != CORRUPT] if isinstance(parsed, T.StructType) else []
    landed = T.DataType.fromDDL(re.sub(r"\bOBJECT<", "STRUCT<", ddl)) if fields else None
    for f in fields:
        if f.name == "items" and re.search("variant|decimal|double|float", landed["items"].dataType.simpleString()):
            f.dataType = T.StringType()
    return T.StructType(fields + [T.StructField(CORRUPT, T.StringType())])


def _objects(files: DataFrame, body: str) -> DataFrame:
    return files.where(F.col(body).rlike(r"^\s*\{"))


def infer_document_schema(files: DataFrame, body: str = "body") -> T.StructType:
    """Schema of all JSON object documents in ``files``, merged, with struct
    fields sorted by name, plus ``_corrupt_record``.

    Each body is parsed to a VARIANT and ``schema_of_variant_agg`` merges
    the per-document schemas in one distributed aggregation (a small schema
    per task is all that is shuffled).  Bodies that are not JSON objects do
    not take part."""
    objects = _objects(files, body)
    try:
        return _schema_of(objects.agg(F.expr(f"schema_of_variant_agg(try_parse_json(`{body}`))")).first()[0])
    except ParseException:
        # Keys the DDL form cannot carry: let Spark's JSON reader infer
        # the schema from the same bodies instead.
        parsed = files.sparkSession.read.json(objects.select(body).rdd.map(lambda r: r[0])).schema
        return T.StructType([T.StructField("items", T.StringType()) if f.name == "items" else f
                             for f in parsed.fields if f.name != CORRUPT] + [T.StructField(CORRUPT, T.StringType())])


def infer_day_schema(spark: SparkSession, root: str, days) -> T.StructType:
    """Schema inferred from all documents of the given day folders."""
    return infer_document_schema(read_day_files(spark, root, days))


def scan_days(spark: SparkSession, root: str, days) -> DataFrame:
    """The documents of several day folders (see ``scan_documents``), with one
    schema inferred from all of them."""
    files = read_day_files(spark, root, days)
    return scan_documents(files, infer_document_schema(files))


def document_columns(body: Column, items: Column) -> dict[str, Column]:
    """A document's columns; all but the last are null when ``body`` is not a
    JSON object.  Top-level values are read as text first, so that one of another
    type than usual changes no other.  ``items`` is the text of its items."""
    doc = parse_body(body, _ENVELOPE)
    ok = doc.isNotNull()
    columns = {
        "kind": doc["kind"], "etag": doc["etag"], "items_json": items,
        "page_total_results": doc["pageInfo"]["totalResults"].try_cast("long"),
        "page_results_per_page": doc["pageInfo"]["resultsPerPage"].try_cast("long"),
        "next_page_token": doc["nextPageToken"],
        "error_code": doc["error"]["code"].try_cast("long"), "error_message": doc["error"]["message"]}
    return {**{name: F.when(ok, value) for name, value in columns.items()}, CORRUPT: F.when(~ok, body)}


def scan_documents(files: DataFrame, schema: T.StructType) -> DataFrame:
    """One row per non-empty file: the document's top-level fields flattened,
    ``items`` as canonical JSON (keys sorted, nulls omitted, compact, values as
    landed), and the body in ``_corrupt_record`` when it is not a JSON object.

    Only columns the inferred schema carries are produced; absent ones are
    added as nulls by ``with_document_columns`` or by schema merging on read,
    which is how fields first seen on a later day appear.  Items are typed and
    written again by Spark where that keeps all values, and else by Python."""
    body, items = F.col("body"), F.lit(None).cast("string")
    if "items" in schema.names:
        kind = schema["items"].dataType
        typed = parse_body(body, T.StructType([T.StructField("items", kind)]))["items"]
        items = items_json(body) if kind == T.StringType() else F.when(typed.isNotNull(), F.to_json(typed, {"ignoreNullFields": "true"}))
    columns = document_columns(body, items)
    present = [name for name in columns if _TOP_LEVEL.get(name, name) in [*schema.names, CORRUPT]]
    keep = [c for c in ("file_path", "batch_date") if c in files.columns]
    return files.where(body != "").select(*keep, *[columns[name].alias(name) for name in present])


def with_document_columns(documents: DataFrame, keep=("file_path",)) -> DataFrame:
    """The ``keep`` columns plus every declared document column in order; a
    field no scanned document carried reads as null."""
    have = set(documents.columns)
    return documents.select(*[c for c in keep if c in have], *[
        (F.col(n) if n in have else F.lit(None)).cast(t).alias(n) for n, t in DOCUMENT_COLUMNS])


def read_landing(spark: SparkSession, root: str, day: str, relative_to: str | None = None) -> DataFrame:
    """Read one day's landed documents (see ``scan_documents``).

    ``file_path`` is the file's URI, or its path relative to ``relative_to``
    when given.  A missing day folder raises ``LandingFolderMissing``."""
    files = read_day_files(spark, root, day)
    if relative_to is not None:
        base = relative_to.rstrip("/") + "/"
        files = files.withColumn("file_path", F.regexp_replace(
            F.col("file_path"), r"^(file:)?/*" + _escape(base.lstrip("/")), ""))
    return with_document_columns(scan_documents(files, infer_day_schema(spark, root, day)))


def _escape(text: str) -> str:
    return re.escape(text)
