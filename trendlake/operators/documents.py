"""Parsing landed response documents.

A landed body is one JSON document.  Parsing happens with ``from_json``
against the declared document schema, strictly (no single quotes, no NaN), so
that a broken body becomes a null instead of a failed job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.functions.columns import strip_white
from trendlake.schemas import CORRUPT, DOCUMENT_SCHEMA, ITEM_SCHEMA

STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
}


def _only_value(body: Column, kind: T.DataType) -> Column:
    """The body's one JSON value, null unless there is exactly one and nothing
    after it.  It is read as the only element of an array: Spark's parser
    stops behind the first value of a text, but not within an array.  The
    one-element ``transform`` names the array, so a body is parsed once."""
    values = F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(kind), STRICT_JSON)
    return F.transform(F.array(values), lambda v: F.when(F.size(v) == 1, v[0]))[0]


def parse_body(body: Column, schema: T.StructType = DOCUMENT_SCHEMA) -> Column:
    """Struct of the document's declared fields; null when the body is not a
    JSON object.  A field of another type than declared is null and leaves the
    other fields as they are."""
    fields = [f for f in schema.fields if f.name != CORRUPT]
    return _only_value(body, T.StructType(fields or DOCUMENT_SCHEMA.fields[:1]))


def is_json_value(body: Column) -> Column:
    """True when the body is one complete JSON value of any kind."""
    return F.coalesce(_only_value(body, T.StringType()).isNotNull() | (strip_white(body) == "null"), F.lit(False))


def no_item_reason(body: Column, doc: Column) -> Column:
    """Why a document yields no item: 'empty', 'malformed', 'not_object',
    'api_error' or 'no_items'; null when it has at least one item."""
    has_error_key = F.array_contains(F.json_object_keys(body), F.lit("error"))
    has_items = F.coalesce(F.size(doc["items"]), F.lit(-1)) > 0
    return (F.when(has_items, F.lit(None).cast("string"))
            .when(strip_white(F.coalesce(body, F.lit(""))) == "", F.lit("empty"))
            .when(doc.isNull() & ~is_json_value(body), F.lit("malformed"))
            .when(doc.isNull(), F.lit("not_object"))
            .when(has_error_key, F.lit("api_error"))
            .when(F.coalesce(F.size(doc["items"]), F.lit(-1)) <= 0, F.lit("no_items")))


def parsed_documents(landing: DataFrame, body: str = "body") -> DataFrame:
    """Landing rows plus ``doc``, the parsed document (null fields when broken)."""
    return landing.withColumn("doc", parse_body(F.col(body)))


def landed_items(landing: DataFrame, keep=("file_path", "batch_date"), schema: T.StructType = DOCUMENT_SCHEMA) -> DataFrame:
    """One row per element of ``items`` of every parseable document.

    Null or empty arrays yield nothing; null ids and repeated items are kept.
    ``schema`` names the fields to read.
    Only the columns in ``keep`` and ``item`` leave this operator, so the
    body is dropped right after parsing.  The outer explode plus a position
    filter keeps Spark from inferring extra filters that would parse each
    body again.
    """
    doc = parse_body(F.col("body"), schema)
    return (landing.select(*keep, F.posexplode_outer(doc["items"]).alias("_pos", "item"))
            .where(F.col("_pos").isNotNull()).drop("_pos"))


def items_from_json(bronze: DataFrame, keep=("_batch_date",), items_col: str = "items_json") -> DataFrame:
    """Items of bronze rows, whose item arrays are stored as JSON text,
    conformed to the declared item schema."""
    arr = F.from_json(F.col(items_col), T.ArrayType(ITEM_SCHEMA), {"mode": "PERMISSIVE"})
    return bronze.select(*keep, F.explode(arr).alias("item"))
