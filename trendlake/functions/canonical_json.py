"""Canonical JSON text of a document's ``items`` array, as a pandas UDF.

Used where no schema fits all items, or none can be inferred ahead of time (a
stream): keys sorted at every level, null fields dropped, compact separators,
numbers as landed, non-ASCII kept, control characters escaped in the same form
as Spark's ``to_json``.
"""

import json
import re
from json.encoder import encode_basestring

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Half of a surrogate pair, which no UTF-8 text can hold; Spark writes "?" for it.
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")
_LOWER_HEX = re.compile(r"(?<!\\)((?:\\\\)*)\\u00([0-9a-f]{2})")


class _Number(str):
    """A number's text, which is written as it was read."""


def _not_json(name):
    raise ValueError(name)


def _text(node):
    if isinstance(node, dict):
        return "{" + ",".join(f"{encode_basestring(k)}:{_text(v)}" for k, v in sorted(node.items()) if v is not None) + "}"
    if isinstance(node, list):
        return "[" + ",".join(map(_text, node)) + "]"
    if isinstance(node, _Number):
        return str(node)
    return encode_basestring(node) if isinstance(node, str) else {None: "null", True: "true", False: "false"}[node]


def canonical_items(body):
    """Canonical JSON of ``items`` of an object document; None when the body
    is not a JSON object or has no (or a null) ``items``."""
    try:
        doc = json.loads(body, parse_int=_Number, parse_float=_Number, parse_constant=_not_json)
    except (ValueError, TypeError):
        return None
    if not isinstance(doc, dict) or doc.get("items") is None:
        return None
    text = _LONE_SURROGATE.sub("?", _text(doc["items"]))
    return _LOWER_HEX.sub(lambda m: m.group(1) + "\\u00" + m.group(2).upper(), text)


@F.pandas_udf(T.StringType())
def items_json(bodies: pd.Series) -> pd.Series:
    return bodies.map(lambda b: canonical_items(b) if isinstance(b, str) else None)
