"""Field paths of JSON documents, as an Arrow-batched pandas UDF.

Kept in its own module without postponed annotations: pandas UDFs read their
``pd.Series`` type hints at definition time.
"""

import json

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def paths_of(doc_json):
    """Sorted field paths of a JSON object document; [] for anything else.

    Keys join with '.', and elements of arrays of objects add '[]' to the
    array's key; a key counts whatever its value, null included."""
    out = set()

    def walk(node, prefix):
        if isinstance(node, dict):
            for k, v in node.items():
                p = f"{prefix}.{k}" if prefix else k
                out.add(p)
                walk(v, p)
        elif isinstance(node, list):
            for el in node:
                if isinstance(el, (dict, list)):
                    walk(el, prefix + "[]")

    try:
        doc = json.loads(doc_json)
    except (ValueError, TypeError):
        return []
    if not isinstance(doc, dict):
        return []
    walk(doc, "")
    return sorted(out)


@F.pandas_udf(T.ArrayType(T.StringType()))
def field_paths(bodies: pd.Series) -> pd.Series:
    """Array of every field path each document carries."""
    return bodies.map(lambda b: paths_of(b) if isinstance(b, str) else [])
