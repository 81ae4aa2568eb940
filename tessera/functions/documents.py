"""JSON text as a Column, read strictly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(text: Column) -> Column:
    """The object that ``text`` holds, as a variant; null for anything but one whole JSON object.

    Spark's parser ignores what follows the first value.  The text is therefore parsed as the first element of an array
    whose second element is the text's own hash: anything between the two makes the array unreadable.
    """
    mark = F.xxhash64(text).cast("string")
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")))
    first = F.when(F.try_variant_get(pair, "$[1]", "string") == mark, F.try_variant_get(pair, "$[0]", "variant"))
    return F.when(F.schema_of_variant(first).startswith("OBJECT<"), first)


def json_number(source: Column, path: str) -> Column:
    """The number at ``path`` of a variant, as a double; null for text and other kinds."""
    kind = F.schema_of_variant(F.try_variant_get(source, path, "variant"))
    return F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get(source, path, "double"))
