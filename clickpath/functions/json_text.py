"""Strict tests of JSON text: what follows a value, single quotes and unquoted words are not overlooked."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(text: Column) -> Column:
    """Whether a text is exactly one JSON object; false for null."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    kind = F.schema_of_variant(F.try_variant_get(wrapped, "$[0]", "variant"))
    alone = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    return F.coalesce(kind.startswith("OBJECT") & alone, F.lit(False))
