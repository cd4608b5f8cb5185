"""Parsing raw rows exactly once.

A filter on a parsed value (such as "no reject reason") would otherwise be
pushed below the projection that parses, right into the scan, and Spark
would parse every row twice: once for the filter and once for the output.
Producing the parsed fields through a generator stops that: predicates on
generated columns cannot move below the generator, so the parse runs once
per row and the filters stay above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def object_keys(text: Column) -> Column:
    """The keys of ``text`` if all of it is one JSON object, else null.

    The JSON functions stop at the end of the first value; as an element of a list the
    text must be a single value with nothing behind it.
    """
    return F.when(F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2, F.json_object_keys(text))


def parse_once(df: DataFrame, keep: list[str], parsed: dict[str, Column]) -> DataFrame:
    """``keep`` columns plus ``parsed`` fields, each parse evaluated once per row."""
    fields = F.struct(*[c.alias(name) for name, c in parsed.items()])
    return df.select(*keep, F.inline(F.array(fields)))
