"""Wide-to-long reshaping."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column for ``select`` that emits one row per record, with the record's keys as columns.

    Values can be columns or literals. Unlike ``unpivot``, this supports any number of value columns.
    """
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return F.inline(F.array(*structs))


def pushdown_barrier(columns: Mapping[str, Column]) -> Column:
    """Wrap expensive columns for ``select`` so that predicate pushdown does not evaluate them twice.

    Spark pushes a filter through a projection by inlining the projection's expressions into it. It cannot do
    that through a generator, so the columns are emitted by a single-row generator.
    """
    return explode_records([columns])
