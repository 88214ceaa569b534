"""Adding columns that are computed from whole texts, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from linecraft.llm.words import pieces


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without the columns called like one of ``names`` (in any case), so that new ones can take their place."""
    taken = {n.lower() for n in names}
    return df.select(*[f"`{c}`" for c in df.columns if c.lower() not in taken])


def add_text_columns(
    df: DataFrame,
    column: str,
    compute: Callable[[pa.Array], dict[str, object]],
    schema: str,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add the columns in ``schema`` (a DDL string), which ``compute`` makes from the texts in ``column``.

    ``compute`` gets an Arrow array of texts and returns an array for each new
    column.  A task holds a few megabytes of text at a time and needs nothing
    from other tasks, so a lost executor costs only its own batches.  ``keep``
    names the input columns to return (default: all).  An input column with the
    name of a new one is replaced.
    """
    new = StructType.fromDDL(schema)
    names = {f.name.lower() for f in new}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in names]
    inputs = df.select(*[f"`{c}`" for c in dict.fromkeys([*kept, column])])
    out = StructType([*[inputs.schema[c] for c in kept], *new])
    fields = {f.name: f for f in new}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = {name: to_arrow_type(f.dataType) for name, f in fields.items()}
        for piece in pieces(batches, column):
            made = compute(piece.column(column))
            arrays = [piece.column(c) for c in kept]
            arrays += [x if isinstance(x := made[n], pa.Array) else pa.array(x, type=t) for n, t in types.items()]
            yield pa.RecordBatch.from_arrays(arrays, names=[*kept, *types])

    return inputs.mapInArrow(run, out)


def text_rows(df: DataFrame, column: str, compute: Callable[[pa.Array], dict[str, object]], schema: str) -> DataFrame:
    """A table of what ``compute`` finds in each few megabytes of text, such as partial counts.

    ``compute`` returns columns of any equal length, as named in ``schema``.
    """
    fields = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        for piece in pieces(batches, column):
            made = compute(piece.column(column))
            yield pa.RecordBatch.from_arrays([pa.array(made[f.name], type=to_arrow_type(f.dataType)) for f in fields], names=fields.names)

    return df.select(column).mapInArrow(run, fields)
