"""Small column helpers shared by the text operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def unused_name(df: DataFrame, stem: str) -> str:
    """``stem``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def row_key(doc_id: Column, text: Column) -> Column:
    """A key that only rows with the same id and the same text share.

    Rows without an id are thereby told apart by their text; exact repeats of
    a row share the key and are always treated alike.
    """
    return F.struct(doc_id.alias("id"), F.xxhash64(text).alias("text"))


def release_memory() -> None:
    """Give memory that Arrow has finished with back to the system.

    Python workers live on between stages, and what each of them keeps adds up.
    """
    pa.default_memory_pool().release_unused()


def struct_array(rows: list[tuple], schema: T.StructType) -> pa.Array:
    """``rows`` as the Arrow array that a struct-valued UDF returns."""
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema.fields]
    return pa.StructArray.from_arrays(
        [pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(columns, schema.fields, strict=True)],
        schema.names)
