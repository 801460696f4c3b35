"""Per-document results computed from whole texts, beside the columns to keep."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.llm.textscan import slices


def with_text_results(docs: DataFrame, keep: Sequence[str], schema: str,
                      compute: Callable[[np.ndarray, np.ndarray], dict[str, pa.Array]]) -> DataFrame:
    """Run `compute(bytes, offsets)` over runs of whole texts.

    Returns `document` (a struct of the columns in `keep`, so that no name can
    clash) and the columns of `schema`, one row for each row of `docs`.
    """
    inside = "text" in keep
    document = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document")
    rows = docs.select(document) if inside else docs.select(document, "text")

    def run(batches):
        for batch in batches:
            document = batch.column("document")
            text = document.field(list(keep).index("text")) if inside else batch.column("text")
            for a, b, buf, offsets in slices(text):
                found = compute(buf, offsets)
                yield pa.RecordBatch.from_arrays([document.slice(a, b - a), *found.values()], names=["document", *found])

    return rows.mapInArrow(run, f"document {rows.schema['document'].dataType.simpleString()}, {schema}")
