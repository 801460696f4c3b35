"""Token counts of documents without making their ids.

Each task cuts its texts into pieces at pre-token boundaries, has the library
count the tokens of every distinct piece once, joins these counts to the
pieces of each document and sums. Nothing is shuffled, and no id is kept for
a document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from regionlens.llm.pieces import piece_encoder, read_tokenizer
from regionlens.llm.textscan import slices


def token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row for each document: doc_id, n_bytes (UTF-8) and n_tokens.

    A null text counts as empty; repeated rows and null ids are kept, and
    other columns are ignored.
    """
    tokenizer = read_tokenizer(tokenizer_path)

    def count(batches):
        encoder = piece_encoder(tokenizer)
        for batch in batches:
            for a, b, buf, offsets in slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[a:b], pa.array(np.diff(offsets)),
                     pa.array(encoder.token_counts(buf, offsets))], names=["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
