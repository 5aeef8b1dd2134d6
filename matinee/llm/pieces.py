"""SentencePiece encoding and decoding of DataFrames, without a shuffle.

Results match the sentencepiece library, which is required only on the driver to load the
vocabulary. Rows are processed independently, so null and duplicate document ids pass through, and
empty input produces empty output.
"""

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matinee.llm.batches import split_batches
from matinee.llm.expressions import to_valid_utf8
from matinee.llm.piece_model import PieceModel

MODEL_FILE = "piece_bpe_32k.model"


def load_model(path: str | None = None) -> PieceModel:
    """Load the model from ``path``, defaulting to ``MODEL_FILE`` under ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give a model's path, or set TOKENIZER_DIR to the folder of {MODEL_FILE}"
        )
    return PieceModel(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def encode(
    documents: DataFrame,
    model: PieceModel,
    add_bos: bool = False,
    add_eos: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Encode ``doc_id, text`` rows as ``doc_id, ids``, optionally adding BOS and EOS tokens.

    Null or empty text produces no other tokens. ``round_trip`` also decodes the ids into a
    ``decoded`` column, which avoids sending them to a second set of Python workers.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            ids = model.encode(batch["text"], add_bos, add_eos)
            encoded = batch.select(["doc_id"]).append_column("ids", ids)
            yield (
                encoded.append_column("decoded", model.decode(ids))
                if round_trip
                else encoded
            )

    schema = f"{documents.select('doc_id').schema.toDDL()}, ids ARRAY<INT>"
    texts = documents.select("doc_id", to_valid_utf8().alias("text"))
    return texts.mapInArrow(
        encode_batches, f"{schema}, decoded STRING" if round_trip else schema
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``doc_id, ids`` rows to ``doc_id, text``.

    A null list decodes to an empty string, a null or out-of-range id to the unknown piece, and an
    invalid UTF-8 byte to U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids"):
            yield batch.select(["doc_id"]).append_column(
                "text", model.decode(batch["ids"])
            )

    id_lists = encoded.select("doc_id", col("ids").try_cast("array<int>").alias("ids"))
    return id_lists.mapInArrow(
        decode_batches, f"{id_lists.select('doc_id').schema.toDDL()}, text STRING"
    )
