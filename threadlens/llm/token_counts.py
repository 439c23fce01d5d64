"""How many tokens a SentencePiece model makes of each text.

Only lengths leave the tasks.  Texts are handed to the tokenizer in groups of about equal bytes.
A long text is first cut where no token can reach across: before a space between two words, if the
vocabulary holds no piece with a space after another character.  The tokenizer puts a space before
every text, which stands for the one that the cut leaves out, so the counts of the parts add up.
A very long run without such a place stays whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.graph import with_texts

SPACE = "▁"
"""How pieces write a space; in a text it counts as one."""
PART = 1 << 14
"""Characters after which the next safe place ends a part."""
GROUP = 1 << 18
"""Characters that the tokenizer gets at once, unless one part is longer."""
_CUT = re.compile(f"[^ {SPACE}] (?=[^ {SPACE}])")


def _divisible(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether spaces start pieces and texts reach the merges unchanged."""
    pieces = (model.id_to_piece(number) for number in range(model.get_piece_size()))
    return (all(SPACE not in piece.lstrip(SPACE) for piece in pieces)
            and model.normalize("ﬁ A  b ") == f"{SPACE}ﬁ{SPACE}A{SPACE * 2}b{SPACE}")


def parts(text: str, size: int = PART) -> Iterator[str]:
    """``text`` in parts of a little over ``size`` characters, without the spaces between them."""
    begin = 0
    while len(text) - begin > size and (cut := _CUT.search(text, begin + size)):
        yield text[begin:cut.start() + 1]
        begin = cut.end()
    yield text[begin:]


def _counter(model_bytes: bytes):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        divisible = _divisible(model)
        for batch in batches:
            total = np.zeros(batch.num_rows, np.int64)
            group, owners, held = [], [], 0

            def encode() -> None:
                np.add.at(total, owners, [len(ids) for ids in model.encode(group, num_threads=1)])

            for row, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                for part in parts(text) if divisible else [text]:
                    if group and held + len(part) > GROUP:
                        encode()
                        group, owners, held = [], [], 0
                    group.append(part)
                    owners.append(row)
                    held += len(part)
            if group:
                encode()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(total)],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    return counted


def token_counts(documents: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row of ``documents``.

    ``model_path`` names a SentencePiece model that the driver can read; tasks get its bytes.  No
    special tokens are added, and their names within a text are ordinary text.  Null and empty
    texts have no bytes and no tokens.  Repeated rows stay repeated; other columns are ignored.
    """
    with open(model_path, "rb") as file:
        model_bytes = file.read()
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return (with_texts(documents).select("doc_id", "text", size.alias("n_bytes"))
            .mapInArrow(_counter(model_bytes), f"doc_id {doc_id}, n_bytes long, n_tokens long"))
