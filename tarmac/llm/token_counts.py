"""Token counts of whole texts, without keeping any ids.

Texts go through the tokenizer in calls of about equal bytes, however long or
short they are.  Longer ones are split at single blanks between word
characters, where no token of the supported tokenizers can reach across.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.batches import limit_batches

#: Characters passed to the tokenizer at once, and from which on a text is split.
CALL_SIZE = 1 << 16
BOUNDARY = re.compile(r"(?<=\w) (?=\w)")


def split_text(text: str, size: int, keep_blank: bool = True) -> Iterator[str]:
    """Parts of ``size`` characters or little more, cut at blanks between word characters.

    Each blank opens the next part, or is left out where the tokenizer puts one
    before every text by itself.  Without such a place the rest stays whole.
    """
    start = 0
    while len(text) - start > size and (cut := BOUNDARY.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start() if keep_blank else cut.end()
    yield text[start:]


@cache
def _counter(definition: bytes, pieces: bool) -> tuple[Callable[[list[str]], list[int]], bool]:
    """This worker's function from texts to token counts, and whether parts keep their first blank."""
    if pieces:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)], False
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], True


def _count(definition: Broadcast, pieces: bool, size: int):
    def count(column: pa.Array) -> pa.Array:
        lengths, keep_blank = _counter(definition.value, pieces)
        totals = [0] * len(column)
        parts: list[str] = []
        owners: list[int] = []
        held = 0

        def flush() -> None:
            for owner, n in zip(owners, lengths(parts), strict=True):
                totals[owner] += n
            parts.clear()
            owners.clear()

        for row, value in enumerate(column):
            for part in split_text(value.as_py() or "", size, keep_blank):
                parts.append(part)
                owners.append(row)
                held += len(part)
                if held >= size:
                    flush()
                    held = 0
        if parts:
            flush()
        return pa.array(totals, pa.int64())

    return count


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", size: int = CALL_SIZE) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of each text.

    ``tokenizer`` is the path of a file for the tokenizers library (.json) or
    for sentencepiece (.model).  Counts are those of the library for the whole
    text, without tokens for its begin and end; strings of special tokens in a
    text count as the library has it.  Null or empty texts have none.  Other
    columns and repeated rows pass through; columns of the two new names are
    replaced.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    definition = spark.sparkContext.broadcast(Path(tokenizer).read_bytes())
    count = F.arrow_udf(_count(definition, tokenizer.endswith(".model"), size), "long")
    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": count(F.col(text))})
