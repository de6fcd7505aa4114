"""Hierarchical packing of tokenised documents into training sequences.

There are several context sizes, each twice the one before. Full windows of the longest size are
cut from long documents directly. Any other document, and what is left of a long one, goes to the
tier of the shortest context that holds it, and is packed into windows of that size. The longest
tier comes first; the gaps in its windows are filled exactly from shorter documents, cutting the
last piece. So a document is cut only to fill a gap, and no window needs padding. Step groups then
get sequences so that their token counts balance. Packing works on bounded groups
of documents inside each task, so it needs no shuffle; a task that runs again gives the same
sequences.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Longest and shortest context size.
WINDOW, SHORTEST_WINDOW = 2048, 256
#: Tokens that are packed together, words whose ids a task remembers, and token ids per step group.
GROUP_TOKENS, CACHED_WORDS, STEP_TOKENS = 4_000_000, 500_000, 65_536
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "tier int, step_group long")


def word_encoder(tokenizer_file: str) -> Callable[[bytes], bytes]:
    """Token ids of a UTF-8 text as little-endian unsigned 32-bit numbers, no special tokens added.

    For a tokenizer whose tokens never span white space. Each word is encoded once and remembered.
    Plain Latin words go straight to the tokenizer's merge model after its own splitting pattern;
    anything else passes through the whole tokenizer.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(tokenizer_file)
    as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    # Latin-1 letters; é and its like appear in the model as the characters that stand for their bytes.
    accents = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in map(chr, (*range(0xDF, 0xF7), *range(0xF8, 0x100)))}
    plain = re.compile("([a-zß-öø-ÿ]+)([.,!?;:]?)")

    def ids(numbers: list[int]) -> bytes:
        return np.array(numbers, "<u4").tobytes()

    class Known(dict):
        """Ids by what they encode; forgotten together when there are too many."""

        def __init__(self, encode: Callable):
            super().__init__()
            self.encode = encode

        def __missing__(self, part):
            if len(self) > CACHED_WORDS:
                self.clear()
            found = self[part] = self.encode(part)
            return found

    marks = Known(lambda mark: ids(tokenizer.encode(mark, add_special_tokens=False).ids))
    stems = Known(lambda letters: ids([t.id for t in tokenizer.model.tokenize(letters.translate(accents))]))

    def encode(word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if found := plain.fullmatch(text.lower()):
            return stems[found[1]] + marks[found[2]]
        return marks.encode(text)

    words = Known(encode)
    return lambda text: b"".join(map(words.__getitem__, text.split()))


def pack(lengths: list[int], window: int = WINDOW, shortest: int = SHORTEST_WINDOW) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces ``(document, start, length)`` for documents of these lengths.

    Every sequence fills a context size from ``shortest`` to ``window``. Only what the last documents leave is cut
    into smaller powers of two, so that nothing needs padding.
    """
    sequences, by_length = [], [[] for _ in range(window.bit_length())]
    for doc, length in enumerate(lengths):
        whole = length - length % window
        sequences += [[(doc, at, window)] for at in range(0, whole, window)]
        if length > whole:
            by_length[(length - whole).bit_length() - 1].append((length - whole, doc, whole))
    for pieces in by_length:
        pieces.sort()
    open_: list[tuple[int, int, int]] = []
    size = room = 0
    low, high = 0, len(by_length) - 1  # all that is left lies between these
    while True:
        while low <= high and not by_length[high]:
            high -= 1
        if low > high:
            break
        if not open_:
            # The longest document left names the tier.
            size = room = max(min(shortest, window), 1 << (by_length[high][-1][0] - 1).bit_length())
        # The longest document that fits; when none does, the shortest is cut.
        k = min(high, room.bit_length() - 1)
        while k >= low and not (by_length[k] and by_length[k][0][0] <= room):
            k -= 1
        if k >= low:
            pieces = by_length[k]
            length, doc, at = pieces.pop(bisect_left(pieces, (room + 1,)) - 1)
        else:
            while not by_length[low]:
                low += 1
            whole, doc, at = by_length[low].pop(0)
            length, rest = room, whole - room
            insort(by_length[rest.bit_length() - 1], (rest, doc, at + room))
            low = min(low, rest.bit_length() - 1)
        open_.append((doc, at, length))
        room -= length
        if room == 0:
            sequences.append(open_)
            open_ = []
    filled = size - room
    while open_:
        size //= 2
        if filled < size:
            continue
        part, left = [], size
        while left:
            doc, at, length = open_.pop(0)
            part.append((doc, at, min(length, left)))
            if length > left:
                open_.insert(0, (doc, at + left, length - left))
            left -= part[-1][2]
        filled -= size
        sequences.append(part)
    return sequences


def step_groups(sizes: list[int], step_tokens: int) -> list[int]:
    """A group per sequence: longest first, each to the group with the fewest tokens so far."""
    import heapq

    groups = [(0, k) for k in range(max(1, round(sum(sizes) / step_tokens)))]
    chosen = [0] * len(sizes)
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        tokens, group = heapq.heappop(groups)
        chosen[k] = group
        heapq.heappush(groups, (tokens + sizes[k], group))
    return chosen


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, window: int = WINDOW, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack all documents; one row per piece, with its token ids (little-endian unsigned 32-bit).

    ``start`` counts the ids of the document before the piece, ``offset`` those of the sequence.
    ``tier`` is the sequence's length, one of the context sizes or, at the end of a group of documents, a smaller power of two; sequences of one
    ``step_group`` make a training step. Null and blank texts are just the end id. Rows that repeat
    are packed as often as they come. An empty table gives an empty result; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        number = TaskContext.get().partitionId() << 40
        steps = number

        def flush(names: list, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
            nonlocal number, steps
            lengths = [len(t) // 4 for t in texts]
            sequences = pack(lengths, window)
            sizes = [sum(p[2] for p in s) for s in sequences]
            rows = []
            for sequence, size, group in zip(sequences, sizes, step_groups(sizes, STEP_TOKENS)):
                offset = 0
                for doc, start, length in sequence:
                    rows.append((names[doc], start, length, texts[doc][4 * start:4 * (start + length)], lengths[doc],
                                 number, offset, size, steps + group))
                    offset += length
                number += 1
            steps = number
            for at in range(0, len(rows), 4096):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows[at:at + 4096]), (
                        pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(),
                        pa.int64()))], [c.split()[0] for c in PIECES.split(", ")])

        names, texts, tokens = [], [], 0
        for batch in batches:
            for name, text in zip(*(c.to_pylist() for c in batch.columns)):
                names.append(name)
                texts.append(encode(text or b"") + end)
                tokens += len(texts[-1]) // 4
                if tokens >= GROUP_TOKENS:
                    yield from flush(names, texts)
                    names, texts, tokens = [], [], 0
        if texts:
            yield from flush(names, texts)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).mapInArrow(run, PIECES)


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ``documents`` in sequences of up to 2048 tokens; each piece with the CRC-32 of its ids."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return pack_documents(docs, default_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "tier",
        "step_group")
