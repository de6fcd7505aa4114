"""Byte-pair encoding of whole texts, and back, with long texts encoded in parallel.

A text is cut at white space, which no token spans, so its words are encoded by themselves and
each different word only once per task. Text without white space can be of any length too, and
there a cut may fall inside a token. Such a run is encoded by halves, which may lie in different
tasks, and the halves are joined two by two like the branches of a tree: the tokens around a join
are encoded once more in a window that grows until it repeats a token of either side. Whether two
tokens may follow each other depends on those two alone, so from there on both sides are right.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import with_row_key
from lakeshore.llm.packing import default_tokenizer, word_encoder

#: Bytes of a part of a text, which one task encodes; a longer text is dealt out to several.
PART_BYTES = 65_536
#: Symbols of text without any split that are encoded at once; more are halved.
UNSPLIT = 128
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_PARTS = "row_key struct<file: long, row: long>, id long, part long, joins boolean, is_run boolean, data binary"


class TreeEncoder:
    """Token ids of texts for a BPE tokenizer whose tokens never span white space. Ids are little-endian unsigned
    32-bit numbers; no special tokens are added, but those that a text spells out become one token each."""

    def __init__(self, tokenizer_file: str, part_bytes: int = PART_BYTES):
        from tokenizers import Tokenizer

        self.tokenizer, self.part_bytes = Tokenizer.from_file(tokenizer_file), part_bytes
        self.suffix = self.tokenizer.model.end_of_word_suffix or ""
        self.special = {token.content: number for number, token in self.tokenizer.get_added_tokens_decoder().items()}
        self._special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self._short = word_encoder(tokenizer_file)

    def symbols(self, token: int) -> str:
        """The characters of the model's alphabet that a token stands for."""
        return self.tokenizer.id_to_token(token).removesuffix(self.suffix)

    def pieces(self, run: bytes) -> Iterator[str]:
        """What the tokenizer splits text without white space into, in the model's alphabet."""
        text, at = run.decode("utf-8", "replace"), 0
        for special in [*self._special.finditer(text), None]:
            plain = self.tokenizer.normalizer.normalize_str(text[at:special.start() if special else None])
            yield from (piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain))
            if special:
                yield special[0]
                at = special.end()

    def piece(self, symbols: str) -> list[int]:
        """Ids of one piece: whole if it is short, else by halves."""
        if symbols in self.special:
            return [self.special[symbols]]
        if len(symbols) <= UNSPLIT:
            return [token.id for token in self.tokenizer.model.tokenize(symbols)]
        middle = len(symbols) // 2
        return self.join(self.piece(symbols[:middle]), self.piece(symbols[middle:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Ids of two adjoining parts of one piece, from those of each part alone."""
        reach = 4
        while True:
            a, b = left[-reach:], right[:reach]
            texts = [self.symbols(token) for token in (*a, *b)]
            ends = np.cumsum([len(t) for t in texts]).tolist()
            window = self.tokenizer.model.tokenize("".join(texts))
            window_ids = [token.id for token in window]
            window_ends = np.cumsum([len(self.symbols(token)) for token in window_ids]).tolist()
            places = {place: k for k, place in enumerate(zip(window_ends, window_ids))}
            # A token that ends in the same place in both is the same token, as its length goes with its id.
            first = next(((k + 1, places[p] + 1) for k, p in enumerate(zip(ends, a)) if p in places), None)
            last = next(((k + 1, places[p] + 1) for k, p in enumerate(zip(ends[len(a):], b)) if p in places), None)
            if reach >= len(left):
                first = (0, 0)
            if reach >= len(right):
                last = (len(b), len(window))
            if first and last:
                return left[:len(left) - len(a) + first[0]] + window_ids[first[1]:last[1]] + right[last[0]:]
            reach *= 2

    def words(self, text: bytes) -> bytes:
        """Ids of a text."""
        long = [word for word in text.split() if len(word) > UNSPLIT] if len(text) > UNSPLIT else []
        if not long:
            return self._short(text)
        out, at = [], 0
        for word in long:
            start = text.index(word, at)
            out += [self._short(text[at:start]), *(_packed(self.piece(p)) for p in self.pieces(word))]
            at = start + len(word)
        return b"".join([*out, self._short(text[at:])])

    def parts(self, text: bytes) -> Iterator[tuple[bool, bool, bytes]]:
        """A long text in parts: whether a part goes on inside the last piece of the one before, whether it holds pieces
        of text without white space (one a line) instead of plain text, and the part."""
        at = 0
        while at < len(text):
            stop = at + self.part_bytes
            if stop < len(text):
                space = max(text.rfind(mark, at, stop) for mark in (b" ", b"\t", b"\n", b"\v", b"\f", b"\r"))
                if space < 0:
                    found = _SPACE.search(text, stop)
                    stop = found.start() if found else len(text)
                    yield from self._run_parts(self.pieces(text[at:stop]))
                    at = stop
                    continue
                stop = space + 1
            yield False, False, text[at:stop]
            at = stop

    def _run_parts(self, pieces: Iterator[str]) -> Iterator[tuple[bool, bool, bytes]]:
        short, size = [], 0
        for piece in [*pieces, None]:
            if short and (piece is None or size + len(piece) > self.part_bytes):
                yield False, True, "\n".join(short).encode()
                short, size = [], 0
            if piece is not None and len(piece) > self.part_bytes:
                for k in range(0, len(piece), self.part_bytes):
                    yield k > 0, True, piece[k:k + self.part_bytes].encode()
            elif piece is not None:
                short.append(piece)
                size += len(piece) + 1


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@lru_cache(1)
def _encoder(tokenizer_file: str, part_bytes: int) -> TreeEncoder:
    """One encoder per Python worker, however many tasks and batches it gets."""
    return TreeEncoder(tokenizer_file, part_bytes)


@lru_cache(1)
def _decoder(tokenizer_file: str) -> Callable[[bytes], str]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    if tokenizer.decoder is not None:
        return lambda ids: tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)
    # Without a decoder of its own, a tokenizer puts spaces between its tokens; a table does that several times faster.
    tokens = np.array([tokenizer.id_to_token(k) for k in range(tokenizer.get_vocab_size())], object)
    return lambda ids: " ".join(tokens[np.frombuffer(ids, "<u4")])


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 part_bytes: int = PART_BYTES, decode: bool = False) -> DataFrame:
    """``(id long, ids binary)`` per row: the token ids of its whole text, little-endian unsigned 32-bit numbers. With ``decode``
    comes ``decoded string``, the text that the ids stand for; it is made where the ids are, which takes fewer Python workers
    than :func:`decode_ids` afterwards.

    Null, empty and blank texts have no ids. Rows that repeat are encoded as often as they come. An empty table gives
    an empty result; other columns are ignored. The parts of a text longer than ``part_bytes`` go to different tasks.
    """
    rows = with_row_key(docs, "row_key").select("row_key", F.col(id_col).cast("long").alias("id"),
                                                F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    is_long, fields = F.octet_length("text") > part_bytes, "ids binary, decoded string" if decode else "ids binary"
    names = [f.split()[0] for f in fields.split(", ")]

    def encoder() -> TreeEncoder:
        return _encoder(tokenizer_file, part_bytes)

    def outputs(ids: pa.Array) -> list[pa.Array]:
        return [ids, pa.array((_decoder(tokenizer_file)(x.as_py()) for x in ids), pa.string())] if decode else [ids]

    @F.arrow_udf(f"struct<{fields.replace(' ', ':').replace(',:', ',')}>")
    def encode(texts: pa.Array) -> pa.Array:
        words = encoder().words
        return pa.StructArray.from_arrays(outputs(pa.array((words(t.as_py()) for t in texts), pa.binary())), names)

    @F.arrow_udf("binary")
    def encode_part(runs: pa.Array, parts: pa.Array) -> pa.Array:
        of = encoder()
        return pa.array((b"".join(_packed(of.piece(p)) for p in part.decode().split("\n")) if run else of.words(part)
                         for run, part in zip(runs.to_pylist(), parts.to_pylist())), pa.binary())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                key, name, text = batch.slice(row, 1).columns
                joins, runs, parts = zip(*encoder().parts(text[0].as_py()))
                same = pa.array(np.zeros(len(parts), np.int64))
                yield pa.RecordBatch.from_arrays([key.take(same), name.take(same), pa.array(range(len(parts)), pa.int64()), pa.array(joins),
                                                  pa.array(runs), pa.array(parts, pa.binary())],
                                                 ["row_key", "id", "part", "joins", "is_run", "data"])

    def gather(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        done: list[bytes] = []
        piece: list[list[int]] = []
        for joins, ids in zip(table["joins"].to_pylist(), table["ids"].to_pylist()):
            if not joins:
                done.append(_packed(_joined(encoder(), piece)))
                piece = []
            piece.append(np.frombuffer(ids, "<u4").tolist())
        done.append(_packed(_joined(encoder(), piece)))
        return pa.table([table["id"][:1], *outputs(pa.array([b"".join(done)], pa.binary()))], names=["id", *names])

    short = rows.where(~is_long).select("id", encode("text").alias("found")).select("id", "found.*")
    parts = rows.where(is_long).mapInArrow(cut, _PARTS).repartition("row_key", "part")
    long = parts.select("row_key", "id", "part", "joins", encode_part("is_run", "data").alias("ids")).groupBy(
        "row_key").applyInArrow(gather, f"id long, {fields}")
    return short.union(long)


def _joined(encoder: TreeEncoder, parts: list[list[int]]) -> list[int]:
    """Neighbours are joined two by two until one is left."""
    while len(parts) > 1:
        parts = [encoder.join(*parts[k:k + 2]) if k + 1 < len(parts) else parts[k] for k in range(0, len(parts), 2)]
    return parts[0] if parts else []


def decode_ids(ids: Column, tokenizer_file: str) -> Column:
    """The text that a column of ids from :func:`encode_texts` stands for, special tokens included; null for null."""
    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return pa.array((_decoder(tokenizer_file)(x.as_py()) if x.is_valid else None for x in column), pa.string())

    return decode(ids)


def encode_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of tokens of each of the ``documents``, with the SHA-256 of its ids and of the text decoded from them."""
    tokenizer_file = default_tokenizer()
    encoded = encode_texts(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer_file, decode=True)
    return encoded.select(
        F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
