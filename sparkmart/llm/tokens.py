"""Byte-level BPE: texts to token ids and back, each distinct word encoded once.

Texts are cut where white space follows a word, which is always a border
between tokens.  A block of texts becomes a list of its distinct words and the
position in that list of every word in turn.  Only the lists meet, dealt into
buckets by a hash of the word, so that a word is encoded once however often it
occurs; its ids then return to the blocks and are joined to the texts by position.  Decoding joins every id with
its piece of text; pieces are as many as the vocabulary file has, so they go
to all tasks.
"""

from __future__ import annotations

import json
import os
import pickle
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkmart.session import shuffle_partitions

# Bytes of text whose words are listed together.
BLOCK_BYTES = 1 << 23
# Documents that are decoded at once.
DECODED_AT_ONCE = 500
# Words that a task remembers; should a bucket have more, some are encoded again.
KNOWN_WORDS = 1_000_000
# No UTF-8 text has this byte.
_BORDER = b"\xff"
# All white space of any Unicode version; a text is only cut after other characters.
_SPACES = [chr(c).encode() for c in range(0x3001) if chr(c).isspace() or c == 0x180E]


def read_vocabulary(path: str) -> str:
    """The tokenizer's JSON, once it is known that texts may be cut at white space.

    Raises ValueError for tokenizers other than byte-level BPE, and for those
    that change a text first or have special tokens with white space.
    """
    with open(path, encoding="utf-8") as file:
        content = file.read()
    spec = json.loads(content)
    split = spec.get("pre_tokenizer") or {}
    if spec["model"]["type"] != "BPE" or spec.get("normalizer") or split.get("type") != "ByteLevel" or split.get(
            "add_prefix_space") or not split.get("use_regex", True):
        raise ValueError(f"{path} is not a plain byte-level BPE")
    for token in spec.get("added_tokens", []):
        if token["lstrip"] or token["rstrip"] or token["single_word"] or token["content"].split() != [token["content"]]:
            raise ValueError(f"{path}: the special token {token['content']!r} takes white space")
    return content


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Where each text's words end, and all words in turn."""
    marked = texts.cast(pa.large_binary())
    for space in (b" ", b"\n"):
        marked = pc.replace_substring(marked, space, _BORDER + space)
    content = marked.buffers()[-1]
    data = np.frombuffer(content, np.uint8)
    before = set(np.flatnonzero(np.bincount(data[np.flatnonzero(data == _BORDER[0]) - 1], minlength=256)).tolist())
    for space in _SPACES:
        if space[-1] in before and space + _BORDER in content.to_pybytes():
            marked = pc.replace_substring(marked, space + _BORDER, space)
    split = pc.split_pattern(marked, _BORDER)
    return np.asarray(split.offsets)[1:], split.flatten().dictionary_encode()


def _blocks(texts: pa.Array) -> Iterator[tuple[int, int, int]]:
    """Cuts a batch into blocks: the name of each, its first row and number of rows."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        after = max(first + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
        name = xxhash.xxh64(b"".join(texts.slice(first, after - first).to_pylist()))
        name.update((ends[first:after] - before).tobytes())
        yield name.intdigest() - (1 << 63), first, after - first
        first = after


def _pack(value) -> bytes:
    return zlib.compress(pickle.dumps(value), 1)


def _unpack(packed: bytes):
    return pickle.loads(zlib.decompress(packed))


def _buckets(words: pa.Array, n: int) -> np.ndarray:
    return (pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) % n).astype(np.int32)


def _word_lister(buckets: int):
    """Per block and bucket, the distinct words in order of their first use."""
    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, first, n in _blocks(batch.column("text")):
                words = _words(batch.column("text").slice(first, n))[1].dictionary
                bucket = _buckets(words, buckets)
                order = np.argsort(bucket, kind="stable")
                starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
                sorted_words = words.take(pa.array(order)).to_pylist()
                rows = [_pack(sorted_words[a:b]) for a, b in zip(starts, [*starts[1:], len(order)], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), block)), pa.array(bucket[order][starts]), pa.array(rows, pa.binary())],
                    ["block", "bucket", "value"])

    return list_words


def _position_lister(buckets: int):
    """Per block, its documents, where their words end, the position of every word, and each listed word's bucket."""
    def list_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, first, n in _blocks(batch.column("text")):
                ends, words = _words(batch.column("text").slice(first, n))
                ids = batch.column("doc_id").slice(first, n).to_pylist()
                packed = _pack((ids, ends, words.indices.to_numpy().astype(np.int32), _buckets(words.dictionary, buckets)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.array([buckets], pa.int32()), pa.array([packed], pa.binary())],
                    ["block", "bucket", "value"])

    return list_positions


def _encoder(vocabulary: Broadcast):
    """Replaces lists of words by the lengths of their ids and the ids themselves."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs a task on every core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(vocabulary.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known: dict[bytes, bytes] = {}
        for batch in batches:
            rows = []
            for packed in batch.column("value"):
                words = _unpack(packed.as_buffer())
                if len(known) > KNOWN_WORDS:
                    known.clear()
                new = [w for w in words if w not in known]
                for at in range(0, len(new), 1000):
                    part = new[at:at + 1000]
                    found = tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
                    known.update(zip(part, (np.array(e.ids, "<u4").tobytes() for e in found), strict=True))
                ids = [known[w] for w in words]
                rows.append(_pack((np.fromiter(map(len, ids), np.int32, len(ids)), b"".join(ids))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("bucket"), pa.array(rows, pa.binary())], ["block", "bucket", "value"])

    return encode


def _join(values: pa.Array, keys: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Per run of ``keys`` up to each of ``ends``, the bytes of their ``values`` in turn."""
    taken = values.cast(pa.large_binary()).take(pa.array(keys))
    _, offsets, data = taken.buffers()
    at = np.frombuffer(offsets, np.int64)[:len(taken) + 1] if len(taken) else np.zeros(1, np.int64)
    cuts = at[np.concatenate([[0], ends])]
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(cuts.astype(np.int64)), data or pa.py_buffer(b"")])


def _back_putter(buckets: int):
    """Joins the ids of a block's words, which come first, to its texts."""
    def put_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, of_block = {}, None
        for batch in batches:
            for block, bucket, value in zip(*(batch.column(c) for c in ("block", "bucket", "value")), strict=True):
                if block != of_block:
                    held, of_block = {}, block
                if bucket.as_py() < buckets:
                    # Blocks of equal texts share a name, and their words come more than once.
                    held[bucket.as_py()] = value
                    continue
                doc_ids, ends, positions, bucket_of = _unpack(value.as_buffer())
                if not held.keys() >= set(np.unique(bucket_of).tolist()):
                    raise RuntimeError("the texts changed between two readings; store them before encoding them")
                lengths, ids = zip(*(_unpack(held[b].as_buffer()) for b in sorted(held)), strict=True)
                offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths), dtype=np.int64)])
                words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [
                    None, pa.py_buffer(offsets), pa.py_buffer(b"".join(ids))])
                place = np.empty(len(bucket_of), np.int64)
                place[np.argsort(bucket_of, kind="stable")] = np.arange(len(bucket_of))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), _join(words, place[positions], ends).cast(pa.binary())], ["doc_id", "ids"])
                # Blocks are large, and Arrow would keep their memory.
                del words, ids, positions, place, offsets
                pa.default_memory_pool().release_unused()

    return put_back


def encode(docs: DataFrame, id_col: str, text_col: str, vocabulary: str) -> DataFrame:
    """doc_id and ids of every row of ``docs``: its whole text's token ids, packed as little-endian 32-bit integers.

    ``vocabulary`` comes from ``read_vocabulary``.  Special tokens that stand in
    a text are encoded as such, and none are added.  A null text is empty and
    has no ids.  ``docs`` is read twice and must be stored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    n = shuffle_partitions(spark)
    kind = "block bigint, bucket int, value binary"
    encoded = texts.select("text").mapInArrow(_word_lister(n), kind).repartition(n, "bucket").mapInArrow(
        _encoder(spark.sparkContext.broadcast(vocabulary)), kind)
    return encoded.unionByName(texts.mapInArrow(_position_lister(n), kind)).repartition(n, "block").sortWithinPartitions(
        "block", "bucket").mapInArrow(_back_putter(n), "doc_id bigint, ids binary")


def pieces(vocabulary: str) -> list[bytes]:
    """The bytes of every token id; the vocabulary writes each byte as one visible character."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in visible} | {
        chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(visible)))}
    spec = json.loads(vocabulary)
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    found = [b""] * (max(ids.values(), default=-1) + 1)
    for token, i in ids.items():
        found[i] = bytes(map(byte_of.get, token)) if byte_of.keys() >= set(token) else token.encode()
    return found


def decode(encoded: DataFrame, ids_col: str, vocabulary: str, out: str = "text") -> DataFrame:
    """Adds the text of each row's packed token ids, special tokens included.

    Null ids are an empty text.  Bytes that are no UTF-8, where ids were cut
    within a character, become replacement characters.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(pieces(vocabulary))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(shared.value, pa.binary())
        for batch in (b.slice(at, DECODED_AT_ONCE) for b in batches for at in range(0, len(b), DECODED_AT_ONCE)):
            packed = batch.column(ids_col).fill_null(b"")
            ends = np.cumsum(pc.binary_length(packed).to_numpy(zero_copy_only=False), dtype=np.int64) // 4
            ids = np.frombuffer(b"".join(packed.to_pylist()), "<u4")
            texts = _join(table, ids, ends)
            try:
                texts = texts.cast(pa.large_string())
            except pa.ArrowInvalid:
                texts = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.large_string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts.cast(pa.string())], [*batch.schema.names, out])

    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(join, f"{kind}, `{out}` string")
