"""Byte-level BPE over a corpus: every distinct word is encoded once.

Token boundaries always fall where white space follows other characters, so a
text splits there into words (with the white space before them) whose ids, joined
by position, are the ids of the whole text. Blocks of documents send their
distinct words to buckets; a bucket encodes each of its words once for all blocks
and sends the ids back. Decoding looks every id up in the table of pieces, whose
size the vocabulary bounds.
"""

from __future__ import annotations

import hashlib
import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.llm import blocks

#: White space as the tokenizer's split pattern sees it; the four separators are not part of it.
WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
#: A block's distinct words take several times its text while a task holds them.
BLOCK_BYTES = 16 << 20
BUCKET_BYTES = 32 << 20


@lru_cache(maxsize=2)
def _tokenizer(model: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def _pieces(model: str) -> list[bytes]:
    """Bytes of every id. The vocabulary spells a byte as a printable character:
    itself where it is printable, else the next free one from code point 256 on."""
    spec = json.loads(model)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    pieces = {i: bytes(byte[c] for c in piece) for piece, i in spec["model"]["vocab"].items()}
    pieces |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return [pieces.get(i, b"") for i in range(max(pieces) + 1)]


def _split(texts: pa.ChunkedArray) -> tuple[list[list[str]], list[str]]:
    """The words of every text, equal ones as one object, and all distinct words."""
    words: dict[str, str] = {}
    split = []
    for text in texts:
        found = WORD.findall(text.as_py())
        split.append([*map(words.setdefault, found, found)])
    return split, [*words]


def _by_bucket(words: list[str], buckets: int) -> dict[int, list[str]]:
    dealt: dict[int, list[str]] = {}
    for word in words:
        dealt.setdefault(blocks.bucket_of(word, buckets), []).append(word)
    return dealt


def encode(docs: DataFrame, model: str, row_id: str = "doc_id", text: str = "text",
           digests: bool = False) -> DataFrame:
    """Token ids of every whole text, one row for each row of ``docs``.

    ``model`` is the JSON text of a byte-level BPE tokenizer. Special tokens are not
    added; where a text spells one out, it gets that token's id, as the tokenizer does.
    A null text counts as empty and has no ids. Other columns are left out.

    Returns ``row_id`` and ``ids`` (array of int), or with ``digests`` the columns
    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the text decoded from the ids), which are small whatever
    the length of a text.
    """
    buckets = blocks.text_bytes(docs, text) // BUCKET_BYTES + 1
    texts = blocks.parcels(docs.select(F.col(row_id).alias("row_id"), F.coalesce(text, F.lit("")).alias("text")),
                           "text", BLOCK_BYTES)

    def answers(packed: list[bytes]) -> list[bytes]:
        asked = [blocks.unpack_strings(p) for p in packed]
        words = list(dict.fromkeys(w for part in asked for w in part))
        ids: dict[str, str] = {}
        pieces = _pieces(model)
        for at in range(0, len(words), 20_000):
            some = words[at:at + 20_000]
            encoded = _tokenizer(model).encode_batch_fast(some, add_special_tokens=False)
            for word, found in zip(some, (e.ids for e in encoded), strict=True):
                ids[word] = ",".join(map(str, found))
                if digests and (back := b"".join([pieces[i] for i in found]).decode("utf-8", "replace")) != word:
                    ids[word] += "=" + back
        return [blocks.pack_strings([ids[w] for w in part]) for part in asked]

    def use(parcels: pa.Table, answered: pa.Table) -> pa.Table:
        table = blocks.unpacked(parcels)
        ids: dict[str, str] = {}
        packed = blocks.by_question(answered).get(0, {})
        split, distinct = _split(table["text"])
        for bucket, words in _by_bucket(distinct, buckets).items():
            ids.update(zip(words, blocks.unpack_strings(packed[bucket]), strict=True))
        if not digests:
            found = [",".join(map(ids.__getitem__, words)) for words in split]
            return pa.table({row_id: table["row_id"], "ids": pa.array(
                [np.fromstring(x, np.int32, sep=",") for x in found], pa.list_(pa.int32()))})
        # words that decode to something else come with it
        changed = {w: x.partition("=") for w, x in ids.items() if "=" in x}
        ids |= {w: x for w, (x, _, _) in changed.items()}
        out = []
        for words in split:
            found = ",".join(map(ids.__getitem__, words))
            text = "".join([changed[w][2] if w in changed else w for w in words] if changed else words)
            out.append((found.count(",") + 1 if found else 0, hashlib.sha256(found.encode()).hexdigest(),
                        hashlib.sha256(text.encode()).hexdigest()))
        counts, of_ids, of_texts = zip(*out, strict=True) if out else ((), (), ())
        return pa.table({row_id: table["row_id"], "n_tokens": pa.array(counts, pa.int64()),
                         "ids_sha256": pa.array(of_ids, pa.string()), "decoded_sha256": pa.array(of_texts, pa.string())})

    def words_of(parcels: pa.Table) -> dict[int, bytes]:
        _, distinct = _split(blocks.unpacked(parcels)["text"])
        return {b: blocks.pack_strings(words) for b, words in _by_bucket(distinct, buckets).items()}

    asked = blocks.ask(texts, words_of)
    kind = docs.schema[row_id].dataType.simpleString()
    schema = f"`{row_id}` {kind}, " + ("n_tokens bigint, ids_sha256 string, decoded_sha256 string"
                                       if digests else "ids array<int>")
    return (texts.groupBy("block").cogroup(blocks.answer(asked, answers).groupBy("block"))
            .applyInArrow(use, schema))


def decode(encoded: DataFrame, model: str, ids: str = "ids") -> DataFrame:
    """Adds ``text``, decoded from the array column ``ids``, to every row.

    The pieces of all ids are one constant of the plan, so a row looks its ids up
    where it is. Null ids give a null text, no ids an empty one; ids outside the
    vocabulary give nothing. Bytes that are not UTF-8 decode to U+FFFD.
    """
    pieces = F.split(F.lit(",".join(p.hex() for p in _pieces(model))), ",")
    spelled = F.transform(F.col(ids), lambda i: F.coalesce(F.get(pieces, i), F.lit("")))
    return encoded.withColumn("text", F.make_valid_utf8(F.unhex(F.array_join(spelled, "")).cast("string")))

