"""Pack tokenized documents into training sequences with balanced attention cost.

Each Spark task tokenizes its own documents and packs them group by group, a
group being a bounded number of tokens, so nothing is shuffled and no task holds
more than one group.  Long documents first fill whole sequences.  The rest is
assigned in descending length, each to the sequence with the lowest estimated
cost (linear plus quadratic in the length of its pieces) that has room.  Pieces
that fit nowhere are cut into the remaining room, so a group wastes less than
one sequence.

Defined results for odd input: a null text counts as empty, and an empty
document is one end token; repeated rows are packed each on its own; an empty
table gives no pieces.  The string ``<|endoftext|>`` in a text is one token, as
in the vocabulary; other strings that look like special tokens are plain text.
Texts and runs of white space may have any length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

GROUP_TOKENS = 1_500_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
PUNCTUATION = {*".,;:!?"}
KNOWN_WORDS, KNOWN_LENGTH = 800_000, 40


def _ends_sure(piece: str) -> bool:
    """Whether the last character is surely no white space for any tokenizer."""
    return piece[-1:].isalnum() or "!" <= piece[-1:] <= "~"


class Encoder:
    """Encodes with a tokenizer file, and remembers the ids of frequent words.

    Byte-level BPE never merges across a space that follows another character
    than white space, nor across punctuation after an ASCII letter, so texts are
    cut there and each word is encoded on its own, with the space before it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}  # ids as 32-bit numbers

    def whole(self, text: str) -> bytes:
        # Text from outside may hold halves of surrogate pairs, which have no UTF-8 form.
        valid = text.encode("utf-8", "replace").decode()
        return np.array(self.tokenizer.encode(valid, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def word(self, piece: str) -> bytes:
        """The ids of a piece that follows a space, with that space."""
        found = self.known.get(piece)
        if found is None:
            if piece[-1:] in PUNCTUATION and piece[-2:-1].isascii() and piece[-2:-1].isalpha():
                found = self.word(piece[:-1]) + self.whole(piece[-1])
            else:
                found = self.whole(" " + piece)
            if len(piece) <= KNOWN_LENGTH and len(self.known) < KNOWN_WORDS and _ends_sure(piece):
                self.known[piece] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        first, *pieces = text.split(" ")
        ids = [*map(self.known.get, pieces)]
        if _ends_sure(first) and None not in ids:
            return np.frombuffer(self.whole(first) + b"".join(ids), dtype="<u4")
        out = []
        start = None if _ends_sure(first) else [first]  # pieces that can't be cut from what follows
        if start is None:
            out.append(self.whole(first))
        for own, piece in zip(ids, pieces):
            if start is not None:
                start.append(piece)
                if _ends_sure(piece):
                    out.append(self.whole(" ".join(start)))
                    start = None
            elif own is not None:
                out.append(own)
            elif _ends_sure(piece):
                out.append(self.word(piece))
            else:
                start = ["", piece]
        if start is not None:
            out.append(self.whole(" ".join(start)))
        return np.frombuffer(b"".join(out), dtype="<u4")


@cache
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, loaded once by each Python worker."""
    return Encoder(path)


def assign(lengths: np.ndarray, capacity: int, quadratic: float = 1 / 2048) -> list[tuple[int, int, int, int]]:
    """Pack documents of these lengths; returns (document, start, length, sequence) pieces."""
    pieces, rest, sequence = [], [], 0
    for doc, n in enumerate(lengths.tolist()):
        start = 0
        while n - start >= capacity:
            pieces.append((doc, start, capacity, sequence))
            start, sequence = start + capacity, sequence + 1
        if n > start:
            rest.append((n - start, doc, start))
    count = -(-sum(r[0] for r in rest) // capacity)
    room, cost = np.full(count, capacity), np.zeros(count)
    left = []

    def put(doc: int, start: int, n: int, at: int) -> None:
        pieces.append((doc, start, n, sequence + at))
        room[at] -= n
        cost[at] += n + quadratic * n * n

    for n, doc, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        at = int(np.argmin(np.where(room >= n, cost, np.inf)))
        if room[at] >= n:
            put(doc, start, n, at)
        else:
            left.append((n, doc, start))
    for n, doc, start in left:
        while n:
            at = int(np.argmax(room))
            part = min(n, int(room[at]))
            put(doc, start, part, at)
            start, n = start + part, n - part
    return pieces


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048) -> DataFrame:
    """Pieces of the documents (``doc_id``, ``text``): where each piece starts and where it is packed.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file (JSON) that every executor can read.
    """
    def packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode
        first = TaskContext.get().partitionId() << 33
        ids: list[np.ndarray] = []
        keys: list = []
        held = 0

        def flush() -> pd.DataFrame:
            nonlocal first, ids, keys, held
            rows, used = [], {}
            pieces = assign(np.array([len(x) for x in ids]), capacity)
            for doc, start, n, sequence in pieces:
                at = used.get(sequence, 0)
                used[sequence] = at + n
                rows.append((keys[doc], start, n, zlib.crc32(ids[doc][start:start + n].tobytes()), len(ids[doc]),
                             first + sequence, at))
            first += len(used)
            ids, keys, held = [], [], 0
            names = [x.split()[0] for x in PIECES.split(", ")]
            return pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

        for frame in frames:
            for key, text in zip(frame["doc_id"], frame["text"]):
                ids.append(np.append(encode(text or ""), np.uint32(end_id)))
                keys.append(key)
                held += len(ids[-1])
                if held >= GROUP_TOKENS:
                    yield flush()
        if ids:
            yield flush()

    return docs.select("doc_id", "text").mapInPandas(packed, PIECES)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all of ``documents`` into sequences of 2048 tokens."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file())
