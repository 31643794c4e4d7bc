"""SentencePiece encoding and decoding with a table of last tokens per prefix.

Byte-pair merging gives every prefix of a text exactly one last token.  The
encoder therefore walks a text once: an Aho-Corasick automaton names the pieces
that end at each character, and the one that is compatible with the last token
of the prefix before it is the prefix's own last token.  Two tokens are
compatible if merging their joined text gives back just these two.  The ids are
then read from the table backwards.

Texts are handled in chunks that no piece can cross (a run of spaces and the
word after it).  Known chunks cost one look-up; new ones are encoded in sorted
order, so that each continues the table of the prefix it shares with the last.
"""

from __future__ import annotations

import codecs
import heapq
import re
from array import array
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.batches import text_function

SPACE = "▁"
TWO_SPACES = SPACE * 2
CACHED_CHUNKS = 200_000
CACHED_PAIRS = 1_000_000


def _one_mark_per_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


class PieceCoder:
    """Encoder and decoder for one SentencePiece byte-pair model with byte fallback."""

    def __init__(self, model: bytes):
        self._model = model
        table = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(table.get_piece_size())
        self._pieces = [table.id_to_piece(i) for i in ids]
        special = {i for i in ids if table.is_control(i) or table.is_unknown(i) or table.is_unused(i)}
        byte_ids = [i for i in ids if table.is_byte(i)]
        self._byte_ids = {int(self._pieces[i][1:-1], 16): i for i in byte_ids}
        normal = [i for i in ids if i not in special and not table.is_byte(i)]
        self._ids = {self._pieces[i]: i for i in normal}
        self._cost = {self._pieces[i]: -table.get_score(i) for i in normal}
        self._surface = [piece.replace(SPACE, " ").encode() for piece in self._pieces]
        for i in special:
            self._surface[i] = " ⁇ ".encode() if table.is_unknown(i) else b""
        for byte, i in self._byte_ids.items():
            self._surface[i] = bytes([byte])
        crossing = any(SPACE in piece.lstrip(SPACE) for piece in self._ids)
        self._chunk = re.compile("(?s).+" if crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self._build_automaton([piece for piece in self._ids if self.merge(piece) == [piece]])
        self._fits: dict[int, bool] = {}
        self._chunks: dict[str, bytes] = {}  # two generations: what the older one still serves moves to the newer
        self._older: dict[str, bytes] = {}

    def __reduce__(self):
        return PieceCoder, (self._model,)

    def _build_automaton(self, pieces: list[str]) -> None:
        """Aho-Corasick automaton; each state lists the pieces that end there as (id, length), longest first."""
        self._next: list[dict[str, int]] = [{}]
        self._ends: list[tuple[tuple[int, int], ...]] = [()]
        for piece in pieces:
            state = 0
            for char in piece:
                state = self._next[state].setdefault(char, len(self._next))
                if state == len(self._next):
                    self._next.append({})
                    self._ends.append(())
            self._ends[state] = ((self._ids[piece], len(piece)),)
        self._fail = [0] * len(self._next)
        queue = list(self._next[0].values())
        for state in queue:
            self._ends[state] += self._ends[self._fail[state]]
            for char, after in self._next[state].items():
                self._fail[after] = self._step(self._fail[state], char)
                queue.append(after)

    def _step(self, state: int, char: str) -> int:
        while state and char not in self._next[state]:
            state = self._fail[state]
        return self._next[state].get(char, 0)

    def merge(self, text: str) -> list[str]:
        """Merge adjacent parts pair by pair, cheapest piece first and leftmost among equals."""
        parts, after, before = list(text), list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        queue = [(self._cost[pair], i, pair) for i in range(len(text) - 1) if (pair := text[i : i + 2]) in self._cost]
        heapq.heapify(queue)
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = after[i]
            if not parts[i] or j >= len(parts) or parts[i] + parts[j] != pair:
                continue
            parts[i], parts[j], after[i] = pair, "", after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(parts) and (pair := parts[left] + parts[right]) in self._cost:
                    heapq.heappush(queue, (self._cost[pair], left, pair))
        return [part for part in parts if part]

    def _compatible(self, left: int, right: int) -> bool:
        pair = [self._pieces[left], self._pieces[right]]
        joined = "".join(pair)
        return joined not in self._ids and self.merge(joined) == pair

    def _spell(self, part: str) -> list[int]:
        return [self._ids[part]] if part in self._ids else [self._byte_ids[byte] for byte in part.encode()]

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Ids of chunks, packed as 32-bit numbers; the chunks are best given in sorted order."""
        fits, base, ends, step = self._fits, len(self._pieces), self._ends, self._step
        last, found = "", []
        # State, last token (-1: none, or an unknown character) and its length for each prefix of the last chunk.
        states, tokens, sizes = [0], [-1], [1]
        for chunk in chunks:
            if chunk.startswith(TWO_SPACES):  # pieces of several spaces share one score: their order depends on the place
                found.append(array("i", [i for part in self.merge(chunk) for i in self._spell(part)]).tobytes())
                continue
            shared = 0
            for a, b in zip(last, chunk, strict=False):
                if a != b:
                    break
                shared += 1
            del states[shared + 1 :], tokens[shared + 1 :], sizes[shared + 1 :]
            state = states[shared]
            for end in range(shared + 1, len(chunk) + 1):
                state = step(state, chunk[end - 1])
                for token, size in ends[state]:
                    before = tokens[end - size]
                    if before < 0:
                        break
                    key = before * base + token
                    if key not in fits:
                        fits[key] = self._compatible(before, token)
                    if fits[key]:
                        break
                else:
                    token, size = -1, 1
                states.append(state)
                tokens.append(token)
                sizes.append(size)
            last, ids, at = chunk, [], len(chunk)
            while at:
                if tokens[at] >= 0:
                    ids.append(tokens[at])
                else:
                    ids += [self._byte_ids[byte] for byte in reversed(chunk[at - 1].encode())]
                at -= sizes[at]
            found.append(array("i", ids[::-1]).tobytes())
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of whole texts, without begin and end ids."""
        split = [self._chunk.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self._fits) >= CACHED_PAIRS:
            self._fits.clear()
        if len(self._chunks) >= CACHED_CHUNKS:
            self._older, self._chunks = self._chunks, {}
        known, older, new = self._chunks, self._older, []
        for chunk in set(chain.from_iterable(split)).difference(known):
            if chunk in older:
                known[chunk] = older[chunk]
            else:
                new.append(chunk)
        new.sort()
        known.update(zip(new, self._encode_chunks(new), strict=True))
        return [np.frombuffer(b"".join(map(known.__getitem__, chunks)), dtype=np.int32) for chunks in split]

    def decode(self, ids: Sequence[int]) -> str:
        """Text of token ids; control ids have none, and each byte that is not valid UTF-8 becomes U+FFFD."""
        codecs.register_error("one-mark-per-byte", _one_mark_per_byte)
        text = b"".join(map(self._surface.__getitem__, ids)).decode("utf-8", "one-mark-per-byte")
        return text[1:] if len(ids) and self._pieces[ids[0]].startswith(SPACE) else text


def read_model(df: DataFrame, model_path: str):
    """The coder for a model file, sent to every executor once (a model has a fixed size)."""
    with open(model_path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(PieceCoder(file.read()))


def encode(df: DataFrame, model_path: str, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Add the token ids of each text as an array of ints.

    With `decoded`, also add under that name the text that the ids stand for, as
    a check in the same pass.  A null or empty text has no ids.  Columns already
    named like a new one are replaced.
    """
    coder = read_model(df, model_path)

    def to_ids(texts: list[str]) -> dict:
        found = coder.value.encode(texts)
        return {"ids": found} | ({"decoded": [coder.value.decode(x.tolist()) for x in found]} if decoded else {})

    coded = text_function(to_ids, "ids array<int>" + ", decoded string" * bool(decoded))(text)
    names = {ids: "ids"} | ({decoded: "decoded"} if decoded else {})
    return df.withColumn("_coded", coded).withColumns({new: F.col("_coded")[name] for new, name in names.items()}).drop("_coded")


def decode(df: DataFrame, model_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that each array of token ids stands for.

    A null array gives the empty text.  A column already named `text` is replaced.
    """
    coder = read_model(df, model_path)

    @F.pandas_udf("string")
    def to_text(rows: pd.Series) -> pd.Series:
        return pd.Series([coder.value.decode([] if x is None else x.tolist()) for x in rows], dtype=object)

    return df.withColumn(text, to_text(ids))
