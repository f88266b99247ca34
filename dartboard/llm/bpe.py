"""Byte-pair encoding and decoding that emits tokens as soon as they are final.

A merge list decides how far text that is still to come can reach back.  New
text changes the last tokens only through merges of ever higher rank, each one
token further to the left, so the longest such chain bounds the bytes that
must be seen before a token is final (``lookahead``).  The encoder reads a text
in windows.  A window ends where a word starts; in a run without such a place,
however long, the tokens that are final are emitted and the next window starts
behind them.  So memory doesn't grow with the text.  Within a window the
tiktoken library merges.  The decoder turns token ids into bytes and bytes into
characters with an incremental state machine, in blocks.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

#: Splits text before merging, so that no token spans two words.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters read, and ids decoded, at a time.
WINDOW = 1 << 16
#: Documents whose results leave a task together.
ROWS = 256
#: Characters that the pattern above looks at beyond a piece.
MARGIN = 4

_word_start = re.compile(r"(?<=[A-Za-z0-9,.;:!?]) (?=[A-Za-z0-9])")
_contraction = re.compile(rb"'[strvmld]")


@dataclass
class Tokenizer:
    """Token bytes by id, merges as ``(left, right): rank``, the id each rank makes, and special strings without spaces."""

    tokens: list[bytes]
    ranks: dict[tuple[int, int], int]
    made: list[int]
    special: dict[str, int]

    def __post_init__(self):
        self.lookahead = lookahead(self.tokens, self.ranks, self.made)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("_merger", "_ids", "_sizes")}

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        """Merges by rank: single bytes first, then what each merge makes."""
        singles = [t for t in self.tokens if len(t) == 1]
        ranks = {t: i for i, t in enumerate([*singles, *(self.tokens[i] for i in self.made)])}
        special = {s: len(ranks) + i for i, s in enumerate(self.special)}
        return tiktoken.Encoding("merges", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)

    @cached_property
    def _ids(self) -> np.ndarray:
        """This vocabulary's id for each rank of the merger."""
        singles = [i for i, t in enumerate(self.tokens) if len(t) == 1]
        return np.array([*singles, *self.made, *self.special.values()], dtype=np.int32)

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.array([len(t) for t in self.tokens])

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of ``text``; none for null or empty text."""
        blocks = list(self.stream(text or ""))
        return blocks[0] if len(blocks) == 1 else np.concatenate([np.zeros(0, dtype=np.int32), *blocks])

    def stream(self, text: str) -> Iterator[np.ndarray]:
        """Token ids of ``text``, window by window."""
        at = 0
        while len(text) - at > WINDOW:
            cut = _word_start.search(text, at + WINDOW // 2, at + WINDOW)
            if cut:
                yield self._merge(text[at : cut.start()])
                at = cut.start()
            else:
                ids, read = self._final(text[at : at + WINDOW])
                yield ids
                at += read
        if at < len(text):
            yield self._merge(text[at:])

    def _merge(self, text: str) -> np.ndarray:
        return self._ids[self._merger.encode_to_numpy(text, allowed_special="all")]

    def _final(self, text: str) -> tuple[np.ndarray, int]:
        """The tokens of ``text`` that nothing after it can change, and the characters they cover.

        The next window has to start at a whole character, and not at an
        apostrophe that would then be read as the start of a contraction.
        """
        data = text.encode()
        ids = self._merge(text)
        ends = np.cumsum(self._sizes[ids])
        reach = max([self.lookahead, *(len(s.encode()) for s in self.special)]) + MARGIN
        n = int(np.searchsorted(ends, len(data) - reach, side="right"))
        while data[ends[n - 1]] & 0xC0 == 0x80 or _contraction.match(data, ends[n - 1]):
            n -= 1
        return ids[:n], len(data[: ends[n - 1]].decode())

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that aren't UTF-8 become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        token = self.tokens.__getitem__
        parts = [state.decode(b"".join(map(token, ids[i : i + WINDOW].tolist()))) for i in range(0, len(ids), WINDOW)]
        return "".join(parts) + state.decode(b"", True)


def lookahead(tokens: list[bytes], ranks: dict[tuple[int, int], int], made: list[int]) -> int:
    """Bytes after a token's end that settle it, whatever follows them.

    ``reach[t]`` is how far to the left a difference can still spread when it
    begins with token t and only merges of higher rank are left.  A merge
    (x, y) either lets a difference that begins with y move over x, or makes
    one that begins with x begin with the longer token.
    """
    reach = [0] * len(tokens)
    for (x, y), rank in sorted(ranks.items(), key=lambda item: -item[1]):
        grown = max(reach[x], reach[made[rank]])
        reach[y] = max(reach[y], len(tokens[x]) + grown)
        reach[x] = max(reach[x], grown)
    return max([1, *(reach[i] for i, token in enumerate(tokens) if len(token) == 1)])


def load_tokenizer(path: str) -> Tokenizer:
    """Read a byte-level BPE vocabulary in the JSON layout of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    byte = _shown_bytes()
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    vocab = stored["model"]["vocab"] | special
    tokens = [b""] * (max(vocab.values()) + 1)
    for shown, i in vocab.items():
        tokens[i] = shown.encode() if shown in special else bytes(byte[c] for c in shown)
    merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
    ranks = {(vocab[a], vocab[b]): i for i, (a, b) in enumerate(merges)}
    return Tokenizer(tokens, ranks, [vocab[a + b] for a, b in merges], special)


def _shown_bytes() -> dict[str, int]:
    """The printable character that such files show for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _slices(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Small parts of each batch, so that the results of a batch are never held together."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            yield batch.iloc[at : at + ROWS]


def encode(docs: DataFrame, tokenizer: Tokenizer, text: str = "text", name: str = "ids") -> DataFrame:
    """``docs`` with the column ``name``: the token ids of the whole text.

    Strings of special tokens inside a text become those tokens.  Null and
    empty texts have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @F.pandas_udf(ArrayType(IntegerType()))
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in _slices(batches):
            yield pd.Series([shared.value.encode(t) for t in texts], dtype=object)

    return docs.withColumn(name, ids(F.col(text)))


def encode_and_decode(docs: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, as ``encode`` gives them, and ``decoded``, the text they stand for.

    Both come from one pass, so a task has one Python worker and the ids don't
    go back to it.  Columns of ``docs`` that have these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @F.pandas_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in _slices(batches):
            ids = [shared.value.encode(t) for t in texts]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series(map(shared.value.decode, ids), dtype=object)})

    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("ids", "decoded")]
    made = docs.select(F.struct(*others).alias("row"), both(F.col(text)).alias("both"))
    return made.select("row.*", "both.*")


def decode(docs: DataFrame, tokenizer: Tokenizer, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """``docs`` with the column ``name``: the text of the token ids; empty for null or no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @F.pandas_udf(StringType())
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in _slices(batches):
            yield pd.Series([shared.value.decode(r) if r is not None else "" for r in rows], dtype=object)

    return docs.withColumn(name, texts(F.col(ids)))
