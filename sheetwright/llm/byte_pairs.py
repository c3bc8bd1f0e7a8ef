"""Byte-level BPE: texts to token ids by merging pairs or by a finite-state transducer, and ids back to texts.

Most words are short. Those that are new in many texts are merged together: each step takes the next merge of every word.
Merging takes time with the square of a word's length, so long words go through a transducer, which reads a word byte by byte. A
state holds every way in which the text so far can still turn out to be cut. What all
ways have in common is settled and comes out at once, so tokens follow the text with a short delay. States
are determinised when a text first reaches them and kept for the next one.
"""

from __future__ import annotations

import base64
import codecs
import gc
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwright.llm.common import text_of

#: How texts are split into the words that are encoded separately, as the public rank files ask for.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space, as ``SPLIT`` sees it. No word goes on from another character to white space, so a text can be cut there first.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CUT = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: States and words that a worker remembers, and the longest of these words, which together bound its memory.
MOST_STATES, MOST_WORDS, LONG_WORD = 300_000, 200_000, 64
#: Code points of the texts whose new words are merged together.
TOGETHER = 1 << 22
#: Token ids that are decoded at once, and rows that a task hands on at once.
STEP, ROWS = 1 << 16, 1000
NEVER = float("inf")


@lru_cache(maxsize=2)
def tokens_of(ranks: bytes) -> dict[int, bytes]:
    """The token of every id of a rank file."""
    lines = (line.split() for line in ranks.splitlines() if line.strip())
    return {int(rank): base64.b64decode(token) for token, rank in lines}


def decoded_bits(ids: pa.Array, tokens: pa.Array) -> Iterator[str]:
    """The text of the ids bit by bit. A character whose bytes are not complete yet waits for the next ids."""
    characters = codecs.getincrementaldecoder("utf-8")("replace")
    for k in range(0, len(ids), STEP):
        found = tokens.take(ids[k : k + STEP])  # its data are the tokens' bytes in a row
        yield characters.decode(found.buffers()[2])
    yield characters.decode(b"", final=True)


class Transducer:
    """The merges of a rank file, which gives each token in base64 and its rank, compiled as texts need them.

    A state holds the last settled token and, for every way, its node in the tree of all tokens, which stands for the part of a
    token read so far, and the tokens before it that are not settled yet. The last way is at the root: it is the cut if the
    text ends here.
    """

    def __init__(self, ranks: bytes):
        self.tokens = tokens_of(ranks)
        self.ranks = {token: rank for rank, token in self.tokens.items()}
        if any(bytes([b]) not in self.ranks for b in range(256)):
            raise ValueError("every single byte must be a token")
        self.branches: dict[int, int] = {}  # node * 256 + byte: the node below
        self.token_at, self.goes_on = [-1], [True]
        for token, rank in self.ranks.items():
            node = 0
            for byte in token:
                self.goes_on[node] = True
                below = self.branches.setdefault(node << 8 | byte, len(self.token_at))
                if below == len(self.token_at):
                    self.token_at.append(-1)
                    self.goes_on.append(False)
                node = below
            self.token_at[node] = rank
        self.edges: dict[tuple[bytes, bool], list[bytes]] = {}
        self.fitting: dict[tuple[int, int], bool] = {}
        self._forget()

    def _forget(self) -> None:
        start = -1, (0,), ((),)
        self.moves: dict[int, tuple[int, tuple[int, ...]]] = {}  # state * 256 + byte: the next state, and what gets settled
        self.numbers, self.states = {start: 0}, [start]
        if len(self.fitting) > MOST_WORDS:
            self.fitting.clear()

    def halves(self, token: bytes) -> tuple[bytes, ...]:
        """The two tokens that the last merge joins to ``token``; just itself for a byte, and nothing if merging never makes it."""
        parts = [token[k : k + 1] for k in range(len(token))]
        while len(parts) > 2:
            best, k = min((self.ranks.get(a + b, NEVER), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == NEVER:
                return ()
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return tuple(parts)

    def edge(self, token: bytes, right: bool) -> list[bytes]:
        """What lies at one end of ``token`` while it is merged, from a single byte to all of it; empty if merging never makes it."""
        known = self.edges.get((token, right))
        if known is None:
            halves = self.halves(token)
            inner = self.edge(halves[-1 if right else 0], right) if len(halves) == 2 else []
            known = [*inner, token] if inner or len(halves) == 1 else []
            self.edges[token, right] = known
        return known

    def fits(self, before: bytes, token: bytes) -> bool:
        """Whether ``token`` may follow ``before`` (nothing, for the first one): no merge joins them across their border.

        Merges happen in the order of their ranks, from left to right among equals. So the ends that meet at the border
        grow in that order, and are joined if the token they make together ranks before what either grows into.
        """
        right = self.edge(token, False)
        if not right or not before:
            return bool(right)
        left, i, j = self.edge(before, True), 0, 0
        while True:
            left_grows = self.ranks[left[i + 1]] if i + 1 < len(left) else NEVER
            right_grows = self.ranks[right[j + 1]] if j + 1 < len(right) else NEVER
            across = self.ranks.get(left[i] + right[j], NEVER)
            if across < left_grows and across <= right_grows and across < NEVER:
                return False
            if left_grows == right_grows == NEVER:
                return True
            if left_grows <= right_grows:
                i += 1
            else:
                j += 1

    def move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The state after one more byte, and the tokens that it settles."""
        last, nodes, ways = self.states[state]
        whole, below, read = (), [], []
        for node, tokens in zip(nodes, ways):
            node = self.branches.get(node << 8 | byte)
            if node is None:
                continue
            token = self.token_at[node]
            if not whole and token >= 0:
                pair = tokens[-1] if tokens else last, token
                fits = self.fitting.get(pair)
                if fits is None:
                    fits = self.fitting[pair] = self.fits(self.tokens.get(pair[0], b""), self.tokens[token])
                if fits:
                    whole = (*tokens, token)
            if self.goes_on[node]:
                below.append(node)
                read.append(tokens)
        agreed = len(whole)
        for tokens in read:
            while tokens[:agreed] != whole[:agreed]:
                agreed -= 1
        below.append(0)
        read.append(whole)
        settled = whole[:agreed]
        if settled:
            last, read = settled[-1], [tokens[agreed:] for tokens in read]
        key = last, tuple(below), tuple(read)
        number = self.numbers.setdefault(key, len(self.states))
        if number == len(self.states):
            self.states.append(key)
        move = self.moves[state << 8 | byte] = number, settled
        return move

    def tokenize(self, word: bytes) -> Iterator[int]:
        """The ids of one word's tokens, each as soon as it is settled."""
        if word in self.ranks:
            yield self.ranks[word]
            return
        if len(self.states) > MOST_STATES:
            self._forget()
        state, moves = 0, self.moves
        for byte in word:
            state, settled = moves.get(state << 8 | byte) or self.move(state, byte)
            if settled:
                yield from settled
        yield from self.states[state][-1][-1]


class Merges:
    """The merges of ``ranks``, applied to many words at once."""

    NONE = np.iinfo(np.int32).max

    def __init__(self, ranks: dict[bytes, int]):
        found = {}
        for token, rank in ranks.items():
            for k in range(1, len(token)):
                left, right = ranks.get(token[:k]), ranks.get(token[k:])
                if left is not None and right is not None:
                    found[left << 32 | right] = rank
        pairs = sorted(found.items())
        self.pairs = np.array([p for p, _ in pairs] + [np.iinfo(np.int64).max])
        self.joined = np.array([r for _, r in pairs] + [self.NONE], np.int32)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.byte_pairs = self.ranks_of(self.bytes[:, None], self.bytes)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair is merged to, which is its rank too, or ``NONE``."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.joined[at], self.NONE)

    def tokenize(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word's tokens, four bytes each.

        All words that have ``n`` parts are in one table. Each step merges one pair of every word, the first of lowest rank,
        so that they have a part less and meet the words of that length. Words without a pair to merge are done.
        """
        found, sizes = [b""] * len(words), np.array([len(w) for w in words], np.int64)
        longest = max(map(len, words), default=0)
        which = np.empty(0, np.int64)
        parts, ranks = np.empty((0, longest), np.int32), np.empty((0, max(longest - 1, 0)), np.int32)
        for n in range(longest, 0, -1):
            new = np.flatnonzero(sizes == n)
            data = np.frombuffer(b"".join([words[k] for k in new]), np.uint8).reshape(-1, n)
            which, parts = np.concatenate([which, new]), np.concatenate([parts, self.bytes[data]])
            ranks = np.concatenate([ranks, self.byte_pairs[data[:, :-1], data[:, 1:]]])
            goes_on = ranks.min(1, initial=self.NONE) < self.NONE
            ids = parts[~goes_on].astype("<i4").tobytes()
            for k, word in enumerate(which[~goes_on].tolist()):
                found[word] = ids[4 * n * k : 4 * n * (k + 1)]
            if n > 1:
                which, parts, ranks = which[goes_on], parts[goes_on], ranks[goes_on]
                parts, ranks = self._merged(parts, ranks)
        return found

    def _merged(self, parts: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``parts`` of words and the ``ranks`` of their pairs after the next merge of every word."""
        words, at = np.arange(len(parts)), ranks.argmin(1)
        parts[words, at] = ranks[words, at]
        parts, ranks = _without(parts, at + 1), _without(ranks, at)
        for side in (at - 1, at):  # the pairs that the new part is in
            own = np.flatnonzero((side >= 0) & (side < ranks.shape[1]))
            k = side[own]
            ranks[own, k] = self.ranks_of(parts[own, k], parts[own, k + 1])
        return parts, ranks


def _without(table: np.ndarray, column: np.ndarray) -> np.ndarray:
    """``table`` without one value of each row."""
    kept = np.ones(table.shape, bool)
    kept[np.arange(len(table)), column] = False
    return table[kept].reshape(len(table), table.shape[1] - 1)


class Words(dict[str, bytes]):
    """The ids of words, four bytes each. New short ones are merged together, others go through the transducer when looked up.

    When there are too many, those that come up again while the next ones gather are kept.
    """

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer
        self.merges = Merges(transducer.ranks)
        self.older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        ids = self.older.get(text)
        if ids is None:
            ids = self._found(text)
        if len(text) <= LONG_WORD:
            self[text] = ids
        return ids

    def _found(self, text: str) -> bytes:
        words = SPLIT.findall(text)
        if len(words) > 1:
            return b"".join(map(self.__getitem__, words))
        return array("i", self.transducer.tokenize(text.encode())).tobytes()

    def _learn(self, texts: set[str]) -> None:
        """Find the ids of all short words in those of ``texts`` that are new."""
        if len(self) >= MOST_WORDS:
            self.older = dict(self)
            self.clear()
        new = [t for t in texts if t not in self and t not in self.older]
        split = [SPLIT.findall(t) for t in new]
        ranks, merged = self.transducer.ranks, []
        for word in set(chain.from_iterable(split)):
            whole = ranks.get(word.encode())
            if whole is not None:
                self[word] = whole.to_bytes(4, "little")
            elif len(word) <= LONG_WORD:
                merged.append(word)
        self.update(zip(merged, self.merges.tokenize([w.encode() for w in merged]), strict=True))
        for text, words in zip(new, split, strict=True):
            if len(words) > 1 and len(text) <= LONG_WORD:
                self[text] = b"".join(map(self.__getitem__, words))

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of whole texts, four bytes each."""
        starts = np.cumsum([0, *map(len, texts)]) // TOGETHER
        for _, group in groupby(zip(starts, texts), key=lambda x: x[0]):
            cuts = [CUT.findall(text) for _, text in group]
            self._learn(set(chain.from_iterable(cuts)))
            yield from (b"".join(map(self.__getitem__, words)) for words in cuts)

    def encode(self, text: str) -> bytes:
        """The ids of one whole text, four bytes each."""
        return next(self.encode_all([text]))


@lru_cache(maxsize=2)
def _compiled(ranks: bytes) -> Words:
    """What all tasks of a worker share, so that states and words are found once."""
    return Words(Transducer(ranks))


def _in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches."""
    for batch in batches:
        yield from (batch.slice(k, ROWS) for k in range(0, len(batch), ROWS))


def _read(rank_file: str) -> bytes:
    with open(rank_file, "rb") as f:
        return f.read()


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """The token ids of every whole text, by the ranks of a byte-level BPE vocabulary.

    Returns ``doc_id``, ``n_tokens`` and ``token_ids``, one row per input row. Each match of ``SPLIT`` is encoded separately;
    special tokens are ordinary text. Null and empty texts have no ids. Other columns are ignored. ``rank_file`` is read by the
    driver and travels to the tasks.
    """
    ranks = _read(rank_file)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _compiled(ranks)
        gc.disable()  # looking for cycles among so many states takes long, so that waits for the end of the task
        for batch in _in_slices(batches):
            packed = list(words.encode_all(batch["text"].to_pylist()))
            ends = np.cumsum([0, *map(len, packed)]) // 4
            ids = pa.array(np.frombuffer(b"".join(packed), "<i4"))
            columns = [batch["doc_id"], pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "token_ids"])
        gc.enable()

    own = docs.select(F.col("doc_id").cast("bigint"), text_of().alias("text"))
    return own.mapInArrow(encoded, "doc_id bigint, n_tokens bigint, token_ids array<int>")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with the ``text`` that ``token_ids`` stand for in their place; all other columns stay.

    A column ``text`` that is already there is replaced. Null ids give an empty text, and bytes that are no
    UTF-8 give U+FFFD.
    """
    ranks, ids_of_null = _read(rank_file), pa.array([], pa.int32())
    kept = [c for c in encoded.columns if c not in ("text", "token_ids")]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokens_of(ranks)
        tokens = pa.array([known.get(i) for i in range(max(known) + 1)], pa.large_binary())
        for batch in _in_slices(batches):
            texts = ["".join(decoded_bits(ids.values if ids.is_valid else ids_of_null, tokens)) for ids in batch["token_ids"]]
            columns = [*(batch[c] for c in kept), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "text"])

    schema = encoded.select(*kept, F.lit("").alias("text")).schema
    return encoded.select(*kept, "token_ids").mapInArrow(decoded, schema)
