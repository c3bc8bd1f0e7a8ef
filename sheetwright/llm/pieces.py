"""SentencePiece encoding and decoding by Viterbi over a trie of distinct words."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from sheetwright.llm.common import text_of

MARK = "▁"
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: Characters of text whose words a task handles at once, and words it remembers; both bound its memory.
SLICE, MEMO = 4_000_000, 600_000
#: How far below the worst piece an unknown character scores in a unigram model.
UNKNOWN_PENALTY = 10.0


#: Vocabularies and the words already cut, kept by a Python worker from one task to the next.
_known: dict[int, tuple[Pieces, dict[str, bytes]]] = {}


class Pieces:
    """The vocabulary of a SentencePiece model and the best way to cut words into its pieces.

    Both kinds of model are cut by a forward pass over the word's beginnings that keeps the last
    piece of the best cut of each. In a unigram model the best cut has the highest sum of scores.
    In a BPE model it is the one that merging reaches: a cut of which every two neighbours would
    stay apart if merged on their own. Either way a beginning's result does not depend on what
    follows, so words that begin alike share it.
    """

    def __init__(self, model_file: str):
        processor = SentencePieceProcessor(model_file=model_file)
        spec = sentencepiece_model_pb2.ModelProto.FromString(processor.serialized_model_proto())
        if spec.normalizer_spec.name != "identity" or spec.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that leave the text as it is are supported")
        self.merges = spec.trainer_spec.model_type == spec.trainer_spec.BPE
        self.prefix = MARK if spec.normalizer_spec.add_dummy_prefix else ""
        kinds = spec.SentencePiece
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        self.scores = {p.piece: p.score for p in spec.pieces if p.type == kinds.NORMAL}
        self.unknown = next(i for i, p in enumerate(spec.pieces) if p.type == kinds.UNKNOWN)
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError("pieces that span words are not supported")
        self.begins = {p[:n] for p in self.ids for n in range(1, len(p) + 1)}
        self.floor = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.packed = {p: i.to_bytes(4, "little") for p, i in self.ids.items()}
        self.raw = [p.piece.replace(MARK, " ").encode() if p.type == kinds.NORMAL else b"" for p in spec.pieces]
        for value, i in self.bytes.items():
            self.raw[i] = bytes([value])
        self._apart: dict[tuple[str, str], bool] = {}
        self.name = xxhash.xxh64_intdigest(processor.serialized_model_proto())

    def merged(self, word: str) -> list[str]:
        """Merge a word's characters, best piece first and leftmost among equals, until no pair makes a piece."""
        parts, score, none = list(word), self.scores.get, float("-inf")
        gains = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while gains and (best := max(gains)) > none:
            k = gains.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del gains[k]
            if k:
                gains[k - 1] = score(parts[k - 1] + parts[k], none)
            if k < len(gains):
                gains[k] = score(parts[k] + parts[k + 1], none)
        return parts

    def merged_run(self, word: str) -> list[str]:
        """What :meth:`merged` gives, for words of any length: pairs wait in a heap, and each merge adds at most two."""
        parts: list[str | None] = list(word)
        n = len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        waiting = [(-self.scores[w], k, w) for k, w in enumerate(map("".join, zip(word, word[1:]))) if w in self.scores]
        heapify(waiting)
        while waiting:
            _, k, piece = heappop(waiting)
            right = after[k]
            if parts[k] is None or right == n or parts[k] + parts[right] != piece:
                continue  # one of the two has been merged since
            parts[k], parts[right], after[k] = piece, None, after[right]
            if after[k] < n:
                before[after[k]] = k
            for left in (before[k], k):
                if left >= 0 and after[left] < n and (w := parts[left] + parts[after[left]]) in self.scores:
                    heappush(waiting, (-self.scores[w], left, w))
        return [p for p in parts if p is not None]

    def apart(self, left: str, right: str) -> bool:
        """Whether merging the joined pieces gives just these two (with no left piece: this one)."""
        key = (left, right)
        if (known := self._apart.get(key)) is None:
            if len(self._apart) > MEMO:
                self._apart.clear()
            known = self._apart[key] = self.merged(left + right) == ([left, right] if left else [right])
        return known

    def cuts(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """The best cut of each word, for words in sorted order.

        Sorted words visit the trie of their characters depth first: what two neighbours have in common
        is kept, and only the rest of each word is worked out.
        """
        last: list[str] = [""]  # for each beginning of the word, the last piece of its best cut
        total = [0.0]
        open_: list[list[int]] = [[]]  # and where pieces may have begun that are not over yet
        before = ""
        begins, scores, merges = self.begins, self.scores, self.merges
        for word in words:
            if merges and word.startswith(MARK * 2):
                yield word, self.merged_run(word)  # runs of spaces hold many equal scores, which only merging settles
                continue
            n = next((k for k, (x, y) in enumerate(zip(before, word)) if x != y), min(len(before), len(word)))
            del last[n + 1 :], total[n + 1 :], open_[n + 1 :]
            for end in range(n + 1, len(word) + 1):
                starts = [k for k in open_[-1] if word[k:end] in begins]
                starts.append(end - 1)
                best, score = word[end - 1], None
                for start in starts:
                    piece = word[start:end]
                    own = scores.get(piece)
                    if own is None:
                        if start < end - 1:
                            continue
                        own = self.floor
                    if merges:
                        if self.apart(last[start], piece):
                            best = piece
                            break
                    elif score is None or total[start] + own > score:
                        best, score = piece, total[start] + own
                last.append(best)
                total.append(score or 0.0)
                open_.append(starts)
            before = word
            pieces, end = [], len(word)
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            yield word, pieces[::-1]

    def unknown_ids(self, piece: str) -> bytes:
        """The ids of a character that is no piece: those of its bytes, or the unknown id."""
        ids = [self.bytes[b] for b in piece.encode()] if self.bytes else [self.unknown]
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def words(self, text: str) -> list[str]:
        """The text cut before each run of marks that stand for spaces."""
        return WORD.findall(self.prefix + text.replace(" ", MARK)) if text else []

    def encode(self, texts: list[str], memo: dict[str, bytes]) -> list[bytes]:
        """Ids of each text, four bytes each. ``memo`` holds the ids of known words and gains those of new ones."""
        split = [self.words(t) for t in texts]
        if len(memo) > MEMO:
            memo.clear()
        packed = self.packed
        for word, pieces in self.cuts(sorted(set(chain.from_iterable(split)).difference(memo))):
            memo[word] = b"".join([packed[p] if p in packed else self.unknown_ids(p) for p in pieces])
        return [b"".join(map(memo.__getitem__, words)) for words in split]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the ids, without the space that encoding puts in front."""
        text = b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns ``doc_id``, ``n_tokens``, ``token_ids`` and ``restored`` (whether decoding gives back the text), one
    row per input row. The ids are those that the SentencePiece library gives, without start
    and end marks. Null and empty texts have no ids. A text that holds the mark U+2581 itself comes back with spaces
    in its place. Other columns are ignored.
    """
    pieces = Pieces(model_file)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, memo = _known.setdefault(pieces.name, (pieces, {}))
        for batch in batches:
            sizes = np.cumsum([len(t.as_buffer()) for t in batch["text"]]) // SLICE
            starts = np.flatnonzero(np.diff(sizes, prepend=-1)).tolist()
            for a, b in zip(starts, [*starts[1:], len(batch)], strict=True):
                texts = batch["text"][a:b].to_pylist()
                packed = own.encode(texts, memo)
                ends = np.cumsum([0, *map(len, packed)]) // 4
                flat = np.frombuffer(b"".join(packed), "<i4")
                same = [own.decode(np.frombuffer(i, "<i4").tolist()) == t for i, t in zip(packed, texts, strict=True)]
                columns = {
                    "doc_id": batch["doc_id"][a:b],
                    "n_tokens": pa.array(np.diff(ends)),
                    "token_ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
                    "restored": pa.array(same, pa.bool_()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    own = docs.select(F.col("doc_id").cast("bigint"), text_of().alias("text"))
    return own.mapInArrow(encoded, "doc_id bigint, n_tokens bigint, token_ids array<int>, restored boolean")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``token_ids``; null ids give an empty text."""
    pieces = Pieces(model_file)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([pieces.decode(i or ()) for i in batch["token_ids"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], texts], ["doc_id", "text"])

    own = encoded.select(F.col("doc_id").cast("bigint"), "token_ids")
    return own.mapInArrow(decoded, "doc_id bigint, text string")
