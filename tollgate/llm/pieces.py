"""SentencePiece encoding and decoding with forward states shared between words.

A text splits into marked words (a run of word marks with the characters after it) and line ends; no
piece crosses such a word's end. The distinct words of a block of texts are walked in sorted order, which is the
depth-first order of their trie, so the states of a common prefix are computed once.

The state of a prefix is the last piece of its encoding. A pair model merges pieces by rank, and every
prefix has exactly one last piece that its predecessor's state accepts, so this one forward pass gives
the ids that merging pair by pair gives, without a search over whole words.

A unigram model scores its pieces instead. There a prefix also keeps the best sum of scores that reaches its
end, and its last piece is the one that gives this sum.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

MARK = "▁"
#: A marked word, the start of a line, or a line end.
WORD = re.compile(f"{MARK}+[^{MARK}\n]*|[^{MARK}\n]+|\n")
#: Characters that are encoded together: words that repeat within such a block are encoded once.
BLOCK_CHARS = 2_000_000
#: Remembered words, and remembered piece pairs, of a worker; beyond it the memory starts anew.
REMEMBERED = 250_000
#: Bytes of texts that Spark hands to a worker at once.
BATCH_BYTES = 2 << 20
#: What a character without a piece costs in a unigram model, below its lowest score.
UNKNOWN_PENALTY = 10.0


class Vocabulary:
    """Pieces, ranks and byte pieces of a pair-merging model with byte fallback."""

    def __init__(self, pieces: list[str], scores: list[float], plain: list[bool], as_bytes: list[int]):
        self.ids = {p: i for i, p in enumerate(pieces) if plain[i]}
        self.scores = {p: scores[i] for p, i in self.ids.items()}
        self.byte_ids = [0] * 256
        self.output = [p.replace(MARK, " ").encode() if plain[i] else b"" for i, p in enumerate(pieces)]
        for i, b in enumerate(as_bytes):
            if b >= 0:
                self.byte_ids[b], self.output[i] = i, bytes([b])
        self.ends = {p[i:] for p in self.ids for i in range(len(p))}
        #: Pieces that were tried after each piece, and whether they can follow it.
        self.followers: dict[str, dict[str, bool]] = {}
        self.tried = 0
        #: Ids of words, as the bytes of an int32 array.
        self.known: dict[str, bytes] = {}

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Vocabulary of a model file, for the way in which this kind of model chooses its pieces."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        if model.normalize(" a  ﬁ ") != f"{MARK}{MARK}a{MARK}{MARK}ﬁ{MARK}":
            raise ValueError(f"{path}: only models that leave texts unchanged are supported")
        every = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in every]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in every]
        as_bytes = [int(pieces[i][3:5], 16) if model.is_byte(i) else -1 for i in every]
        plain = [not s and b < 0 for s, b in zip(special, as_bytes)]
        if any(MARK in p.lstrip(MARK) or "\n" in p for p, own in zip(pieces, plain) if own):
            raise ValueError(f"{path}: has pieces that cross words or lines")
        proto = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto())
        kinds = {proto.trainer_spec.BPE: cls, proto.trainer_spec.UNIGRAM: ScoredVocabulary}
        kind = kinds.get(proto.trainer_spec.model_type)
        if kind is None or max(as_bytes) < 0:
            raise ValueError(f"{path}: only pair-merging and unigram models with byte pieces are supported")
        if kind is ScoredVocabulary and any(p.type == p.USER_DEFINED for p in proto.pieces):
            raise ValueError(f"{path}: unigram models with user-defined pieces are not supported")
        return kind(pieces, [model.get_score(i) for i in every], plain, as_bytes)

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best-ranked neighbours, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(ranks)
            if best == -np.inf:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def accepts(self, before: str, piece: str) -> bool:
        """Whether ``piece`` stays whole, and apart from the piece ``before`` it (empty: none)."""
        return self.merge(before + piece) == ([before, piece] if before else [piece])

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each of the sorted distinct ``words``, as the bytes of an int32 array."""
        if self.tried >= REMEMBERED:
            self.followers, self.tried = {}, 0
        ids, ends, followers = self.ids, self.ends, self.followers
        # For each prefix of the word: the last piece of its encoding, and what can follow that piece.
        states, after = [""], [followers.setdefault("", {})]
        out, previous = {}, ""
        for word in words:
            shared = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            del states[shared + 1 :], after[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                start = end - 1
                piece = word[start:end]
                # A character without a piece stands alone and becomes bytes.
                while True:
                    if piece in ids or start == end - 1:
                        fits = after[start].get(piece)
                        if fits is None:
                            fits = after[start][piece] = self.accepts(states[start], piece)
                            self.tried += 1
                        if fits:
                            break
                    start -= 1
                    piece = word[start:end]
                    if start < 0 or piece not in ends:
                        raise AssertionError(f"no piece ends at {end} of {word[:80]!r}")
                states.append(piece)
                after.append(followers.setdefault(piece, {}))
            out[word] = self.ids_of(states)
            previous = word
        return out

    def ids_of(self, states: list[str]) -> bytes:
        """Ids of the word whose prefixes have these last pieces."""
        found, at = array("i"), len(states) - 1
        while at:
            piece = states[at]
            at -= len(piece)
            if piece in self.ids:
                found.append(self.ids[piece])
            else:
                found.extend([self.byte_ids[b] for b in reversed(piece.encode())])
        found.reverse()
        return found.tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Ids of each text; None for None."""
        split = [None if t is None else marked_words(t) for t in texts]
        words = set().union(*filter(None, split))
        fresh = words.difference(self.known)
        if len(self.known) + len(fresh) > REMEMBERED:
            self.known = {w: self.known[w] for w in words.difference(fresh)}
        self.known.update(self.encode_words(sorted(fresh)))
        known = self.known
        return [None if s is None else np.frombuffer(b"".join([known[w] for w in s]), np.int32) for s in split]

    def decode(self, ids: np.ndarray | None) -> str | None:
        """Text of ``ids``, without the space that stands before every text."""
        if ids is None:
            return None
        text = b"".join([self.output[i] for i in ids.tolist()]).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


class ScoredVocabulary(Vocabulary):
    """Pieces of a unigram model: the encoding of a word has the largest sum of scores."""

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each of the sorted distinct ``words``; of equal sums the one with the longer last piece counts."""
        scores, ends = self.scores, self.ends
        unknown = min(scores.values()) - UNKNOWN_PENALTY
        states, sums = [""], [0.0]
        out, previous = {}, ""
        for word in words:
            shared = len(os.path.commonprefix((previous, word)))
            del states[shared + 1 :], sums[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                last, start = word[end - 1], end - 1
                best = sums[start] + scores.get(last, unknown)
                while start and word[start - 1 : end] in ends:
                    start -= 1
                    score = scores.get(word[start:end])
                    if score is not None and sums[start] + score >= best:
                        best, last = sums[start] + score, word[start:end]
                states.append(last)
                sums.append(best)
            out[word] = self.ids_of(states)
            previous = word
        return out


def marked_words(text: str) -> list[str]:
    """``text`` with a mark for every space and one before it, cut before each run of marks and around line ends."""
    return WORD.findall(MARK + text.replace(" ", MARK)) if text else []


def blocks(texts: pd.Series) -> Iterator[list[str | None]]:
    """The texts in blocks of about BLOCK_CHARS characters."""
    block, chars = [], 0
    for text in texts:
        block.append(text)
        chars += len(text or "")
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


class Pieces:
    """Encoder and decoder columns for one model file, whose vocabulary is broadcast once."""

    def __init__(self, spark: SparkSession, model: str | None = None):
        """``model``: the file; by default the 32k model of the folder in TOKENIZER_DIR.

        Sets the session's Arrow batches to BATCH_BYTES, so that a worker's memory does not depend on how
        long the texts are.
        """
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        self.vocabulary = spark.sparkContext.broadcast(Vocabulary.read(path))

    def encode(self, text: Column) -> Column:
        """Ids of each text, as array<int>. Null stays null; an empty text has no ids."""
        shared = self.vocabulary

        @F.pandas_udf("array<int>")
        def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                found = [ids for block in blocks(texts) for ids in shared.value.encode(block)]
                yield pd.Series(found, dtype=object)

        return encoded(text)

    def encode_checked(self, text: Column) -> Column:
        """Ids of each text, and whether they decode to it, as struct<ids: array<int>, exact: boolean>.

        Both directions run in one worker, so ids and texts travel once. A null has null ids and is exact.
        """
        shared = self.vocabulary

        @F.pandas_udf("ids array<int>, exact boolean")
        def checked(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            vocabulary = shared.value
            for texts in batches:
                ids, exact = [], []
                for block in blocks(texts):
                    found = vocabulary.encode(block)
                    ids.extend(found)
                    exact.extend(vocabulary.decode(x) == t for x, t in zip(found, block))
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "exact": pd.Series(exact, dtype=bool)})

        return checked(text)

    def decode(self, ids: Column) -> Column:
        """Text of each array of ids. Null stays null.

        Gives back the encoded text, but for the word mark itself (U+2581), which turns into a space.
        """
        shared = self.vocabulary

        @F.pandas_udf("string")
        def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield pd.Series([shared.value.decode(x) for x in batch], dtype=object)

        return decoded(ids)
