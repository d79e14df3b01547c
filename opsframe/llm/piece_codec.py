"""Encode texts with a SentencePiece BPE vocabulary, and decode them.

The encoder walks over a text once. For each position it keeps the one piece
that can end there (a backpointer): the piece whose boundary with the piece
before it no merge would cross. Ids are committed as soon as all positions of
the last window, as long as the longest piece, lead back to the same boundary.
The window therefore stays small however long the text is, and the ids equal
those of repeated merging.

Where no piece can span a gap (before a word's space mark, in most models), all
paths meet. Words between such gaps are encoded once per task and remembered, and
so are the parts of a word between characters that stand together in no piece.
"""

from __future__ import annotations

import math
import re
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.llm.words import batches_of

SPACE = "▁"
# Encoded words remembered by a task before it starts afresh.
MEMORY_WORDS = 400_000
MEMORY_PAIRS = 400_000
# Longer words are encoded each time, as they hardly come back.
LONGEST_REMEMBERED = 64


class PieceCodec:
    """Pieces of one BPE model with byte fallback, as dictionaries."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the model needs byte fallback, so that every text can be decoded")
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i)
                                        or model.is_unknown(i) or model.is_unused(i))]
        # Pieces are held with plain spaces, which Python slices faster.
        names = {i: model.id_to_piece(i).replace(SPACE, " ") for i in plain}
        self.ids = {name: i for i, name in names.items()}
        self.rank = {name: -model.get_score(i) for i, name in names.items()}
        self.longest = max(map(len, self.ids))
        self.texts = [b""] * len(ids)
        for i in plain:
            self.texts[i] = names[i].encode()
        for byte, i in self.bytes.items():
            self.texts[i] = bytes([byte])
        self.gaps_before_space = not any(" " in p.lstrip(" ") for p in self.ids)
        self.together = {p[i:i + 2] for p in self.ids for i in range(len(p) - 1)}
        self.memory: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.fits: dict[str, bool] = {}
        self.ends = {p: edges for p in self.ids if (edges := self._edges(p))}

    def _edges(self, piece: str) -> tuple[list, list] | None:
        """What stands at the left and right end of ``piece`` while it is merged.

        Each entry is ``(part, rank)``: the part at that end, and the rank of the
        merge that absorbs it (infinite for the last). None if merging the
        characters of ``piece`` does not give ``piece``.
        """
        parts, left, right = list(piece), [], []
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
            at = ranks.index(best := min(ranks))
            if best == math.inf:
                return None
            if at == 0:
                left.append((parts[0], best))
            if at == len(parts) - 2:
                right.append((parts[-1], best))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return left + [(piece, math.inf)], right + [(piece, math.inf)]

    def _adjacent(self, before: str, after: str) -> bool:
        """Whether merging leaves the boundary between two pieces alone."""
        alone = [("", math.inf)]                 # a character outside the vocabulary
        right, left = self.ends.get(before, (alone, alone))[1], self.ends.get(after, (alone, alone))[0]
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = right[i], left[j]
            across = self.rank.get(a + b, math.inf) if a and b else math.inf
            # Among equal ranks the leftmost merge comes first.
            if across < a_until and across <= b_until and across < math.inf:
                return False
            if a_until == b_until == math.inf:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def _fit(self, before: str, after: str) -> bool:
        """``_adjacent``, remembering the answer."""
        fits = self.fits[before + "\n" + after] = not before or self._adjacent(before, after)
        return fits

    def _piece_ids(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.bytes[b] for b in piece.encode("utf-8", "surrogatepass")]

    def stream(self, text: str) -> Iterator[list[int]]:
        """Ids of ``text`` in runs, each committed when all open paths agree on it."""
        window, known, fits = self.longest, self.ends, self.fits
        last = {0: ""}                           # position -> piece that ends there
        done = 0

        def commit(end: int) -> list[int]:
            pieces = []
            while end > done:
                pieces.append(last[end])
                end -= len(last[end])
            return [i for p in reversed(pieces) for i in self._piece_ids(p)]

        for end in range(1, len(text) + 1):
            for start in range(end - window if end - window > done else done, end):
                piece = text[start:end]
                if piece in known:
                    fit = fits.get((before := last[start]) + "\n" + piece)
                    if fit or fit is None and self._fit(before, piece):
                        break
            last[end] = piece
            if end % (4 * window) == 0:
                open_ends = set(range(end - window + 1, end + 1))
                while len(open_ends) > 1:
                    latest = max(open_ends)
                    open_ends.remove(latest)
                    open_ends.add(max(latest - len(last[latest]), done))
                meet = open_ends.pop()
                if meet > done:
                    yield commit(meet)
                    # The piece before the boundary is still needed to judge the next one.
                    last = {at: p for at, p in last.items() if at >= meet}
                    done = meet
        yield commit(len(text))

    def _encode_part(self, part: str) -> bytes:
        coded = b"".join([struct.pack(f"<{len(run)}i", *run) for run in self.stream(part)])
        if len(part) <= LONGEST_REMEMBERED:
            self.parts[part] = coded
        return coded

    def _encode_word(self, word: str) -> bytes:
        if len(word) > LONGEST_REMEMBERED:
            return self._encode_part(word)
        together, known = self.together, self.parts
        cuts = [0, *[i for i in range(1, len(word)) if word[i - 1:i + 1] not in together], len(word)]
        return b"".join([known.get(part) or self._encode_part(part)
                         for part in [word[a:b] for a, b in zip(cuts, cuts[1:])]])

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as little-endian 32-bit integers; none for NULL or empty."""
        if not text:
            return b""
        marked = " " + text.replace(SPACE, " ")
        words = re.findall(" +[^ ]*", marked) if self.gaps_before_space else [marked]
        if len(self.memory) >= MEMORY_WORDS:
            self.memory.clear()
        if len(self.parts) >= MEMORY_WORDS:
            self.parts.clear()
        if len(self.fits) >= MEMORY_PAIRS:
            self.fits.clear()
        memory = self.memory
        once = {}
        for word in words:
            if word not in memory and word not in once:
                (memory if len(word) <= LONGEST_REMEMBERED else once)[word] = self._encode_word(word)
        if once:
            return b"".join([memory[w] if w in memory else once[w] for w in words])
        return b"".join(map(memory.__getitem__, words))

    def decode(self, ids: Sequence[int]) -> str:
        """Text of ``ids``, without the space that encoding puts in front."""
        texts = self.texts
        return b"".join([texts[i] for i in ids]).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    """The codec of a model file, read once in each worker process."""
    return PieceCodec(model_file)


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids, n_tokens, exact)`` for every row of ``docs``, over whole texts.

    ``ids`` equal those of the SentencePiece library without begin and end
    marks. ``exact`` tells whether decoding gives the text back; only texts that
    hold the space mark U+2581 itself do not, as it decodes to a space. NULL
    texts count as empty and have no ids. Each worker reads ``model_file``, so
    the path must exist on all machines.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model_file)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in batches_of(texts):
                coded = [np.frombuffer(pieces.encode(t), "<i4") for t in texts[part]]
                sizes = np.array([len(c) for c in coded])
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                exact = [pieces.decode(c.tolist()) == (t or "") for c, t in zip(coded, texts[part])]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[part.start:part.stop],
                    pa.ListArray.from_arrays(offsets, np.concatenate(coded).astype(np.int32)),
                    pa.array(sizes, pa.int64()), pa.array(exact)], ["id", "ids", "n_tokens", "exact"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        encode, "id long, ids array<int>, n_tokens long, exact boolean")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``(id, text)`` from ``(id, ids)``; the inverse of ``encode_pieces``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model_file)
        for batch in batches:
            texts = [pieces.decode(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    return encoded.select("id", "ids").mapInArrow(decode, "id long, text string")
