"""SentencePiece encoding and decoding by a streaming Viterbi search.

For every position the search keeps the one piece that ends the best segmentation up to
there, with a pointer to where it starts. A piece is at most ``longest`` characters long,
so only the last ``longest`` positions can still be continued: as soon as their pointers
all lead back to one boundary, everything before it is final and its ids are handed out.
Memory is bounded by that window, whatever the length of the text.

In a merge-based model the best segmentation is the one that merging pairs by score gives.
A segmentation is that one exactly if each two neighbours, merged on their own, stay
apart; so the same pointers find the same ids as merging the whole text would.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barlake.llm import words as W

SPACE = "▁"
#: Words, and pairs of pieces, whose results a worker remembers at most.
REMEMBERED = 1 << 19


class Pieces:
    """The vocabulary of one model and the search over it."""

    def __init__(self, pieces: list[str], scores: list[float], raw_bytes: dict[int, int], joined: bool):
        self.pieces, self.scores, self.raw_bytes = pieces, scores, raw_bytes
        self.joined = joined  # whether some piece holds a line end, or a space after another character
        self.longest = max(map(len, pieces), default=1)

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a merge-based model with byte fallback."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)) for i in ids]
        names = [model.id_to_piece(i) for i in ids]
        pieces = [name if ok else "" for name, ok in zip(names, plain, strict=True)]
        joined = any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces)
        return cls(pieces, [model.get_score(i) for i in ids], {int(names[i][3:5], 16): i for i in ids if model.is_byte(i)}, joined)

    def __getstate__(self) -> tuple:
        return self.pieces, self.scores, self.raw_bytes, self.joined

    def __setstate__(self, state: tuple) -> None:
        self.__init__(*state)

    @cached_property
    def _ids(self) -> dict[str, int]:
        return {p: i for i, p in enumerate(self.pieces) if p}

    @cached_property
    def _endings(self) -> dict[str, int]:
        """Every ending of a piece, with the piece's id if it is a whole one and else -1."""
        out = {p[k:]: -1 for p in self.pieces for k in range(len(p))}
        return out | self._ids

    @cached_property
    def _neighbours(self) -> set[str]:
        return {p[k : k + 2] for p in self.pieces for k in range(len(p) - 1)}

    @cached_property
    def _apart(self) -> dict[tuple[int, int], bool]:
        return {}

    @cached_property
    def _words(self) -> list[dict[str, bytes]]:
        """Ids of the words met lately, and of those met before them."""
        return [{}, {}]

    def _word(self, word: str) -> bytes:
        recent, earlier = self._words
        ids = earlier.get(word)
        if ids is None:
            # No path goes across two characters that no piece holds side by side, so the parts are searched alone.
            cuts = [k for k in range(1, len(word)) if word[k - 1 : k + 1] not in self._neighbours]
            if cuts:
                ids = b"".join([self._words[0].get(part) or self._word(part) for part in (word[a:b] for a, b in zip([0, *cuts], [*cuts, None], strict=True))])
            else:
                ids = np.array(list(self.search(word)), np.int32).tobytes()
            recent, earlier = self._words
        if len(word) <= 4 * self.longest:
            if len(recent) >= REMEMBERED:
                self._words[:] = recent, earlier = {}, recent
            recent[word] = ids
        return ids

    @cached_property
    def _bytes(self) -> list[bytes]:
        out = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for value, i in self.raw_bytes.items():
            out[i] = bytes([value])
        return out

    def _merged(self, text: str) -> list[str]:
        """Merge the neighbours that form the piece of the highest score, the first of equals, until none do."""
        parts = list(text)
        while len(parts) > 1:
            found = [(-self.scores[i], k) for k in range(len(parts) - 1) if (i := self._ids.get(parts[k] + parts[k + 1])) is not None]
            if not found:
                break
            k = min(found)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _fits(self, before: int, piece: int) -> bool:
        """Whether merging would leave these neighbours as they are; -1 stands for the start or an unknown character."""
        pair = [self.pieces[i] for i in (before, piece) if i >= 0]
        if len(self._apart) >= REMEMBERED:
            self._apart.clear()
        known = self._apart[before, piece] = self._merged("".join(pair)) == pair
        return known

    def search(self, text: str) -> Iterator[int]:
        """Ids of the text's pieces, each as soon as it is final. Unknown characters come as the ids of their bytes."""
        ends: dict[int, tuple[int, int]] = {0: (0, -1)}
        done = 0

        def final(boundary: int) -> list[int]:
            found, at = [], boundary
            while at > done:
                start, piece = ends[at]
                found += [piece] if piece >= 0 else [self.raw_bytes[b] for b in reversed(text[start:at].encode())]
                at = start
            return found[::-1]

        endings, apart = self._endings, self._apart
        for end in range(1, len(text) + 1):
            ends[end] = (end - 1, -1)
            for start in range(end - 1, done - 1, -1):
                piece = endings.get(text[start:end])
                if piece is None:
                    break
                if piece >= 0:
                    before = ends[start][1]
                    fits = apart.get((before, piece))
                    if self._fits(before, piece) if fits is None else fits:
                        ends[end] = (start, piece)
                        break
            if end - done >= 4 * self.longest:
                open_ends = set(range(end - self.longest + 1, end + 1))
                while len(open_ends) > 1 and (last := max(open_ends)) > done:
                    open_ends.remove(last)
                    open_ends.add(ends[last][0])
                boundary = min(open_ends)
                if boundary > done:
                    yield from final(boundary)
                    for at in range(done, boundary):
                        ends.pop(at, None)
                    done = boundary
        yield from final(len(text))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text. Where no piece can cross into a new word, words are searched one by one and remembered."""
        if not text:
            return np.zeros(0, np.int32)
        text = SPACE + text.replace(" ", SPACE)
        if self.joined:
            return np.fromiter(self.search(text), np.int32)
        # A space begins a word; further spaces before it belong to it, as pieces of several spaces exist.
        words: list[str] = []
        for line in text.split("\n"):
            first, *parts = line.split(SPACE)
            words.append(first)
            gap = SPACE
            for part in parts:
                if part:
                    words.append(gap + part)
                    gap = SPACE
                else:
                    gap += SPACE
            words += [gap[1:], "\n"]
        known = self._words
        return np.frombuffer(b"".join([known[0].get(w) or self._word(w) for w in words[:-1] if w]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of these ids, without the space that encoding put in front."""
        return b"".join(map(self._bytes.__getitem__, ids.tolist())).decode(errors="replace")[1:]


def encode_texts(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and ``lossless`` (decoding gives the text back) for each row of ``docs``.

    An empty or null text has no ids. The only texts that are not lossless contain the character U+2581,
    which the vocabulary uses for spaces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for rows, _, _ in W.text_blocks(batches):
            texts = [t or "" for t in rows.column("text").to_pylist()]
            ids = [model.encode(t) for t in texts]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lossless = [model.decode(i) == t for i, t in zip(ids, texts, strict=True)]
            yield pa.record_batch([rows.column("doc_id"), pa.array(np.diff(ends).astype(np.int64)), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))), pa.array(lossless)], ["doc_id", "n_tokens", "ids", "lossless"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, n_tokens long, ids array<int>, lossless boolean")


def decode_ids(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id`` and the ``text`` of ``ids``; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = [shared.value.decode(np.array(ids or [], np.int32)) for ids in rows.column("ids").to_pylist()]
            yield pa.record_batch([rows.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decoded, f"doc_id {kind}, text string")
