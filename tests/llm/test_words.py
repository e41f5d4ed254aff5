import re

import numpy as np
import pyarrow as pa

from barlake.llm import words as W

TEXTS = ["Hello  World a b", "", None, "héllo\tWorld\n x", "a a a", "\x0b", "漢字 ÉÈ x-1"]


def test_words_equal_those_of_regular_expressions():
    for keep, pattern in ((W.SPACED, r"[^\x20\x09-\x0D]+"), (W.ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        expected = [re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in TEXTS]
        for _, data, bounds in W.text_blocks(iter([pa.record_batch({"text": pa.array(TEXTS)})])):
            hashes, ends = W.words(W.LOWER[data], bounds, keep)
            assert np.diff(ends).tolist() == [len(e) for e in expected]
            assert hashes.tolist() == [W.word_hash(w) for e in expected for w in e]


def test_blocks_cover_all_rows_once(monkeypatch):
    monkeypatch.setattr(W, "BLOCK_BYTES", 10)
    batch = pa.record_batch({"text": pa.array(TEXTS), "n": pa.array(range(len(TEXTS)))})
    blocks = list(W.text_blocks(iter([batch.slice(1), batch.slice(0, 0)])))
    assert [n for b, _, _ in blocks for n in b.column("n").to_pylist()] == list(range(1, len(TEXTS)))
    assert b"".join(d.tobytes() for _, d, _ in blocks).decode() == "".join(t or "" for t in TEXTS[1:])


def test_hashes_do_not_depend_on_block_size(monkeypatch):
    data = np.frombuffer(("word " * 50 + "x" * 300).encode(), np.uint8)
    bounds = np.array([0, len(data)])
    whole = W.words(data, bounds, W.SPACED)[0]
    monkeypatch.setattr(W, "HASH_BYTES", 16)
    assert (W.words(data, bounds, W.SPACED)[0] == whole).all()
