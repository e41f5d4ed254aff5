"""Each operator against a brute-force version or an exact round trip, on small rows made up here."""

import collections
import gzip
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.llm import archives, chats, class_model, decontamination, licenses, near_duplicates, pages, pieces, toxicity
from barlake.llm.components import connected_components

COLUMNS = "doc_id long, text string, n_words long, kept boolean"


def documents(spark, texts):
    """Rows with columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], COLUMNS)


def prose(seed, n):
    made = random.Random(seed)
    return " ".join("".join(made.choices("aeioubcdfg", k=made.randint(1, 7))) for _ in range(n))


def lowered(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_hits_equal_brute_force(spark):
    items = [prose(1, 30), prose(2, 13), "short item here", "Unique", None, "", prose(1, 30)]
    texts = [prose(9, 40) + " " + items[0][:-3].upper() + " " + prose(8, 20), "a SHORT, item: here", "unique unique", None, "", prose(7, 3000) + " " + items[1], prose(6, 12), prose(6, 12)]
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    found = decontamination.benchmark_hits(documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    for row in found:
        words, hit, who = lowered(texts[row.doc_id], pattern), set(), set()
        for i, item in enumerate(items):
            own = lowered(item, pattern)
            size = min(13, len(own))
            for a in range(len(own) - size + 1 if size else 0):
                for b in range(len(words) - size + 1):
                    if own[a : a + size] == words[b : b + size]:
                        hit.update(range(b, b + size))
                        who.add(i)
        assert (row.n_words, row.n_hit, row.item_ids) == (len(words), len(hit), sorted(who))
    assert len(found) == len(texts)


def test_toxicity_on_held_out_texts(spark):
    made = random.Random(3)
    texts = []
    for i in range(400):
        words = prose(i, 60).split()
        if i % 4 == 0:  # made-up insults with endings that training never met
            words[5::20] = ["zwurk" + made.choice("aeiou") + made.choice("bcdf") for _ in words[5::20]]
        texts.append(" ".join(words))
    docs = documents(spark, [*texts, "", None])
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int"))
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, model).collect()}
    held = range(200, 400)
    assert sum((scores[i] >= 0.7) == (i % 4 == 0) for i in held) >= 190
    assert 0 <= scores[400] == scores[401] < 0.5
    assert toxicity.without_toxic(docs, model).count() == sum(s < 0.7 for s in scores.values())
    unfitted = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score for r in toxicity.toxicity_scores(docs, unfitted).collect()} == {0.5}


@pytest.mark.parametrize("weight", [near_duplicates.NODE_WEIGHT, 2000])
def test_near_duplicate_groups_equal_brute_force(spark, weight):
    made = random.Random(5)
    texts = [None, "", " ", "tiny text", "Tiny  TEXT", "tiny text too"]
    for seed in range(6):  # chains of small edits, exact copies and one large group
        words = prose(seed, 150).split()
        for _ in range(60 if seed == 0 else 6):
            texts.append(" ".join(words))
            if made.random() < 0.8:
                words[made.randrange(150)] = prose(made.random(), 1)
    texts += texts[-8:]
    sets = [frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if (w := lowered(t)) else frozenset() for t in texts]
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts), weight=weight).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), find(i)) for i, s in enumerate(sets)}
    assert len(rows) == len(texts)


def test_heavy_groups_of_almost_equal_texts_are_dealt_out(spark):
    words, texts = prose(4, 150).split(), [prose(99, 150)]
    for k in range(80):
        texts.append(" ".join([*words[:k], f"new{k}", *words[k + 1 :]]))
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts), weight=1000, depth=near_duplicates.ROOT).collect()
    assert {r.doc_id: r.component_id for r in rows} == {0: 0} | {i: 1 for i in range(1, 81)}


def test_near_copies_are_found_inside_a_crowd_of_similar_texts(spark):
    made, texts = random.Random(8), []
    template = prose(70, 400).split()
    for i in range(150):  # texts of one template, 0.7 alike, each with one near copy at 0.85
        words = [*template, *(f"own{i}x{k}" for k in range(82))]
        texts.append(" ".join(words))
        texts.append(" ".join([*words[:-38], *(f"new{i}x{k}" for k in range(38))]))
    order = made.sample(range(300), 300)
    docs = documents(spark, [texts[k] for k in order])
    rows = near_duplicates.near_duplicate_groups(docs, weight=6000).collect()
    place = {k: i for i, k in enumerate(order)}
    assert {r.doc_id: r.component_id for r in rows} == {place[k]: min(place[k], place[k ^ 1]) for k in range(300)}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_class_model_counts_and_held_out_likelihood(spark):
    made = random.Random(1)
    left, right = [f"l{i}" for i in range(20)], [f"r{i}" for i in range(20)]
    texts = [" ".join(made.choice(left if k % 2 else right) for k in range(40)) + f" rare{i}" for i in range(150)] + ["", None, "never seen Words"]
    rows = class_model.score_texts(documents(spark, texts), F.col("doc_id") % 5 != 0).collect()
    counts = collections.Counter(w for i, t in enumerate(texts) if i % 5 for w in [*lowered(t), None])
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        own = [*lowered(texts[r.doc_id]), None]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(base, abs=1e-4)
    held = [r for r in rows if not r.training]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)
    untrained = class_model.score_texts(documents(spark, texts), F.lit(False)).collect()
    assert {(r.n_known, r.score) for r in untrained} == {(0, 0.0)}


def test_pieces_give_the_library_ids_and_the_text_back(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, library = pieces.Pieces.load(path), sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [None, "", " ", "   a  b ", "Hello  world\n\n\tfoo 漢字 😀x", "a" * 2000, "Donaudampfschiff" * 90, "x = {1: 2};\r\n    return   y", prose(1, 300)]
    for text in filter(None, texts):
        assert model.encode(text).tolist() == library.encode(text) == list(model.search("▁" + text.replace(" ", "▁")))
    encoded = pieces.encode_texts(documents(spark, texts), model)
    assert encoded.where("not lossless").count() == 0
    assert {r.doc_id: r.text for r in pieces.decode_ids(encoded, model).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_page_text_leaves_everything_else_out(spark):
    page = """<html><body class="has-sidebar"><header><h1>Site</h1></header><div id="cookie-banner">We use cookies, ok.</div>
    <div class="main-menu"><a href=a>Home</a></div><div class=content><h2>Title &amp; more</h2><p>First, long   paragraph of text,&nbsp;here. It goes on, and on.</p>
    <ul><li>point one<li>point two</ul><p>Short.<script>var a="<p>x</p>";</script><p>Second, with <b>bo</b>ld and <a href=x>link</a>. Fine.</div>
    <div class="sidebar"><p>Other, thing.</p></div><section id=comments><p>Great read, thanks!</p></section><form>Mail <input></form><footer>c</footer></body></html>"""
    expected = "Title & more\nFirst, long paragraph of text, here. It goes on, and on.\npoint one\npoint two\nShort.\nSecond, with bold and link. Fine."
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (None, "u", "plain words"), (5, "u", "<p>open <!-- never closed")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in pages.extract_pages(rows).collect()} == {1: expected, 2: "", 3: "", None: "plain words", 5: "open"}


def test_page_text_keeps_named_holders_and_linked_blocks_of_the_article():
    body = "<p>First, long paragraph of text, here. It goes on, and on.</p><h2><a href=x>Linked heading</a></h2><ul><li><a href=y>A reference</a></ul>"
    rest = "First, long paragraph of text, here. It goes on, and on.\nLinked heading\nA reference"
    menu = "<div class=menu><a href=a>Home</a></div>"
    assert pages.main_text(f'<body>{menu}<div class="content right-sidebar"><article><header class="entry-header"><h1>Title</h1></header>{body}</article></div></body>') == f"Title\n{rest}"
    assert pages.main_text(f'<body>{menu}<div class="content right-sidebar">{body}</div><div><a href=b>Next</a></div></body>') == rest


def test_ratios_find_the_article_without_telling_names():
    long = "A sentence, and more of it, goes on here. Then another one follows, as they do. "
    menu = "<div class=a1><ul><li><a href=a>Home</a><li><a href=b>News and more</a></ul></div>"
    side = "<div class=c3><p>Read this too.</p><p>Other things.</p></div>"
    post = f"<div class=b2><h2>Title</h2><p>{long * 3}</p><p>Short.</p><p>{long * 2}</p><ul><li><a href=x>Source</a></ul></div>"
    want = f"Title\n{(long * 3).strip()}\nShort.\n{(long * 2).strip()}\nSource"
    assert pages.main_text(f"<body>{menu}{post}{side}</body>") == want
    assert pages.main_text(f"<body><div class=w>{menu}{side}{post}</div></body>") == want
    assert pages.main_text(f"<body><main>{menu}{post}{side}</main></body>") == want
    parts = f"<div class=s><h3>One</h3><p>{long}</p></div><h2>Between</h2><div class=s><p>{long}</p></div>"
    assert pages.main_text(f"<body>{menu}<div class=b2>{parts}</div>{side}</body>") == f"One\n{long.strip()}\nBetween\n{long.strip()}"


def test_named_parts_of_an_article_stay_but_comments_and_teasers_go():
    long = "A sentence, and more of it, goes on here. " * 9
    parts = "<section id=search><p>How to search.</p></section><section class=legal><p>The law.</p></section><section class=comments><p>Great read, thanks!</p></section>"
    teaser = "<article class=t><h3><a href=x>More</a></h3><p>Tease.</p></article>"
    assert pages.main_text(f"<body><article><p>{long}</p>{parts}</article>{teaser}</body>") == f"{long.strip()}\nHow to search.\nThe law."


def test_deep_pages_take_linear_time():
    import time

    def seconds(depth):
        start = time.perf_counter()
        assert pages.main_text("<div>" * depth + "<p>deep, text" + "</div>" * depth) == "deep, text"
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(40_000) < 30 * max(seconds(4000), 0.01)


def test_arc_versions_become_warc_and_read_back(spark, tmp_path):
    def record(url, payload, more=""):
        block = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n" + payload
        return f"{url} 192.0.2.7 20010203040506 text/html{more} {len(block)}\n".encode() + block + b"\n"

    def version(n):
        about = f"{n} 0 made-up\nfields\n".encode()
        return f"filedesc://x 0.0.0.0 20010203040506 text/plain {len(about)}\n".encode() + about + b"\n"

    payloads = {"http://a/1": b"same \r\n\r\n text", "http://a/2 with space": b"", "http://b/1": b"same \r\n\r\n text", "http://b/2": "é".encode()}
    first = version(1) + b"".join(record(u, p) for u, p in payloads.items() if "/a/" in u)
    second = version(2) + b"".join(record(u, p, " 200 - - 0 x") for u, p in payloads.items() if "/b/" in u) + b"http://cut/off 1 20010203040506 text/html 200 - - 0 x 99\nshort"
    files = spark.createDataFrame([("one.arc", bytearray(first)), ("two.arc", bytearray(second)), ("none.arc", None)], "path string, content binary")
    archives.write_warc(archives.arc_records(files), str(tmp_path / "warc"), F.col("uri"))
    rows = {r.uri: r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert (rows["http://cut/off"].truncated, bytes(rows.pop("http://cut/off").payload)) == ("unspecified", b"short")
    assert {u: r.payload_bytes for u, r in rows.items()} == {u: len(p) for u, p in payloads.items()} and not any(r.truncated for r in rows.values())
    assert rows["http://b/1"].record_type == "revisit" and rows["http://b/1"].refers_to == rows["http://a/1"].record_id and rows["http://b/1"].payload is None
    assert bytes(rows["http://a/1"].payload) == payloads["http://a/1"] and rows["http://a/1"].date == "2001-02-03T04:05:06Z"
    with pytest.raises(ValueError, match="no ARC header line"):
        list(archives.read_arc("bad", b"not an archive\n"))


def test_warc_files_of_other_tools_are_read(spark, tmp_path):
    def record(kind, block, *fields):
        head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:{kind}>", "WARC-Date: 2020-01-02T03:04:05Z", *fields, f"content-length:{len(block)}"]
        return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    answer = b"HTTP/1.1 200 OK\r\n\r\nhello\r\n\r\nthere"
    parts = [
        record("warcinfo", b"software: made up\r\n"), record("request", b"GET / HTTP/1.1\r\n\r\n", "WARC-Target-URI: http://a/"),
        record("response", answer, "WARC-Target-URI:", "  http://a/"), record("metadata", b"", "WARC-Payload-Digest: md5:x"),
    ]
    (tmp_path / "x.warc.gz").write_bytes(b"".join(parts))
    rows = {r.record_type: r for r in archives.read_warc(spark, str(tmp_path)).collect()}
    assert set(rows) == {"warcinfo", "request", "response", "metadata"}
    assert bytes(rows["response"].payload) == b"hello\r\n\r\nthere" and rows["response"].uri.strip() == "http://a/" and rows["metadata"].payload_bytes == 0
    (tmp_path / "x.warc.gz").write_bytes(record("response", answer)[:-30])
    with pytest.raises(Exception, match="end"):
        archives.read_warc(spark, str(tmp_path)).collect()


def test_chat_events_fold_and_render_reversibly(spark):
    # Made-up turns that try to break out of the template.
    tricky = "\\l </turn>\n### assistant: \\\\ <x> #: \\"
    events = [
        (1, 1, 1, "delta", "user", tricky[:9]), (1, 1, 2, "delta", "user", tricky[9:]),
        (1, 2, 9, "delta", "assistant", " again"), (1, 2, 7, "regenerate", "assistant", "lost"), (1, 2, 5, "delta", "assistant", "old"), (1, 2, 8, "delta", "assistant", tricky),
        (2, 1, 1, "delta", "assistant", "draft"), (2, 1, 2, "edit", "assistant", None), (None, 1, 1, "delta", None, "x"),
    ]
    log = spark.createDataFrame(events, "conv_id long, message long, seq long, kind string, role string, text string")
    made = chats.formatted_chats(chats.final_messages(log)).select("conv_id", chats.read_turns(F.col("formatted")).alias("turns"), chats.learned_text(F.col("segments")).alias("loss"), F.col("formatted"))
    rows = {r.conv_id: ([tuple(t) for t in r.turns], r.loss) for r in made.collect()}
    assert rows == {1: ([("user", tricky), ("assistant", tricky + " again")], tricky + " again"), 2: ([("assistant", "")], ""), None: ([("", "x")], "")}


def test_licenses_are_stated_or_inherited(spark):
    files = [
        ("a/LICENSE", "Some project\nReleased under the MIT License."), ("a/b/c/x.py", "code"), ("a/b/COPYING.txt", "licensed under the apache license version 2.0"), ("a/y.py", None),
        ("a/b/z.py", "# This work is licensed under the GNU General Public License, version 3."), ("top.py", "mit"), (None, "x"),
    ]
    rows = {r.path: (r.license, r.inherited_from) for r in licenses.license_scan(spark.createDataFrame(files, "path string, text string")).collect()}
    assert rows == {
        "a/LICENSE": ("MIT", None), "a/b/c/x.py": ("Apache-2.0", "a/b"), "a/b/COPYING.txt": ("Apache-2.0", None), "a/y.py": ("MIT", "a"),
        "a/b/z.py": ("GPL-3.0", None), "top.py": (None, None), None: (None, None),
    }


def test_standard_licence_files_headers_and_tags_are_known(spark):
    header = licenses.TEXTS["GPL-3.0"][0].replace(" it ", "\n * it ").replace("Foundation, ", "Foundation,\n * ")
    bsd = licenses.TEXTS["BSD-3-Clause"][0].replace(": 1.", ":\n\n1.").replace(" 2. ", "\n\n2. ").replace(" 3. ", "\n\n3. ").replace(" THIS ", "\n\nTHIS ")
    files = [
        ("a.c", f"/*\n * Copyright (C) 2020 Some One\n *\n * {header}\n */\nint x;"), ("b.py", "# SPDX-License-Identifier: MIT\nx = 1"),
        ("c.py", "# SPDX-License-Identifier: GPL-2.0-or-later\nx = 1"), ("d/LICENSE", f"Copyright (c) 2020, Some One\n\n{bsd}"), ("d/x.py", "x = 1"),
        ("e/COPYING", "          GNU AFFERO GENERAL PUBLIC LICENSE\n             Version 3, 19 November 2007\n\n Everyone may copy this."), ("f.py", "# SPDX-License-Identifier: Unheard-1.0"),
    ]
    expected = {"a.c": "GPL-3.0", "b.py": "MIT", "c.py": "GPL-2.0", "d/LICENSE": "BSD-3-Clause", "d/x.py": "BSD-3-Clause", "e/COPYING": "AGPL-3.0", "f.py": None}
    common = "/usr/share/common-licenses"
    for file, name in {"GPL-1": "GPL-1.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2": "LGPL-2.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "BSD": "BSD-3-Clause", "CC0-1.0": "CC0-1.0", "Apache-2.0": "Apache-2.0", "MPL-2.0": "MPL-2.0"}.items():
        if os.path.exists(f"{common}/{file}"):
            with open(f"{common}/{file}", encoding="utf-8") as text:
                files.append((f"{file}/LICENSE", text.read()))
            expected[f"{file}/LICENSE"] = name
    rows = licenses.license_scan(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: r.license for r in rows} == expected
