"""Operators on single texts against plain Python; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter as Tally

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from quire.llm import fingerprints, passages, quality_rules, simhash
from quire.llm.arrowtext import Texts
from quire.llm.byte_bpe import Encoder
from quire.llm.html_text import page_text
from quire.llm.language import Compressors
from quire.llm.packing import Packer
from quire.llm.token_counts import Counter

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
PARTS = [*"ab Éé́Σσß\n\t\r\x0b\x85 　'12٣中🎉﻿#$", "  ", " \n", "<|endoftext|>", " the", " IT'S", "don't", "x" * 50]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    odd = ["".join(draw.choices(PARTS, k=draw.randint(0, 120))) for _ in range(400)]
    return ["", " ", "a", "one line\none line\n\none line", "w " * 3000, *odd]


def _vocabulary(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_counts_equal_a_plain_count(texts):
    found = quality_rules.count_block(Texts.of([t.encode() for t in texts]))
    for i, text in enumerate(texts):
        words = WORDS.findall(text)
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Tally(runs)
        covered = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        expected = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
        assert tuple(int(found[c][i]) for c in quality_rules.COUNTS) == expected, ascii(text)


def test_simhash_equals_votes_of_single_hashes(texts):
    def votes(text: str) -> int:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text).encode().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    assert simhash.fingerprint_texts(texts, 4).tolist() == [votes(t) for t in texts]


def test_byte_level_ids_equal_the_tokenizer_library(texts):
    path = _vocabulary("byte_bpe_50k.json")
    own, library = Encoder(path, most_words=50), Tokenizer.from_file(path)
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)


@pytest.mark.parametrize(("chunk", "overlap"), [(65_536, 256), (24, 4)])
def test_token_counts_equal_the_library_for_any_chunk(texts, chunk, overlap):
    path = _vocabulary("word_bpe_49k.json")
    own, library = Counter(path, chunk, overlap), Tokenizer.from_file(path)
    assert [own.count(t) for t in texts] == [len(library.encode(t, add_special_tokens=False)) for t in texts]


def test_packing_keeps_every_id_once_and_fills_windows():
    draw = random.Random(1)
    docs = [np.arange(draw.choice([1, 5, 90, 600, 1024, 5000]), dtype="<u4") for _ in range(600)]
    packer = Packer(1024, most_open=40)
    windows = [w for i, ids in enumerate(docs) for w in packer.add(i, ids)] + list(packer.close())
    sizes = [sum(len(ids) for _, _, ids, _ in w) for w in windows]
    assert max(sizes) <= 1024 and sum(s < 1024 for s in sizes) <= 1
    back: dict[int, list] = {}
    for doc, start, ids, _ in (p for w in windows for p in w):
        back.setdefault(doc, []).append((start, ids.tolist()))
    assert all([x for _, part in sorted(back[i]) for x in part] == ids.tolist() for i, ids in enumerate(docs))


def test_fingerprints_follow_half_a_text_and_no_stranger():
    draw = random.Random(2)
    a, b = ("".join(draw.choices("abcdefgh ", k=6000)).encode() for _ in range(2))
    own, same, half, other, empty = fingerprints.anchors([a, a, a[:3000] + b[:3000], b, b""])
    assert fingerprints.as_text(own) == fingerprints.as_text(same)
    assert 0.2 < fingerprints.likeness(own, half) < 0.8
    assert fingerprints.likeness(own, other) == 0 == fingerprints.likeness(own, empty)
    assert fingerprints.likeness(empty, empty) == 1 == fingerprints.likeness(own, same)


def test_fingerprints_of_texts_with_scattered_edits_are_alike():
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(600)]
    edited = [w + " new" if i % 60 == 30 else w for i, w in enumerate(words)]
    own, near, turned = fingerprints.anchors([" ".join(w).encode() for w in (words, edited, words[300:] + words[:300])])
    assert fingerprints.likeness(own, near) > 0.8
    assert fingerprints.likeness(own, turned) < 0.8


def test_a_long_match_far_before_leaves_later_ones_chained():
    later = [(300, 300, 5, 1), (310, 311, 5, 1)]
    assert passages.chain(np.array(later)) == [[0, 1]]
    assert passages.chain(np.array([(0, 0, 200, 30), *later])) == [[0], [1, 2]]


def test_decision_list_finds_planted_rules():
    rng = np.random.default_rng(3)
    x = {k: rng.uniform(0, 1, 3000) for k in quality_rules.FEATURES}
    low = (x["symbols_per_word"] > 0.9) | ((x["n_words"] < 0.3) & (x["repeat_share"] > 0.6))
    rules = quality_rules.learn_rules(x, low)
    found = np.logical_or.reduce([r.holds(x) for r in rules])
    assert (found == low).mean() > 0.97 and quality_rules.learn_rules(x, np.zeros(3000, bool)) == []


def test_a_text_without_letters_has_no_language():
    judge = Compressors({"en": b"the cat and the dog " * 50, "de": "der Hund und die Katze ".encode() * 50})
    assert [judge.predict(t)[0] for t in ("½ 5", "12 ² Ⅷ _", "", None)] == ["und"] * 4
    assert judge.predict("the dog ½")[0] == "en"


def test_language_by_compression():
    own = Compressors({"en": b"the cat sat on the mat and the dog ran to the house " * 20, "de": b"die katze sitzt auf der matte und der hund im haus " * 20})
    assert own.predict("The dog sat on the house.")[0] == "en"
    assert own.predict("Der Hund und die Katze im Haus")[0] == "de"
    assert own.predict(None) == own.predict("12 !") == ("und", 0.0)


def test_page_text_layout():
    page = """<!DOCTYPE html><head><title>t</title></head><h1>Head &amp; more</h1><p>one
      two<br>three<p>four<ul><li>a<li>b<ol start=3><li>n</ol></ul><div style="display:none">no</div><p hidden>no</p>
      <table><tr><th>Name<th>Value<tr><td>long name<td>1<tr><td>b<td>22</table><pre>x  y</pre><script>"</p>"</script>5 < 6"""
    assert page_text(page) == ("Head & more\n\none two\nthree\n\nfour\n\n- a\n- b\n  3. n\n\n"
                               "Name       Value\nlong name  1\nb          22\n\nx  y\n\n5 < 6")
    assert page_text("<div>" * 20_000 + "deep") == "deep"
    assert page_text(None) == page_text("<!-- x") == page_text("<p") == ""


def test_a_head_ends_at_the_first_thing_that_is_not_of_it():
    assert page_text("<html><head><title>t</title><p>Hello") == "Hello"
    assert page_text("<head><meta name=a>\n<title>t</title> Hello <b>you</b></head><body><p>more") == "Hello you\n\nmore"
    assert page_text("<head><noscript><img src=a>no</noscript><template><p>no</template><style>p {}</style></head><p>yes") == "yes"


def test_formulas_and_labels_of_drawings_are_text():
    assert page_text("<p>if <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x = 2</annotation></math> then") == "if x=2 then"
    drawing = "<svg><title>no</title><defs><text>no</text></defs><style/><path d='M0'/><text>one</text><text>two</text></svg>"
    assert page_text(f"<div>a{drawing}b</div>") == "a\none\ntwo\nb"
    assert page_text("<p>a <svg/>b <math/>c <svg><title/><desc/><a>d</a></svg>") == "a b c d"


def test_empty_comments_end_at_once():
    assert page_text("<p>1<!-->2<!--->3<!-- > -- > --!>4<!-- no -->5") == "12345"


def test_cells_line_up_beside_and_below_others():
    spans = "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>dd<td>e<tr><td colspan=2>over both<td>f<tr><td>g<td>h<td>i</table>"
    assert page_text(spans) == "a  b       c\n   dd      e\nover both  f\ng  h       i"
    long = "word " * 20 + "end"
    assert page_text(f"<table><tr><td>{long}<td>1<tr><td>b<td>2</table>") == f"{long}  1\n{'b'.ljust(len(long))}  2"
    assert page_text("<table><tr><td>a<table><tr><td>b<td>c</table><td>d</table>") == "a     d\n\nb  c"
    assert page_text("<table><caption>All</caption><tr><td>1<td><tr><td><td>2</table>") == "All\n1\n   2"


def test_visible_parts_of_hidden_ones():
    assert page_text("<div style='visibility:hidden'>no<b style='visibility: visible'>yes</b>no</div>on") == "yes\non"
    assert page_text("<div style='display:none'>no<b style='display:block'>no</b></div>on") == "on"
    assert page_text("<details>no<summary>More <i>here</i></summary><p>no<summary>no</summary></details><details open><summary>a</summary>b</details>c") == "More here\na\nb\nc"
    assert page_text("<i hidden>no<i>no</i>no</i>yes") == "yes"


def test_marks_and_gaps_of_nested_lists():
    assert page_text("<ul><li><ul><li>a<li>b</ul><li><p>c<p>d<li></li><li>e</ul>f") == "- - a\n  - b\n- c\n\n  d\n- e\n\nf"
    assert page_text("<b><div>a</b>b</div><blockquote>c<br>d</blockquote>e") == "ab\n\n  c\n  d\n\ne"


@pytest.mark.parametrize("page", [
    "<blockquote>x" * 20_000, "<ul><li>x" * 20_000, "<i>x" * 20_000 + "</b>" * 20_000, "<table><tr><td>x<td>y" * 20_000, "<div hidden>" + "<i>" * 20_000 + "</b>" * 20_000,
    "<table>" + "<tr><td>x<td>y" * 20_000 + "<tr><td>" + "z" * 100_000 + "<td>y</table>", "<td colspan=1000 rowspan=0>x" * 20_000, "<p><span>x" * 20_000,
    "<table><tr>" + "<td colspan=1000 rowspan=0>x" * 20_000 + "<tr><td>x" * 20_000], ids=range(9))
def test_time_and_text_grow_with_the_page(page):
    began = time.process_time()
    text = page_text(page)
    assert time.process_time() - began < 5 and len(text) < 80 * len(page) + 2_000_000
    shown = re.sub("<[^>]*>", "", page) if "hidden" not in page else ""
    assert sum(map(text.count, "xyz")) == len(shown)
