"""Text operators against plain restatements of what they compute, on made-up texts."""

import os
import random
import re
import zlib

import pytest

from orderflow.llm import decontamination as dc
from orderflow.llm import html_text, language_id, secret_scan, token_counts


def test_secrets_equal_a_scan_of_the_whole_text():
    # Invented credentials.
    rng = random.Random(3)
    parts = ["password", "PassWd", ":", "=", " ", '"', "abc123", "token", "api_key", "AKIA", "ABCDEFGHIJ0123456789",
             "0123456789abcdef" * 2, "é", "İ", "secret", "\n"]
    patterns = {"assign": secret_scan.ASSIGN, "access": secret_scan.ACCESS, "hex": re.compile("[0-9a-f]+")}
    for _ in range(500):
        text = "".join(rng.choice(parts) for _ in range(25))
        want = [(k, *m.span()) for k, p in patterns.items() for m in p.finditer(text)
                if (len(m[2]) >= 6 if k == "assign" else len(m[0]) >= {"access": 20, "hex": 24}[k])]
        assert secret_scan.find_secrets(text) == sorted(want, key=lambda s: (s[1], list(patterns).index(s[0])))


def test_token_with_wrong_checksum_is_no_secret():
    body = "A1b2C3d4E5f6G7h8I9j0K1l2M3n4O5"  # invented
    good = "ghp_" + body + secret_scan.checksum_digits(body)
    assert secret_scan.find_secrets(f"see {good}.") == [("github", 4, 44)]
    assert secret_scan.find_secrets("see ghp_" + body + "000000") == []


def test_benchmark_windows_equal_brute_force():
    rng = random.Random(4)
    letters = [w.encode() for w in "a b c d".split()]
    for _ in range(200):
        items = [(str(i), rng.choices(letters, k=rng.randint(0, 9))) for i in range(5)]
        words = rng.choices(letters, k=30)
        hit, found = set(), set()
        for name, item in items:
            size = min(4, len(item))
            for i in range(len(item) - size + 1 if size else 0):
                for j in range(len(words) - size + 1):
                    if words[j:j + size] == item[i:i + size]:
                        hit.update(range(j, j + size))
                        found.add(name)
        spans, names = dc.ItemAutomaton(items, window=4).scan(words)
        assert {i for a, b in spans for i in range(a, b)} == hit and names == sorted(found)


def test_removed_passages_leave_the_rest(spark):
    # Made-up documents; the second item is too short to be cut.
    benchmark = spark.createDataFrame([("a", "two three four"), ("b", "End")], "item_id string, text string")
    texts = ["One, TWO. (three) four! Five\nend.\n", "two three four", "end", "no hit", None, "Two three\tfour two three four ß"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    matched = dc.match_benchmark(docs, benchmark, window=3, keep_text=True)
    kept = {r.doc_id: r.text for r in dc.remove_passages(matched, min_words=3).collect()}
    assert kept == dict(enumerate(["One, ! Five\nend.\n", "", "end", "no hit", None, " ß"]))


def test_token_counts_equal_the_library_however_text_is_cut():
    counter = token_counts.token_counter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(5)
    signs = list("abc '’sSΣİé12½ \n\t ́!&<|") + ["<|endoftext|>", "😀", "中"]
    for _ in range(400):
        text = "".join(rng.choices(signs, k=40))
        want = len(counter.table.tokenizer.encode(text, add_special_tokens=False).ids)
        assert counter.total(text) == counter.total(text, rng.randint(1, 9)) == want


def test_main_text_leaves_page_parts_out():
    page = """<html><head><title>T</title><script>var a="<p>x</p>";</script></head><body>
      <header>Site</header><nav><a href=/>Home</a><a href=/x>News</a></nav><div class="cookie-notice">We use cookies.</div>
      <article><h1>A title &amp; more</h1><p>First <b>bold</b>
      words.<p>Yes.</p></article><section id="comments"><p>Nice article, thank you for writing it.</p></section>
      <form><label>Mail</label></form><footer>&copy; Site</footer>"""
    assert html_text.main_text(page) == "A title & more First bold words. Yes."
    assert html_text.main_text(None) == html_text.main_text("<p") == ""


def test_language_model_tells_held_out_texts():
    rng = random.Random(6)
    words = {"xx": "kala mopi tuka rilo".split(), "yy": "strench blurg wrotch skrim".split()}  # invented languages
    made = [(" ".join(rng.choices(w, k=rng.randint(2, 12))), lang) for lang, w in words.items() for _ in range(150)]
    model = language_id.fit(made)
    assert model.predict("tuka mopi")[0] == "xx" and model.predict("skrim blurg strench")[0] == "yy"
    assert model.predict("12 !") == model.predict(None) == ("und", 0.0, True)


@pytest.mark.parametrize("body", ["", "abc"])
def test_checksum_has_six_digits(body):
    value = 0
    for digit in secret_scan.checksum_digits(body):
        value = value * 62 + secret_scan.BASE62.index(digit)
    assert value == zlib.crc32(body.encode())


def test_article_in_a_marked_wrapper_is_main_text():
    # Made-up pages.
    story = "<article><h1>A title</h1><p>The first words of a story that goes on for a while.</p></article>"
    beside = '<aside class="sidebar"><article><p>Some other story that has quite a few words too.</p></article></aside>'
    related = '<div class="related"><article><p>One more story that has quite a few words too.</p></article></div>'
    want = "A title The first words of a story that goes on for a while."
    for wrapper in ('div class="content-sidebar-wrap"', 'div class="page has-sidebar"', 'form id="page"'):
        page = f"<body><{wrapper}>{beside}{{}}{related}</{wrapper.split()[0]}>"
        assert html_text.main_text(page.format(story)) == want
        assert html_text.main_text(page.format(story.replace("article", "main"))) == want
    assert html_text.main_text(f'<div style="display: none">{story}</div>') == ""


def test_pieces_of_an_item_hold_every_window():
    words = [str(i) for i in range(50)]
    for length in range(50):
        pieces = [p.split() for p in dc.cut_item(" ".join(words[:length]), 4, 9)]
        assert max(map(len, pieces)) <= 9
        for at in range(length - 3):
            assert any(words[at:at + 4] == p[i:i + 4] for p in pieces for i in range(len(p)))
        assert length >= 4 or pieces == [words[:length]]


def test_main_text_keeps_every_paragraph():
    menu = "<ul><li><a>Home</a></li><li><a>About us</a></li></ul>"
    for words in (1, 4, 15, 23, 60):
        text = " ".join(["word"] * words)
        assert html_text.main_text(f"<body>{menu}<p>{text}</p><p>Hi there</p></body>") == f"{text} Hi there"
        assert html_text.main_text(f"<body>{menu}<p>{text}</p>") == text
        assert html_text.main_text(f"<article><h2>Title</h2><p>{text}</p><p><a>{text}</a></p></article>") == f"Title {text} {text}"
        listed = f"<article><p>{text}</p><ul><li><a>One</a></li><li>Two</li></ul></article>"
        assert html_text.main_text(listed) == f"{text} One Two"


def test_names_inside_an_article_count_as_a_whole():
    page = "<article><p>Intro.</p><div class='%s'><p>A part of some words.</p></div></article>"
    for name in ("social-history", "story-share", "adverse"):
        assert html_text.main_text(page % name) == "Intro. A part of some words."
    for name in ("social", "comment-list", "big related-posts", "newsletterSignup"):
        assert html_text.main_text(page % name) == "Intro."


def test_main_text_of_odd_rows(spark, odd_rows):
    pages = odd_rows.withColumnRenamed("text", "html").withColumn("text", odd_rows["n_chars"])
    made = html_text.extract_main_text(pages).collect()
    assert len(made) == pages.count() and all(isinstance(r.text, str) for r in made)
