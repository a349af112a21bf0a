"""Operators that work on one text at a time."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from flightlake.llm import bpe, html_text, licenses, minhash, pii


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))


def test_tokens_equal_the_public_library_and_decode_to_the_text(spark, odd_docs, no_docs, ranks):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    signs = "<|endoftext|> it's we'll  two\n\n tabs\t\t1234 x²½ \x1c\x85   日本語 🙂🙂 ééé"
    docs = odd_docs.union(spark.createDataFrame([(99, signs, "", "", 0)], odd_docs.schema))
    encoded = docs.select("text", bpe.encode(F.col("text"), ranks).alias("ids"))
    for text, ids, decoded in encoded.withColumn("decoded", bpe.decode(F.col("ids"), ranks)).collect():
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert decoded == (text or "").encode()
    assert bpe.token_digests(no_docs, ranks).count() == 0


def test_heap_and_query_merge_alike(ranks):
    merger, rng = bpe._Merger(ranks), random.Random(5)
    for _ in range(50):
        piece = bytes(rng.choice(b"aabcdeethinon\xc3\xa9") for _ in range(rng.randint(2, 60)))
        assert merger._merge([piece])[0] == np.array(merger._merge_long(piece), "<u4").tobytes()


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>
<div class="cookie-notice"><p>This site stores cookies to remember what you have chosen before.</p></div>
<article><h1>Title &amp; more</h1><script>var t="</p>";</script><p>First  para<b>graph</b> of
the article,<br>with a break.</p><!-- no --><p>Second.</p>
<section class="comments"><p>A reader writes a rather long comment here about the article above.</p></section></article>
<form><label>Mail</label><input></form><footer>&copy; someone</footer></body></html>"""


def test_main_text_leaves_surroundings_out():
    assert html_text.main_text(PAGE) == "Title & more\nFirst paragraph of the article, with a break.\nSecond."


@pytest.mark.parametrize("old, new", [("</head>", ""), ("</head><body>", ""), ("<article>", "<article><svg/>"), ("<article>", '<article><math class="x" />'), ("<article>", "<article><svg>")])
def test_missing_end_tags_hide_no_text(old, new):
    assert html_text.main_text(PAGE.replace(old, new)) == html_text.main_text(PAGE) != ""


@pytest.mark.parametrize("old, new", [
    ("<body>", '<body><form id="page">'), ("<body>", '<body><div class="layout has-sidebar">'), ("<body>", '<body><div id="page-with-nav">'),
    ("<article>", '<article class="post has-comments">'), ("</nav>", ""), ("<article>", '<article><a name="top">'), ("<article>", '<a name="top"><main>'),
])
def test_wrappers_hide_no_article(old, new):
    assert html_text.main_text(PAGE.replace(old, new)) == html_text.main_text(PAGE) != ""


TOPICS = '<ul><li><a href="/a">Rivers</a></li><li><a href="/b">Old towns</a></li><li><a href="/c">Weather</a></li></ul>'
REPORT = ["The river rose in the night and people carried their goods up the hill.", "By noon the water had left the lower streets and the market opened again."]


@pytest.mark.parametrize("place", ["article", "div"])
@pytest.mark.parametrize("page", [
    "<{0}><p>{1}</p><p>{2}</p></{0}><footer><a href='/i'>Imprint</a></footer>",
    "<{0}><p>{1}</p><p>{2}</p></{0}>{3}",
    "<{0}><p>{1}</p>{3}<p>{2}</p></{0}>",
    "{3}<{0}><p>{1}</p><p>{2}</p>{3}</{0}>",
    "<{0}><p>{1}</p><aside><a href='/s'>Shop</a></aside><p>{2}</p></{0}>",
])
def test_paragraphs_beside_links_are_kept(place, page):
    for times in range(1, 13):
        report = [" ".join([paragraph] * times) for paragraph in REPORT]
        assert html_text.main_text(page.format(place, *report, TOPICS)) == "\n".join(report)
        titled = page.replace("<p>{1}", "<h1>High water</h1><p>{1}")
        assert html_text.main_text(titled.format(place, *report, TOPICS)) == "\n".join(["High water", *report])


@pytest.mark.parametrize("html", [None, "", "<div", "<!-- open", "<script>x", "</p></div>", "<a href='x", "<article></article>"])
def test_broken_pages_do_not_fail(html):
    assert isinstance(html_text.main_text(html), str)


def test_page_texts_of_a_table(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (2, None, None)], "page_id long, url string, html string")
    assert [r.n_chars for r in html_text.page_texts(pages).orderBy("page_id").collect()] == [66, 0, 0]


def written_forms(text: str) -> list[tuple[str, int, int]]:
    """The four forms by plain patterns over the whole text."""
    def digits(found):
        return re.sub("[^0-9]", "", found)

    def luhn(number):
        return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(number))) % 10 == 0

    forms = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda t: 16 <= len(digits(t)) <= 19 and luhn(digits(t))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 8 <= len(digits(t)) <= 15),
    )
    return [(kind, *m.span()) for kind, pattern, valid in forms for m in re.finditer(pattern, text) if valid(m[0])]


def test_spans_equal_plain_patterns_on_random_texts():
    rng = random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choice("a@.1 2-+)4é:/") for _ in range(rng.randint(0, 40)))
        assert [s for s in pii.spans_in(text) if s[0] in pii.FORM_KINDS] == written_forms(text)


def test_personal_data_is_masked():
    # all data below are made up for the test
    text = 'Mail bo@mail.example.com, call +1 (555) 555-0100, see https://x.example/a. password="hunter22" 4111 1111 1111 1111'
    assert pii.masked(text) == "Mail <EMAIL>, call <PHONE>, see <URL>. password=\"<ACCOUNT>\" <CARD>"
    assert pii.masked(None) is None and pii.masked("") == ""


@pytest.mark.parametrize("text, found", [
    # secrets and account numbers below are made up for the test
    ("The token: something nice", []), ("Secret: nobody knows", []), ("password: (see below).", []), ("account: closed", []),
    ("api_key = a1b2c3d4.", ["a1b2c3d4"]), ("Password: correct!horse", ["correct!horse"]), ("token=abc token=x7y8z9", ["x7y8z9"]),
    ("IBAN: DE89 3704 0044 0532 0130 00 IS MINE", ["DE89 3704 0044 0532 0130 00"]), ("iban: DE88 ABCD EFGH IJKL MNOP QR", []),
    ("Account number: 1234-5678-90 and", ["1234-5678-90"]), ("passport no. : X1234567", ["X1234567"]), ("account: 12", []),
])
def test_accounts_must_have_the_form_of_one(text, found):
    assert [text[start:end] for kind, start, end in pii.spans_in(text) if kind == "account"] == found


def test_many_cues_in_one_run_are_read_in_time():
    assert [s for s in pii.spans_in("token=" * 200_000) if s[0] == "account"] == []


def test_personal_data_report_of_odd_rows(odd_docs, no_docs):
    rows = pii.personal_data_report(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(r.base_sha256 == hashlib.sha256(b"").hexdigest() for r in rows)
    assert pii.personal_data_report(no_docs).count() == 0


def test_template_regions():
    made = licenses.TokenAutomaton.compile("x", "under [[the]] apache license <<2>> end")
    for text, accepted in (("under the apache license 2 0 end", True), ("under apache license 2 end", True),
                           ("under apache license end", False), ("under that apache license 2 end", False)):
        assert bool(made.stretches(licenses.words_of(text))) == accepted


def _wording(label: str) -> str:
    """The longest template of a licence, with its free words filled in and optional parts left out."""
    template = max((wording for name, wording in licenses.NOTICES if name == label), key=len)
    return re.sub(r"<<\d+>>", "the authors", re.sub(r"\[\[.*?\]\]", "", template))


@pytest.mark.parametrize("label", ["mit", "bsd-2-clause", "bsd-3-clause", "isc"])
def test_licences_in_full_need_all_their_wording(label):
    text = _wording(label)
    assert licenses.scan("Copyright 2020 X. " + text.upper())["notices"] == [label]
    words = text.split()
    assert licenses.scan(" ".join(words[: len(words) // 2]))["notices"] == []
    assert licenses.scan(" ".join([*words[:-40], "the software shall be used for good", *words[-40:]]))["notices"] == []


@pytest.mark.parametrize("text, labels", [
    ("This tool is not released under the MIT License.", []), ("It isn't licensed under the MIT License", []),
    ("Not free. This work is licensed under the MIT License", ["mit"]),
    ("Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["cc-by-sa"]),
    ("licensed under CC BY 4.0", ["cc-by"]), ("Licensed under CC BY-NC-ND 3.0", ["cc-by-nc-nd"]),
    ("Licensed under the Creative Commons Attribution 2.5 License", ["cc-by"]),
])
def test_notices_in_short(text, labels):
    assert licenses.scan(text)["notices"] == labels


def test_license_report(spark, no_docs):
    texts = ["Released under the MIT License.", "the mit  LICENSE, mit-license", None, "limit license", "Licensed under CC BY-NC 4.0."]
    rows = licenses.license_report(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.labels, r.score) for r in rows] == [
        (1, 3, 3, "mit", 1.0), (2, 1, 3, "mit", 0.5), (0, None, None, "", 0.0), (0, None, None, "", 0.0), (0, None, None, "cc-by-nc", 1.0)]
    assert licenses.license_report(no_docs).count() == 0


def test_likeness_follows_shared_shingles():
    rng, errors = random.Random(1), []
    for _ in range(60):
        words = [str(rng.random()) for _ in range(400)]
        cut = rng.randint(0, 400)
        a, b = " ".join(words), " ".join(words[:cut] + [str(rng.random()) for _ in range(400 - cut)])
        shared = max(cut - 4, 0)
        errors.append(minhash.likeness(minhash.fingerprint(a), minhash.fingerprint(b)) - shared / (792 - shared))
    assert abs(np.mean(errors)) < 0.02 and np.abs(errors).max() < 0.15
    assert minhash.fingerprint("") == minhash.fingerprint(None) and minhash.likeness(b"", minhash.fingerprint("x")) == 0


def test_documents_are_compared_with_the_next(odd_docs, no_docs):
    rows = odd_docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect()
    rows.sort(key=lambda r: (r.doc_id is None, -(r.doc_id or 0), r.text.encode()))
    expected = [hashlib.sha256(minhash.edited(r.text, after.text).encode()).hexdigest() for r, after in zip(rows, rows[1:] + rows[:1])]
    assert sorted(r.edited_sha256 for r in minhash.compare_with_next(odd_docs).collect()) == sorted(expected)
    assert minhash.compare_with_next(no_docs).count() == 0
