"""Phrases against a direct count over all texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from flightlake.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"


def brute(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            around = [b for longer, b in f.items() if b >= least and len(longer) > len(phrase)
                      and any(longer[i:i + len(phrase)] == phrase for i in range(len(longer)))]
            if any(100 * b >= 80 * a for b in around):
                continue
            cuts = [(2000000 * a // (f[phrase[:k]] + f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def corpus():
    """Invented words, with copied passages, capitals, signs, odd blanks, nulls and one very long text."""
    rng = random.Random(5)
    words = [*"abcdefghijkl", "ünï", "\x1f", "x y", "Big", "end.", "stop,go"]
    passage = " ".join(rng.choices(words, k=80))
    texts = [" ".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=rng.randint(0, 60))) for _ in range(150)]
    texts += [passage] * 20 + [passage + "\n" + t for t in texts[:20]] + [" same" * 5000, "\t\n ", "", None, "a"]
    return [(k, text, rng.choice(["en", "de", "und", None]), "other", k) for k, text in enumerate(texts)]


def test_equals_direct_count(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for least, top in ((5, 2000), (12, 7)):
        got = sorted(tuple(r) for r in collocations.collocations(docs, least, top).collect())
        assert got == brute(rows, least, top)
    assert len(got) > 10


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    rows = corpus()
    monkeypatch.setattr(collocations, "FILTER_BITS", 64)
    got = collocations.collocations(spark.createDataFrame(rows, SCHEMA), 5, 50).collect()
    assert sorted(map(tuple, got)) == brute(rows, 5, 50)


def test_copies_share_their_chunks():
    rng = random.Random(1)
    passage = [b"%d" % rng.randrange(1000) for _ in range(2000)]
    one, two = (set(collocations.chunks_of(start + passage)) for start in ([b"one"] * 5, [b"two"] * 9))
    assert len(one & two) > 0.9 * len(one)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
