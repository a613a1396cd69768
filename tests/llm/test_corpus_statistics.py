"""Term shares, log-probabilities and phrases against brute-force versions, on small made-up texts."""

import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from matchform.llm import divergence, language_model, phrases, totals

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "key long, lang string, source string, text string, learn boolean, n long, term string, block long"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["".join(rng.choices("abEé", k=rng.randint(1, 3))) for _ in range(60)]
    made = []
    for i in range(240):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(rng.randint(1, 60)))
        made.append((i, rng.choice(["en", "en", "fr", None]), rng.choice(["a", "a", "b", "ü", None]), text))
    passage = "the old grey harbour wall stands in the rain "
    made += [(300 + i, "en", "a", passage * 3) for i in range(12)]  # copies
    made += [(400, "en", "b", None), (401, "fr", "only", ""), (402, "xx", "a", None), (403, "yy", "a", "lone"), (404, "en", "a", "one " * 3000)]
    made += made[:5]  # repeated rows
    return [(*row, row[0] % 5 != 0, 7, "clash", 7) for row in made]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def apart(p, q):
    return (p - q) * (p - q) // q


def test_sources_are_compared_term_by_term(docs, rows, empty):
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for _, lang, source, text, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    want = set()
    for lang, source in counts:
        kept = [t for t, n in documents[lang].items() if n >= 3]
        own = {s: c for (other, s), c in counts.items() if other == lang}
        own[None] = sum(own.values(), Counter())
        share = {}
        for s, c in own.items():
            total = sum(c[t] for t in kept) + len(kept)
            share[s] = {t: 1 + 1_000_000_000 * (c[t] + 1) // total for t in kept}
        p = share[source]
        pairs = [(-sum(apart(p[t], q[t]) for t in kept), s.encode()) for s, q in share.items() if s not in (source, None)]
        terms = [(-apart(p[t], share[None][t]), t.encode()) for t in kept if own[source][t] and p[t] > share[None][t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:9])):
            want.update((lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1))
    got = divergence.audit_sources(docs, most_terms=9).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert divergence.audit_sources(empty).count() == 0


def test_scores_follow_the_counts_of_the_learnt_texts(docs, rows, empty):
    texts = [(key, [None, *re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER)), None], learn) for key, _, _, text, learn, *_ in rows]
    one, two, three = Counter(), Counter(), Counter()
    for _, words, learn in texts:
        if learn:
            one.update(words[1:])
            two.update(zip(words, words[1:], strict=False))
            three.update(zip(words, words[1:], words[2:], strict=False))
    total, strengths = sum(one.values()), (7.0, 3.0)

    def share(before, last, word):
        p = (one[word] + 1) / (total + len(one) + 1)
        base, p = p, (two[last, word] + strengths[0] * p) / (one[last] + strengths[0])
        return base, (three[before, last, word] + strengths[1] * p) / (two[before, last] + strengths[1]) if last else p

    want = {}
    for key, words, _ in texts:
        shares = [share(words[i - 2] if i > 1 else None, words[i - 1], words[i]) for i in range(1, len(words))]
        sums = [sum(math.log10(s[k]) for s in shares) for k in range(2)]
        want[key] = (len(shares), sum(one[w] > 0 for w in words[1:]), total, *(pytest.approx(s, rel=1e-9) for s in sums))
    got = language_model.score_texts(docs, strengths).collect()
    assert Counter(r.key for r in got) == Counter(row[0] for row in rows)
    assert all(tuple(r)[1:] == want[r.key] for r in got)
    assert language_model.score_texts(empty).count() == 0


def test_scoring_a_block_needs_little_memory_a_word(monkeypatch):
    # Made-up texts: numbers drawn at random, some of them often.
    drawn = np.random.default_rng(3).zipf(1.3, (900, 500)) % 100_000
    texts = pa.record_batch({"key": range(900), "learn": [True] * 900, "text": [" ".join(map(str, row)) for row in drawn.tolist()]})
    monkeypatch.setattr(language_model, "block_number", lambda count: count)
    (block,) = language_model._blocks(iter([texts]))
    bits = ~np.uint64(0)
    counts = [np.unique(keys, return_counts=True)[1] for keys, _ in language_model._Stream(block).keys(bits)]
    block = block.append_column("totals", pa.array([[{"kind": k, "part": 0, "totals": totals.pack(c)} for k, c in enumerate(counts)]]))
    tracemalloc.start()
    scores = language_model._scores(block, bits, len(counts[0]), drawn.size + 900, (1000.0, 30.0))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scores["key"].to_pylist() == list(range(900))
    assert peak < 200 * (drawn.size + 900)


def test_phrases_equal_counts_over_all_texts(docs, rows, empty):
    counts = defaultdict(Counter)
    for _, lang, _, text, *_ in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    want = set()
    for lang, seen in counts.items():
        frequent = {p: a for p, a in seen.items() if len(p) > 1 and a >= 4}
        found = []
        for p, a in frequent.items():
            if not any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in frequent.items()):
                score, k = min((1_000_000 * a * a // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        n = sum(a for p, a in seen.items() if len(p) == 1)
        want.update((lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:30], 1))
    got = phrases.mine_phrases(docs, least=4, most=30).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert phrases.mine_phrases(empty).count() == 0
