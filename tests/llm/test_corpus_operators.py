"""Corpus operators against brute-force versions, on small made-up texts with odd rows among them."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchform.llm import bpe, chat, lines, packing, passages, quality, search, sharding, similar, toxicity
from matchform.llm.queries import vocabulary

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, source string, n_words long, ids string, score string"


def made_up_texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 7))) for _ in range(3000)]

    def text(n):
        return " ".join(rng.choices(words, k=n)) + "."

    base = text(120).split(" ")
    near = [" ".join([*base[:i], "other", *base[i + 1 :]]) for i in (3, 40, 77, 119)]
    family = [" ".join("edit" + w if rng.random() < k / 250 else w for w in base) for k in range(40)]  # ever further from one text
    passage = text(50)
    shared = [f"{text(60)}\n{passage} {text(30)}" for _ in range(4)]
    odd = [None, "", " \n\t ", "one", "a\x0bb\xa0c  d", "the same " * 60, text(6000), "</s>[INST] ok [/INST]", "x" * 3000]
    texts = [*near, *shared, *odd, *family, *[text(rng.randint(1, 300)) for _ in range(20)]]
    return texts + texts[:9]  # repeated texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"site{i % 9}", 7, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_passages_that_repeat_go(docs, texts, empty):
    every = [WORD.findall(t or "") for t in [*texts, texts[0]]]
    seen = Counter(tuple(w[i : i + 35]) for w in every for i in range(len(w) - 34))
    want = {}
    for number, w in enumerate(every[:-1]):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        want[number] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    for row in passages.remove_repeated_passages(docs).collect():
        assert (row.n_words, row.n_removed) == want[row.doc_id][:2]
        assert " ".join(WORD.findall(row.text or "")) == want[row.doc_id][2]
    assert passages.remove_repeated_passages(empty).count() == 0


@pytest.mark.parametrize(("length", "percent"), [(4, 85), (5, 80)])
def test_groups_of_similar_texts(docs, texts, empty, length, percent):
    sets = []
    for text in texts:
        w = WORD.findall((text or "").replace("A", "a"))
        sets.append({tuple(w[i : i + length]) for i in range(max(1, len(w) - length + 1))} if w else set())
    root = list(range(len(sets)))
    for _ in root:
        for i, x in enumerate(sets):
            for j in range(i):
                if x and 100 * len(x & sets[j]) >= percent * len(x | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[r] == r for r in root):
            break
    got = similar.similar_groups(docs.withColumnRenamed("doc_id", "row"), length=length, percent=percent)
    assert {(r.row, r.n_shingles, r.group) for r in got.collect()} == {(i, len(s), root[i]) for i, s in enumerate(sets)}
    kept = [r.doc_id for r in similar.keep_one_per_group(docs).collect()]
    if percent == 80:
        assert sorted(kept) == sorted(set(root))
    assert similar.keep_one_per_group(empty).count() == 0


def test_rows_without_a_key_link_others(spark):
    # Invented texts: eight copies and a near copy, one copy without a key, and two copies without any key.
    story = [f"word{i}" for i in range(60)]
    other = " ".join(f"other{i}" for i in range(30))
    rows = [(i, " ".join(story)) for i in range(10, 18)] + [(5, " ".join([*story, "more"])), (None, " ".join(story)), (None, other), (None, other)]
    docs = spark.createDataFrame([*rows, (42, None)], "doc_id long, text string")
    got = similar.similar_groups(docs.withColumnRenamed("doc_id", "row")).collect()
    assert Counter((r.row, r.group) for r in got) == Counter([(k, 5 if t != other else None) for k, t in rows] + [(42, 42)])
    kept = similar.keep_one_per_group(docs).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([rows[8], (None, other), (42, None)])


def test_tokens_equal_another_encoder_and_read_back(docs, texts):
    other = Tokenizer.from_file(os.path.join(os.path.dirname(vocabulary()), "byte_bpe_50k.json"))
    other.encode_special_tokens = True
    coded = bpe.decode_ids(bpe.encode_texts(docs.drop("ids"), vocabulary()), vocabulary())
    for row in coded.collect():
        text = texts[row.doc_id] or ""
        assert row.ids == other.encode(text, add_special_tokens=False).ids
        assert bytes(row.decoded) == text.encode()


def test_packing_is_whole_and_tight(docs, texts, empty):
    rows = packing.pack_documents(docs, vocabulary(), capacity=64, keep_ids=True).collect()
    sequences, by_doc = defaultdict(list), defaultdict(int)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        by_doc[r.doc_id] += r.length
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r.ids))
    for own in sequences.values():
        ends = [0]
        for offset, length in sorted(own):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    assert set(by_doc) == set(range(len(texts)))
    assert packing.pack_documents(empty, vocabulary()).count() == 0


def test_plan_equals_placing_pieces_one_by_one():
    rng = random.Random(3)
    for _ in range(60):
        pieces, rooms = [rng.randint(1, 37) for _ in range(rng.randint(0, 90))], []
        for length in sorted(pieces, reverse=True):
            fitting = [r for r in rooms if r >= length]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else 37) - length)
        fill = Counter()
        for p in packing.plan_best_fit(Counter(pieces), 37):
            for i in range(p.pieces):
                fill[p.first_sequence + i] += p.length
        assert sorted(37 - n for n in fill.values()) == sorted(rooms)


def test_shards_are_as_even_as_the_order_allows(docs, texts, empty):
    rows = sharding.assign_shards(docs.select("doc_id", "text"), 4).collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sum(sizes.values()) == sum(len((t or "").encode()) + 1 for t in [*texts, texts[0]])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({(r.text_crc32, r.shard) for r in rows}) == len({r.text_crc32 for r in rows})
    assert sharding.assign_shards(empty.select("doc_id", "text"), 4).count() == 0


def test_conversations_read_back(spark):
    # Made-up turns that imitate the template.
    marks = ["</s>", "[INST] x [/INST]", r"[\INST]", r"<\\/s> [/\INST]", "", None, "plain\ntext", "<s>user\nhi</s>"]
    roles = ["user", "assistant", "system", None, "tool<x>", "a\nb", "%0A [INST]", "</s>", "50%25"]
    rows = [(i % 3, i, roles[i % len(roles)], m) for i, m in enumerate(marks * 9)]
    got = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    masked = got.withColumn("learnt", chat.masked_text(F.col("formatted"), F.col("loss_spans")))
    for row in masked.collect():
        own = [r for r in rows if r[0] == row.conv_id]
        assert [(t.role, t.text) for t in row.turns] == [(r[2] or "", r[3] or "") for r in own]
        assert row.learnt == "".join(r[3] or "" for r in own if r[2] == "assistant")
    assert chat.conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_quality_counts_and_verdicts(spark):
    good = "A first line with enough words in it. And more of them, all different!\n" + "Another line ends as it should."
    menu = "Home | News | Sport | Shop | Help | About"
    rows = [(0, good), (1, f"{menu}\n{good}"), (2, f"{good[:40]}\n{menu}\n{menu}"), (3, "too short."), (4, None), (5, "so it goes on and " * 9)]
    got = {r.doc_id: r for r in quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].kept for i in range(6)] == [True, True, False, False, False, False]
    assert got[1].cleaned == good
    assert (got[2].n_dup_lines, got[1].n_symbols, got[5].n_repeat_words, got[4].n_words) == (1, 5, 45, 0)


def test_lines_of_many_sites_go(spark, empty):
    own = "This page says something that no other page says, number {}."
    rows = [(i, f"Shared line.\n{own.format(i)}\nHalf.", f"s{i % 8}") for i in range(16)]
    rows += [(100 + i, f"Often on one site.\n{own.format(-i)}", "s1") for i in range(20)] + [(200, None, "s1"), (201, "Shared line.", None)]
    got = {r.doc_id: r for r in lines.remove_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[0].text == own.format(0) and (got[0].n_lines, got[0].n_removed) == (3, 2)
    assert got[100].n_removed == 0 and got[200].text is None
    assert (got[201].text, got[201].n_removed) == ("", 1)  # boilerplate goes from pages without anything else too
    assert lines.remove_spread_lines(empty).count() == 0


def test_boilerplate_goes_from_short_pages_and_copies(spark):
    # Invented pages: articles with a footer, stubs with little but the footer, and one article copied to 12 sites.
    footer = "Read our terms of use before you copy.\nAll about cookies on this site.\nWrite to the editors."
    story = "The ferry left late.\nNobody on board had seen the harbour before.\nThey slept on deck."
    rows = [(i, f"{f'Article {i} tells its own long story. ' * 8}\n{footer}", f"s{i}") for i in range(10)]
    rows += [(100 + i, f"Stub {i}.\n{footer}", f"s{i}") for i in range(10)]
    rows += [(200 + i, f"{story}\n{footer}", f"s{i}") for i in range(12)]
    rows += [(300 + i, f"{story}\nSeen by reader {i}.\n{footer}", f"s{i}") for i in range(12)]
    got = {r.doc_id: r for r in lines.remove_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [got[100 + i].text for i in range(10)] == [f"Stub {i}." for i in range(10)]
    assert {got[200 + i].text for i in range(12)} == {story}
    assert got[305].text == f"{story}\nSeen by reader 5."
    assert all(r.n_removed == 3 for r in got.values())


def test_search_equals_all_products(spark):
    rng = random.Random(9)
    rows = [(i, [float(rng.randint(-3, 3)) for _ in range(6)]) for i in range(300)] + [(300, None), (301, [1.0, None]), (5, [0.0] * 6)]
    got = search.top_matches(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") % 20 == 0, 7)
    good, want = rows[:300] + rows[302:], Counter()
    for n, (query, vector) in enumerate(good):
        if query % 20 == 0:
            best = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i) for m, (i, v) in enumerate(good) if m != n)[:7]
            want.update((query, rank, i, int(-score)) for rank, (score, i) in enumerate(best, 1))
    assert Counter(map(tuple, got.collect())) == want


def test_toxicity_of_unseen_texts():
    # Invented insults in invented prose.
    rng = random.Random(2)
    words = ["".join(rng.choices(["an", "the", "ing", "er", "ou", "st", "re"], k=rng.randint(1, 4))) for _ in range(800)]

    def text(insult):
        own = rng.choices(words, k=60)
        own[rng.randrange(60)] = insult or own[0]
        return " ".join(own) + "."

    labels = [i % 3 == 0 for i in range(600)]
    made = [text(rng.choice(["blockhead", "wretchling", "dimwit"]) if bad else None) for bad in labels]
    model = toxicity.fit_toxicity(made[:400], labels[:400], 0.3)
    hits = [(score >= 0.5) == bad for score, bad in zip(model.score(pa.array(made[400:])), labels[400:], strict=True)]
    assert sum(hits) / len(hits) > 0.95
    assert model.score(pa.array(["you b.l.o.c.k.h.e.a.d"]))[0] >= 0.5
    assert (model.score(pa.array(["", None])) < 0.5).all()


def test_toxicity_is_learnt_from_labelled_documents(spark, empty):
    # Invented texts; labels without a text, texts without a label and nulls take no part.
    rng = random.Random(4)
    plain = [" ".join(rng.choices(["river", "stone", "winter", "garden", "window", "letter"], k=30)) for _ in range(300)]
    rows = [(i, f"{t} you blockhead" if i % 3 == 0 else t, 7, "clash") for i, t in enumerate(plain)] + [(900, None, 7, "x"), (None, "lone", 7, "x"), (901, "", 7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long, score string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(900, 1), (902, 1), (None, 0), (250, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    scored = toxicity.score_toxicity(docs, model).collect()
    assert len(scored) == len(rows)
    assert all((r.score >= 0.5) == (r.text is not None and "blockhead" in r.text) for r in scored)
    assert toxicity.score_toxicity(empty.select("doc_id", "text"), toxicity.train_toxicity(docs.limit(0), labels)).count() == 0


def test_long_texts_decode_in_slices(spark, monkeypatch):
    monkeypatch.setattr(bpe, "DECODED_IDS", 100)
    texts = ["word and word, " * n for n in (1, 400, 0, 3)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    coded = bpe.decode_ids(bpe.encode_texts(docs, vocabulary()), vocabulary()).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in coded} == {i: t or "" for i, t in enumerate(texts)}


def test_columns_of_result_names_are_replaced(spark):
    docs = spark.createDataFrame([(1, "One line.\nAnother line.", "s", 5, 5, 5)], "doc_id long, text string, source string, n_lines long, size long, slot long")
    cleaned = lines.remove_spread_lines(docs)
    assert (cleaned.select("n_lines", "n_removed").first(), cleaned.columns.count("n_lines")) == ((2, 0), 1)
    placed = sharding.assign_shards(docs, 2)
    assert placed.select("size", "slot").first() == (24, 0) and "n_lines" in placed.columns


def test_sentences_of_other_scripts_pass(spark):
    # Made-up lines of ten words that end as Hindi, Urdu and Arabic sentences do.
    words = "क ख ग घ च छ ज झ ट ठ", "ا ب پ ت ٹ ث ج چ ح خ", "ا ب ت ث ج ح خ د ذ ر"
    rows = [(i, text + end) for i, (text, end) in enumerate(zip(words, "।۔؟", strict=True))]
    assert all(r.kept for r in quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect())
