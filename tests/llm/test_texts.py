"""Operators over document texts against plain versions of what they compute, on made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from cadenza.llm import decontaminate, ngram_join, packing, suffix_dedup, toxicity

WORDS = [a + b + c for a in ("ka", "lo", "mi", "tu", "re") for b in ("sen", "dor", "vil", "pam") for c in ("", "ta", "no", "rik", "us")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, rows, columns="doc_id long, text string"):
    return spark.createDataFrame(rows, columns)


def repeated_bytes(texts: list[bytes], length: int) -> list[bytes]:
    """What is left without the strings of ``length`` bytes that start at two places."""
    places: dict[bytes, list] = {}
    for i, t in enumerate(texts):
        for k in range(len(t) - length + 1):
            places.setdefault(t[k : k + length], []).append((i, k))
    gone = {(i, k + j) for found in places.values() if len(found) > 1 for i, k in found for j in range(length)}
    return [bytes(b for k, b in enumerate(t) if (i, k) not in gone) for i, t in enumerate(texts)]


def test_repeated_passages_match_brute_force(spark):
    shared, other = prose(1, 60), prose(2, 45)
    texts = [shared, "é" + shared + "x", other + shared[:250], shared[100:380] + other, "=" * 450, prose(3, 80), "", None, "short"]
    texts += [prose(4, 40) + shared[50:290] + prose(5, 40), prose(3, 80)]
    rows = [(i, t, "own") for i, t in enumerate(texts)]
    docs = table(spark, rows, "doc_id long, text string, removed string")
    got = {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeats(docs).collect()}
    left = repeated_bytes([(t or "").encode() for t in texts], suffix_dedup.LENGTH)
    assert got == dict(enumerate(left))


def test_common_anchors_in_many_surroundings_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MOST_RUNS", 3)
    phrase, longer = prose(40, 14), prose(41, 50)
    texts = [prose(50 + k, 40) + " " + phrase + " " + prose(80 + k, 40) for k in range(12)]
    texts += [prose(110 + k, 30) + longer + prose(140 + k, 30) for k in range(12)]
    texts += [texts[0], texts[3][100:], prose(110, 30)[-20:] + longer[:190], None]
    rows = [(i, t, "a", i, "b", -i) for i, t in enumerate(texts)]
    docs = table(spark, rows, "doc_id long, text string, packed string, spans int, text_a string, anchor int")
    got = suffix_dedup.remove_repeats(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == dict(enumerate(repeated_bytes([(t or "").encode() for t in texts], suffix_dedup.LENGTH)))
    assert all((r.packed, r.spans, r.text_a, r.anchor) == ("a", r.doc_id, "b", -r.doc_id) for r in got)


def test_removed_and_kept_bytes_make_up_the_text(spark):
    text = prose(6, 50)
    row = suffix_dedup.remove_repeats(table(spark, [(1, prose(7, 9) + text), (2, text)])).where("doc_id = 1").first()
    assert len(row.kept) + sum(x.stop - x.start for x in row.removed) == row.n_bytes
    assert suffix_dedup.remove_repeats(table(spark, [])).count() == 0


def jaccard(a: str, b: str) -> float:
    x, y = ({tuple(t.split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4))} for t in (a, b))
    return len(x & y) / len(x | y)


def test_near_duplicates_join_similar_texts_only(spark):
    base = prose(11, 200).split()
    edited = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in range(0, 200, 10)]
    half = " ".join(base[:100]) + " " + prose(12, 100)
    texts = [" ".join(base), *edited, half, prose(13, 60), prose(13, 60).upper(), "two words", "", None, ""]
    rows = {r.doc_id: r for r in ngram_join.near_duplicates(table(spark, list(enumerate(texts)))).collect()}
    for i, a in enumerate(texts):
        for j, b in enumerate(texts):
            if a and b and jaccard(a.lower(), b.lower()) >= 0.8:
                assert rows[i].class_id == rows[j].class_id
    assert rows[21].class_id == 21 and rows[23].class_id == 22 and rows[22].n_links == 1
    assert [rows[i].class_id for i in (24, 25, 26, 27)] == [24, 25, 26, 27]
    assert sum(r.kept for r in rows.values()) == len({r.class_id for r in rows.values()})


@pytest.mark.parametrize("block", [512, 16])
def test_all_links_of_large_families_count(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    base, other, texts = prose(15, 200).split(), prose(16, 200).split(), []
    for k in range(60):  # about 0.9 to each other
        texts.append(" ".join([*base[: 3 * k], f"own{k}", *base[3 * k + 1 :]]))
    for k in range(60):  # below 0.8 to each other, but for the near copy of each
        own = {(7 * k + 45 * j) % 200: f"own{k}x{j}" for j in range(4)}
        words = [own.get(i, w) for i, w in enumerate(other)]
        texts += [" ".join(words), " ".join([*words[:-1], "last"])]
    texts.append(texts[0])
    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    similar = [[j for j, b in enumerate(sets) if j != i and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    rows = {r.doc_id: r for r in ngram_join.near_duplicates(table(spark, list(enumerate(texts)))).collect()}
    assert [rows[i].n_links for i in range(len(texts))] == [len(found) for found in similar]
    assert all(rows[i].class_id == rows[j].class_id for i, found in enumerate(similar) for j in found)
    assert len({r.class_id for r in rows.values()}) > 2


def test_one_document_of_each_class_stays_with_its_columns(spark):
    docs = table(spark, [(5, prose(14, 40), "a"), (3, prose(14, 40), "b"), (3, prose(14, 40), "b"), (9, None, "c")], "doc_id long, text string, class_id string")
    assert sorted((r.doc_id, r.class_id) for r in ngram_join.one_of_each(docs).collect()) == [(3, "b"), (9, "c")]
    assert ngram_join.one_of_each(docs.limit(0)).count() == 0


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    items = [(k, prose(100 + k, 30) + ". " + prose(200 + k, 12) + ".") for k in range(40)]
    texts = [prose(20, 300) + " " + items[7][1] + " " + prose(21, 90), items[3][1].upper(), prose(22, 500), items[5][1][:60], "", None]
    docs = table(spark, list(enumerate(texts)))
    benchmark = table(spark, [*items, (99, None), (98, "")], "item_id long, text string")
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found == {0: [7], 1: [3], 2: [], 3: [], 4: [], 5: []}
    assert all(not r.leaks for r in decontaminate.find_leaks(docs, benchmark.limit(0)).collect())


def test_posting_lists_find_what_full_scoring_finds():
    items = [(k, prose(300 + k, 25)) for k in range(200)]
    seen = Counter(w for _, text in items for w in set(text.split()))
    index = decontaminate.Index(items, seen, len(items), 25, 25)
    for k in range(60):
        words = set(prose(300 + k, 18 + k % 8).split())
        expected = {i for i, shares in enumerate(index.shares) if sum(s for w, s in shares.items() if w in words) >= decontaminate.THRESHOLD}
        assert {i for i, _ in index.search(words)} == expected


def test_a_split_index_finds_the_same_with_the_same_scores(spark, monkeypatch):
    items = [(k, prose(500 + k, 30)) for k in range(40)]
    rng = random.Random(8)
    edited = [" ".join(w if rng.random() > 0.06 else "changed" for w in text.split()) for _, text in items]
    docs = table(spark, [*enumerate(edited), (99, None)])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    find = lambda: sorted((r.doc_id, [(x.item_id, round(x.score, 9)) for x in sorted(r.leaks)]) for r in decontaminate.find_leaks(docs, benchmark).collect())
    whole = find()
    monkeypatch.setattr(decontaminate, "ITEMS_AT_ONCE", 7)
    assert find() == whole and sum(bool(x) for _, x in whole) > 5


def test_toxic_words_are_tagged_in_texts_not_seen_in_training(spark):
    bad = ["grumpf", "snarkel", "blortig"]  # invented insults
    texts, labels = [], []
    for k in range(400):
        words = prose(1000 + k, 40).split()
        if k % 5 == 0:
            words[k % 37] = bad[k % 3] + random.Random(k).choice(["", "en", "s"])
        texts.append(" ".join(words))
        labels.append(int(k % 5 == 0))
    model = toxicity.train(texts[:300], labels[:300])
    docs = table(spark, [*enumerate(texts[300:]), (900, None), (901, "")])
    rows = {r.doc_id: r for r in toxicity.tag(docs, model).collect()}
    assert sum((rows[i].score >= 0.3) == bool(x) for i, x in enumerate(labels[300:])) >= 98
    span = next(x for x in rows[0].toxic_spans)
    assert texts[300][span.start : span.stop].startswith(tuple(bad))
    assert rows[900].score == rows[901].score < 0.3 and rows[900].toxic_spans == []


def test_texts_with_a_common_ending_all_count_in_training():
    footer = " " + prose(30, 12)
    texts = [prose(2000 + k, 60) + footer for k in range(20)]
    copies = [texts[3] + " again", texts[4].upper(), "", ""]
    kept, labels = toxicity.without_copies([*texts, *copies], [*range(20), 90, 91, 92, 93])
    assert kept == [*texts, ""] and labels == [*range(20), 92]
    assert toxicity.without_copies([], []) == ([], [])


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packed_pieces_fill_sequences_without_gaps(spark, tokenizer):
    from tokenizers import Tokenizer

    texts = [prose(k, 3 + 17 * k % 300) for k in range(60)] + ["", None, "a  b\n\n <|endoftext|> ", prose(1, 2000)]
    rows = packing.pack(table(spark, [*enumerate(texts), (0, texts[0])]), tokenizer, capacity=256, keep_ids=True).collect()
    coder = Tokenizer.from_file(tokenizer)
    for i, text in enumerate(texts[1:], 1):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [x for r in own for x in r.ids] == coder.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(r.length == 256 for r in own[1:])
    used: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 256 and len(used) <= sum(used.values()) / 256 * 1.05 + 1
    assert packing.pack(table(spark, []), tokenizer).count() == 0
