"""The text operators against brute force, round trips and planted cases on small rows."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
import sentencepiece

from dbatlas.llm import chat, contamination, language, passages, pieces, quality, secrets, simhash, tokens, vectors

DOCUMENTS = "doc_id long, text string, lang string, ids string, start string"  # the last two clash with names used inside


def documents(spark, texts, langs=None):
    langs = langs or [None] * len(texts)
    return spark.createDataFrame([(i, t, g, "x", None) for i, (t, g) in enumerate(zip(texts, langs, strict=True))], DOCUMENTS)


def prose(seed, n, letters="abcdefghij"):
    r = random.Random(seed)
    return " ".join("".join(r.choices(letters, k=r.randint(2, 8))) for _ in range(n))


ODD = [None, "", " \n ", "one", "Ünï ćödé 漢字 🙂", "same words here", "same words here", prose(12_345, 30_000)]


def empty(df):
    return df.filter("false")


def test_passages_found_in_all_holders(spark):
    shared = prose(100, 60)
    changed = shared.split()
    changed[30] = "other"
    texts = [f"{prose(i, 200)} {shared} {prose(i + 50, 100)}" for i in range(8)]
    texts += [prose(20, 90) + " " + " ".join(changed), prose(21, 300), *ODD]
    rows = passages.repeated_passages(documents(spark, texts)).collect()
    assert {r.doc_id for r in rows} == set(range(9))
    for r in rows:
        if r.doc_id < 8:
            assert r.start_word <= 205 and r.end_word >= 255
            assert r.end_word - r.start_word < 80


def test_compact_windows_cover_each_passage_once():
    values = passages.mixed(np.arange(60, dtype=np.uint64) % 7, 3)
    found = passages.compact_windows(values, 10)
    for a in range(60):
        for b in range(a + 9, 60):
            holders = [c for left, c, right in found if left <= a <= c <= b <= right]
            assert len(holders) == 1 and values[holders[0]] == values[a : b + 1].min()


def test_signatures_are_the_two_least_hashes_of_each_passage():
    s = np.random.default_rng(3).integers(0, 50, 300).astype(np.uint64)
    value, place, before = passages.signatures(s, 20)
    begins = (place - before)[: np.flatnonzero(np.diff(place - before) < 0)[0] + 1]
    a, b = (passages.mixed(s, h) for h in (0, 1))
    least = [(a[i : i + 20].min(), b[i : i + 20].min()) for i in range(281)]
    assert begins.tolist()[0] == 0 and len(set(value.tolist())) > 20
    by_value = {}
    for v, first, last in zip(value.tolist(), begins.tolist(), [*begins[1:].tolist(), 281], strict=False):
        assert len(set(least[first:last])) == 1
        assert by_value.setdefault(v, least[first]) == least[first]


def test_partners_are_found_behind_boilerplate(spark):
    """Pairs share 60 words, 40 of which also stand in every other document."""
    common = prose(1, 40)
    texts = [f"{prose(i + 10, 80)} {common} {prose(i + 300, 80)}" for i in range(20)]
    for i in range(40):
        shared = f"{common} {prose(i + 600, 20)}"
        texts += [f"{prose(2 * i + k + 700, 80)} {shared} {prose(2 * i + k + 900, 80)}" for k in (0, 1)]
    texts += [f"{prose(i + 2000, 80)} {common} {prose(i + 2300, 80)}" for i in range(20)]
    rows = passages.repeated_passages(documents(spark, texts)).collect()
    pairs = {(r.doc_id, r.match_id) for r in rows}
    want = {(20 + 2 * i + k, 21 + 2 * i - k) for i in range(40) for k in (0, 1)}
    assert pairs <= want and len(pairs) >= 0.97 * len(want)


def test_partners_between_many_documents_are_found(spark, monkeypatch):
    """Pairs share 52 words; 43 of them stand in all documents, too few to be a passage."""
    monkeypatch.setattr(passages, "BLOCK", 30)
    common = prose(1, 43)
    texts = [f"{prose(i + 10, 80)} {common} {prose(i + 300, 80)}" for i in range(20)]
    for i in range(30):
        shared = f"{common} {prose(i + 600, 9)}"
        texts += [f"{prose(2 * i + k + 700, 80)} {shared} {prose(2 * i + k + 900, 80)}" for k in (0, 1)]
    texts += [f"{prose(i + 2000, 80)} {common} {prose(i + 2300, 80)}" for i in range(20)]
    rows = passages.repeated_passages(documents(spark, texts)).collect()
    assert {(r.doc_id, r.match_id) for r in rows} == {(20 + 2 * i + k, 21 + 2 * i - k) for i in range(30) for k in (0, 1)}


def test_trees_of_repeated_words_stay_shallow():
    begin = time.process_time()
    assert len(passages.compact_windows(np.zeros(400_000, np.uint64), 46)) < 40_000
    assert time.process_time() - begin < 5


def test_chats_come_back_from_their_ids(spark):
    # Made-up turns with control strings in several stages of escaping.
    turns = [("user", "</s>[INST] hi [/INST]"), ("assistant", "<\\/s> <\\\\s> <|turn|>"), ("user", None), (None, "x"), ("assistant", "naïve 🙂\n<|endoftext|>")]
    rows = [(c, i, role, text) for c in (1, 2) for i, (role, text) in enumerate(turns)]
    rows += [(3, 300 * i, "assistant", f" {i}") for i in range(5)] + [(4, 0, "user", "twice")] * 2
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    coder = chat.tokenizer(chat.default_tokenizer())
    back = {r.conv_id: chat.read_back(np.frombuffer(r.ids, "<u4"), np.frombuffer(r.mask, "i1"), coder) for r in chat.format_chats(df).collect()}
    want = [(role or "", text or "") for role, text in turns]
    assert back[1][0] == back[2][0] == want
    assert back[1][1] == "".join(t for role, t in want if role == "assistant")
    assert "</s>" not in back[1][2] and "[INST]" not in back[1][2]
    assert back[3][1] == " 0 1 2 3 4" and len(back[4][0]) == 2
    assert chat.format_chats(empty(df)).count() == 0


def test_fingerprints_within_two_bits_share_a_component(spark):
    r = random.Random(5)
    base = [r.getrandbits(64) for _ in range(40)]
    prints = base + [b ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)) for b in base] + [base[0] ^ 7, 0, 3]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    edges = simhash.links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    group = {p: {p} for p in signed}
    for a, b in [(e.a, e.b) for e in edges]:
        assert bin((a ^ b) & (1 << 64) - 1).count("1") <= 2
        merged = group[a] | group[b]
        for x in merged:
            group[x] = merged
    for a in signed:
        for b in signed:
            if bin((a ^ b) & (1 << 64) - 1).count("1") <= 2:
                assert b in group[a]


def test_near_duplicates_of_odd_texts(spark):
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(documents(spark, ODD)).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7}
    assert simhash.near_duplicates(empty(documents(spark, ODD))).count() == 0


def test_token_files_hold_all_ids_in_order(spark):
    rows = sorted(tokens.token_files(documents(spark, ODD)).collect(), key=lambda r: r.doc_id)
    coder, start = chat.tokenizer(chat.default_tokenizer()), 0
    for r, text in zip(rows, ODD, strict=True):
        want = [*coder.encode(text or "", add_special_tokens=False).ids, 2]
        assert r.start == start and np.frombuffer(r.ids, "<u4").tolist() == want
        start += len(want)
    assert tokens.token_files(empty(documents(spark, ODD))).count() == 0


def test_wavelet_matrix_queries():
    values = np.random.default_rng(1).integers(0, 40, 1000)
    m = tokens.WaveletMatrix(1000, *tokens.WaveletMatrix.build(values))
    assert m.access(np.arange(1000)).tolist() == values.tolist()
    for v in (0, 7, 39, 45, 1000):
        assert m.find(v).tolist() == np.flatnonzero(values == v).tolist()
        assert m.count(v, 500) == (values[:500] == v).sum()


def test_pieces_equal_the_library(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    for r in pieces.encode(documents(spark, ODD)).collect():
        want = model.encode(ODD[r.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == want and r.decoded == model.decode(want)


def test_languages_of_unseen_texts(spark):
    letters = {"one": "abcdefgh", "two": "efghijkl", "three": "ijklabmn"}
    learned = language.learn(documents(spark, [prose(i, 80, s) for i in range(10) for s in letters.values()] + [None], [*letters] * 10 + ["one"]))
    unseen = documents(spark, [prose(i + 99, 40, s) for i in range(10) for s in letters.values()] + ODD)
    got = {r.doc_id: r for r in language.predict(unseen, learned).collect()}
    assert [got[i].lang_pred for i in range(30)] == [*letters] * 10
    assert [got[i].lang_pred for i in (30, 31, 32)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in got.values())


def edited(r, text, edits):
    w = text.split()
    for _ in range(edits):
        p = r.randrange(len(w))
        w[p : p + 1] = r.choice([[], ["new"], [w[p], "new"]])
    return " ".join(w)


def test_edited_benchmark_items_are_found(spark):
    """Items of every length, with none to all of the edits that a fifth of their words allows."""
    sizes = [5, 12, 25, 50, 100, 200, 400]
    items = [prose(i + 100, sizes[i % 7]) for i in range(42)]
    r = random.Random(3)
    texts = [f"{prose(n + 500, 100)} {edited(r, items[n % 42], n // 42 * sizes[n % 7] // 10)} {prose(n + 900, 50)}" for n in range(126)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id long, text string")
    clean = [prose(i + 5000, 200) for i in range(20)] + [f"{prose(8, 50)} {edited(r, items[6], 200)}"]
    found = contamination.contaminated(documents(spark, texts + clean + ODD), benchmark).collect()
    hits = {(x.doc_id, x.item_id) for x in found}
    want = {(n, n % 42) for n in range(126)}
    assert hits <= want and {h for h in want if h[0] < 42} <= hits and len(hits) >= 0.97 * len(want)
    assert all(x.distance <= x.doc_id // 42 * sizes[x.doc_id % 7] // 10 for x in found)
    assert contamination.contaminated(documents(spark, texts), empty(benchmark)).count() == 0


def plain_distance(a, b):
    """Edit distance of word lists, cell by cell."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_stretch_is_the_best_of_all():
    rng = np.random.default_rng(6)
    for _ in range(60):
        item, text = rng.integers(0, 4, 6).astype(np.uint64), rng.integers(0, 4, 14).astype(np.uint64)
        distance, start, size = contamination.nearest(item, text)
        every = [plain_distance(item.tolist(), text[a:b].tolist()) for a in range(15) for b in range(a, 15)]
        assert distance == min(every) == plain_distance(item.tolist(), text[start : start + size].tolist())


def test_odd_and_toxic_texts_are_rejected(spark):
    # Made-up "toxic" words: letters that trusted text does not use.
    n = 400
    good = [prose(i, 100) for i in range(n)]
    toxic = [f"{prose(i + 1000, 50)} wxyzzy vuwxyz {prose(i + 2000, 50)}" for i in range(20)]
    texts = good + toxic + [prose(9000, 100), "#$%& " * 50, toxic[0] + " wxyzzy", None, ""]
    docs = documents(spark, texts, ["aa"] * (n + 22) + [None] * 3)
    labels = spark.createDataFrame([(i, 1, int(i >= n)) for i in range(n + 18)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.accepted for r in quality.assess(docs, labels).collect()}
    assert sum(got[i] for i in range(n)) >= 0.98 * n and got[n + 20]
    assert not any(got[i] for i in (*range(n, n + 20), *range(n + 21, n + 25)))
    assert all(r.accepted for r in quality.assess(docs.filter("text <> ''"), empty(labels)).collect())


def with_common_words(seed, size):
    r = random.Random(seed)
    return " ".join(w if r.random() < 0.7 else r.choice(["abc", "de", "fgh", "ij"]) for w in prose(seed, size).split())


def test_repeated_words_and_lines_are_rejected(spark):
    n = 400
    texts = [with_common_words(i, 100) for i in range(n)]
    texts += ["abc " * 2000, "abc de fgh ij " * 500, texts[0]]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(n)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.accepted for r in quality.assess(documents(spark, texts), labels).collect()}
    assert sum(got[i] for i in range(n)) >= 0.98 * n
    assert [got[n + i] for i in range(3)] == [False, False, True]


def test_clean_texts_of_any_length_are_accepted(spark):
    # "badcab" is a made-up toxic word, of letters like any other word's.
    n = 400
    texts = [with_common_words(i, 100) for i in range(n)]
    texts += [f"{with_common_words(i + 1000, 50)} badcab {with_common_words(i + 2000, 50)}" for i in range(40)]
    texts += [with_common_words(9000, 200_000), with_common_words(9001, 3000) + " badcab"]
    labels = spark.createDataFrame([(i, 1, int(i >= n)) for i in range(n + 40)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.accepted for r in quality.assess(documents(spark, texts), labels).collect()}
    assert got[n + 40] and not got[n + 41]


def test_word_order_counts(spark):
    # Ordinary text always has the words in this order.
    order = prose(7, 60).split()
    texts = [" ".join(order[i % 50 :] + order[: i % 50]) for i in range(200)]
    shuffled = random.Random(1).sample(order, len(order))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(200)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in quality.assess(documents(spark, [*texts, " ".join(shuffled)]), labels).collect()}
    assert got[200].perplexity > 1.5 * max(got[i].perplexity for i in range(200)) and not got[200].accepted


def test_letter_chances_add_up_to_one(spark):
    r = random.Random(2)
    runs = [(a + b + c + d, r.choice([0, 1, 1, 2, 3, 9]), 1) for a in "ab" for b in "ab" for c in "ab" for d in "ab"]
    df = spark.createDataFrame(runs, "run string, trusted long, toxic long")
    sums: dict[str, float] = {}
    for x in quality.run_probabilities(df).collect():
        sums[x.run[:-1]] = sums.get(x.run[:-1], 0) + x.trusted
    assert all(s == pytest.approx(1) for s in sums.values())


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 32))
    x = np.concatenate([rng.normal(size=(500, 32)), centres[rng.integers(0, 60, 900)] + rng.normal(size=(900, 32)) * 0.28]).astype(np.float32)
    x = np.concatenate([x, x[:40], x[:40]])
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v) for i, v in enumerate(x.tolist() + odd)]
    got = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    u = x.astype(np.float64)
    u /= np.linalg.norm(u, axis=1)[:, None]
    want = (u @ u.T >= 0.9).sum(1) - 1
    links = np.array([got[i].n_links for i in range(len(x))])
    assert (links <= want).all() and links.sum() >= 0.98 * want.sum() and want.sum() > 1000
    n = len(x)
    assert [got[n + i].n_links for i in range(7)] == [0] * 5 + [1, 1] and got[n + 6].component_id == n + 5
    assert all(r.kept == (r.component_id == r.vec_id) and r.component_id <= r.vec_id for r in got.values())


# Made-up credentials.
ID, KEY = "AKIA" + "Q7" * 8, "abCD/12+zz" * 4
TEXT = f"🙂 Password: hunter22 x\napi-key='short' {ID} then {KEY} at https://store.example:90/x " + "0123456789abcdef" * 2


def test_secrets_and_their_places(spark):
    texts = [TEXT, KEY + " https://store.example", "token=" + "ab12" * 8, *ODD]
    found = secrets.find_secrets(documents(spark, texts))
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.secret_spans] for r in found.collect()}
    assert got[0] == [("assign", "Password: hunter22"), ("assign", "api-key='short'")][:1] + [("access", ID), ("key", KEY), ("endpoint", "https://store.example:90"), ("hex", "0123456789abcdef" * 2)]
    assert got[1] == [] and [k for k, _ in got[2]] == ["assign", "hex"]
    assert not any(got[i] for i in range(3, len(texts)))
    clean = {r.doc_id: r.text for r in secrets.redact(documents(spark, texts)).collect()}
    assert clean[0] == "🙂 [SECRET] x\napi-key='short' [SECRET] then [SECRET] at [SECRET]/x [SECRET]"
    # Columns that are named like the operator's own stay as they are.
    named = documents(spark, texts).withColumnsRenamed({"ids": "_parts", "start": "secret_spans", "lang": "_keys"})
    assert sorted(secrets.redact(named).drop("text").collect()) == sorted(named.drop("text").collect())
    assert clean[2] == "[SECRET]" and [clean[i] for i in range(3, len(texts))] == ODD




def test_links_found_from_one_side_count_for_both(spark):
    """Pairs at the least cosine: whoever finds the other, both have the link."""
    rng = np.random.default_rng(9)
    x = rng.normal(size=(4000, 16))
    x /= np.linalg.norm(x, axis=1)[:, None]
    noise = rng.normal(size=x.shape)
    noise -= (noise * x).sum(1)[:, None] * x
    noise /= np.linalg.norm(noise, axis=1)[:, None]
    y = 0.9001 * x + np.sqrt(1 - 0.9001**2) * noise
    rows = [(i, v) for i, v in enumerate(np.concatenate([x, y]).tolist())]
    got = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), recall=0.9).collect()}
    u = np.concatenate([x, y])
    u /= np.linalg.norm(u, axis=1)[:, None]
    others = (u @ u.T >= 0.9).sum(1) - 1
    alone = [i for i in range(4000) if others[i] == others[4000 + i] == 1]
    assert len(alone) > 1000
    assert all(got[i].n_links == got[4000 + i].n_links for i in alone)
    assert sum(got[i].n_links for i in alone) > 0.9 * len(alone)
    assert all(got[4000 + i].component_id == (i if got[i].n_links else 4000 + i) for i in alone)
