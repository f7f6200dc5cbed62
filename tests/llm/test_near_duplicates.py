import random

import numpy as np
from quire.llm import minhash, simhash


def brute_groups(prints, ids, most):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= most:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((x for x, h in zip(ids, group) if h == g and x is not None), default=None) for g in group}
    return [least[g] for g in group]


def test_trie_join_finds_every_near_pair():
    rng = random.Random(5)
    seeds = [rng.getrandbits(64) for _ in range(40)]
    keys = {0, 2**64 - 1} | {s ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for s in seeds for _ in range(6)}
    keys = np.array(sorted(keys), np.uint64)
    for most in (0, 1, 2, 3):
        left, right = simhash.near_pairs(keys, 0, most)
        found = sorted(tuple(sorted(pair)) for pair in zip(left.tolist(), right.tolist()))
        want = [(i, j) for i in range(len(keys)) for j in range(i + 1, len(keys))
                if (int(keys[i]) ^ int(keys[j])).bit_count() <= most]
        assert found == want


def test_simhash_groups_match_brute_force(make_docs, odd_docs):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choices(words, k=120)) for _ in range(12)]
    texts = base + [t.replace("w1", "v1", 1) for t in base] + base[:3] + [b + " more" for b in base]
    for docs in (make_docs(texts), odd_docs):
        rows = docs.select("doc_id", "text").collect()
        got = simhash.near_duplicate_groups(docs).collect()
        prints = [simhash.fingerprint(row.text or "", 3) for row in rows]
        want = brute_groups(prints, [row.doc_id for row in rows], 2)
        assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in got), key=str) == sorted(
            ((row.doc_id, f"{p:016x}", w) for row, p, w in zip(rows, prints, want)), key=str)


def test_one_document_of_each_group_stays(make_docs, odd_docs, no_docs):
    text = " ".join(f"w{i}" for i in range(90))
    kept = simhash.drop_near_duplicates(make_docs([text, "other words here", text, text.upper()]))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]
    assert simhash.drop_near_duplicates(odd_docs).columns == odd_docs.columns
    assert simhash.drop_near_duplicates(no_docs).count() == 0


def test_minhash_estimates_jaccard():
    rng = random.Random(3)
    a = [f"w{rng.randrange(10**6)}" for _ in range(800)]
    for share in (0.1, 0.5, 0.9):
        b = a[:int(800 * share)] + [f"v{i}" for i in range(800 - int(800 * share))]
        sets = [{tuple(x[i:i + 5]) for i in range(796)} for x in (a, b)]
        true = len(sets[0] & sets[1]) / len(sets[0] | sets[1])
        left, right = minhash.signatures([" ".join(a), " ".join(b)])
        assert abs((left == right).mean() - true) < 0.15


def test_minhash_prints_don_t_depend_on_neighbours(odd_docs):
    texts = [row.text or "" for row in odd_docs.select("text").collect()]
    together = minhash.signatures(texts)
    for text, row in zip(texts, together, strict=True):
        assert (minhash.signatures([text])[0] == row).all()


def test_minhash_groups(make_docs, odd_docs, no_docs):
    words = [f"w{i}" for i in range(200)]
    near = words[:100] + ["changed"] + words[101:]
    far = words[:120] + [f"v{i}" for i in range(80)]
    docs = make_docs([" ".join(x) for x in (words, near, far, words)] + [None, ""])
    got = {r.doc_id: r.component_id for r in minhash.near_duplicate_groups(docs).collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 0, 4: 4, 5: 4}
    assert minhash.near_duplicate_groups(odd_docs).count() == odd_docs.count()
    assert minhash.near_duplicate_groups(no_docs).count() == 0


def test_minhash_groups_hold_among_texts_of_one_template(make_docs, monkeypatch):
    monkeypatch.setattr(minhash, "BAND_SLOTS", 1)  # every bucket of the near pair has other texts as well
    changes = [[5 + i * 7 % 30 + 36 * k for k in range(5)] for i in range(20)] + [[20, 60], [100, 150]]
    texts = [" ".join(f"own{i}at{at}" if at in own else f"w{at}" for at in range(200)) for i, own in enumerate(changes)]
    got = {r.doc_id: r.component_id for r in minhash.near_duplicate_groups(make_docs(texts)).collect()}
    assert got == {i: min(i, 20) for i in range(22)}
