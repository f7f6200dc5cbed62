import hashlib
import itertools

from quire.llm import leaks, secrets, urls

ITEM = " ".join(f"word{i}" for i in range(30))


def test_leaks_survive_substitutions(spark, make_docs, odd_docs, no_docs):
    words = ITEM.split()
    swapped = [*words[:4], "other", *words[5:11], "thing", *words[12:]]
    broken = [w if i % 4 else "x" for i, w in enumerate(words)]
    docs = make_docs([f"Before. {ITEM.upper()}, after", "in " + " ".join(swapped), " ".join(broken), " ".join(words[:12]),
                      " ".join(words[8:24]), None, "clean words " * 50])
    bench = spark.createDataFrame([(7, ITEM), (8, None), (9, "too short"), (7, ITEM)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.matched for r in leaks.find_leaks(docs, bench).collect()}
    assert got == {(0, 7): 30, (1, 7): 28, (4, 7): 16, (3, 7): 12}
    assert leaks.find_leaks(odd_docs, bench).count() == 0
    assert leaks.find_leaks(no_docs, bench).count() == leaks.find_leaks(docs, bench.limit(0)).count() == 0


def test_no_two_substitutions_hide_an_item(spark, make_docs):
    words = ITEM.split()[:13]
    texts = [" ".join("other" if i in pair else word for i, word in enumerate(words))
             for pair in itertools.combinations(range(13), 2)]
    bench = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = leaks.find_leaks(make_docs(texts), bench).collect()
    assert sorted((r.doc_id, r.matched) for r in found) == [(i, 11) for i in range(len(texts))]


def test_short_items_are_found(spark, make_docs):
    words = ITEM.split()
    texts, want = ["see Word20, word21! there", "word20 word22"], [(0, 2, 2)]
    for size in range(9, 13):
        for pair in itertools.combinations(range(size), 2):
            want.append((len(texts), size, size - 2))
            texts.append(" ".join("other" if i in pair else word + f"of{size}" for i, word in enumerate(words[:size])))
        want.append((len(texts), size, size - 2))
        texts.append(" ".join(word + f"of{size}" for word in words[2:size]))
    items = [(size, " ".join(word + f"of{size}" for word in words[:size])) for size in range(9, 13)] + [(2, "word20 word21")]
    found = leaks.find_leaks(make_docs(texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.matched) for r in found) == want


def test_large_benchmarks_are_looked_up_in_parts(spark, make_docs, monkeypatch):
    monkeypatch.setattr(leaks, "SEEDS_AT_ONCE", 20)
    bench = spark.createDataFrame([(7, ITEM)], "item_id long, text string")
    assert leaks.find_leaks(make_docs([ITEM, "no"]), bench).collect()[0].matched == 30


def test_secrets(make_docs, odd_docs, no_docs):
    # All credentials here are made up for the test.
    key, sample, hexes = "Zx9" * 8, "Ab1" * 8, "0123456789abcdef" * 2
    texts = ["é password = 'hunter2hunter2' then", f"token:abc secret=token: abcdefgh {hexes}", "AKIA" + "Q" * 16 + " AKIAQ",
             f"key {key} here", *[f"see {sample} above"] * 4, None, "api_key=" + key]
    docs = make_docs(texts)
    got = {r.doc_id: r for r in secrets.find_secrets(docs).collect()}
    assert [got[i].spans for i in range(4)] == ["assign:2:28", "hex:33:65", "access:0:20", "mixed:4:28"]
    assert [got[i].spans for i in range(4, 8)] == [""] * 4 and got[4].n_copied == 1
    assert got[0].base_sha256 == hashlib.sha256(b"assign:2:28").hexdigest()
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert masked[3] == "key <secret> here" and masked[4] == texts[4] and masked[8] is None
    assert masked[0] == "é <secret>' then" and masked[9] == "<secret>"
    assert secrets.find_secrets(odd_docs).count() == secrets.mask_secrets(odd_docs).count() == odd_docs.count()
    assert secrets.mask_secrets(odd_docs).columns == odd_docs.columns
    assert secrets.find_secrets(no_docs).count() == secrets.mask_secrets(no_docs).count() == 0


def test_copied_examples_have_many_documents(make_docs):
    # All credentials here are made up for the test.
    sample, shared, twice = "Ab1" * 8, "0123456789abcdef" * 2, "Zx9" * 8
    texts = [f"page {i} shows {sample}" for i in range(40)] + [f"{i} {shared}" for i in range(3)] + [f"again {twice}"]
    docs = make_docs(texts, dict.fromkeys(range(40)))
    docs = docs.union(docs.where("doc_id = 43").crossJoin(docs.limit(30).select()))  # one document, loaded many times
    got = {r.doc_id: (r.n_live, r.n_copied) for r in secrets.find_secrets(docs).collect()}
    assert got == {i: (0, 1) if i < 40 else (1, 0) for i in range(44)}
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert masked[0] == texts[0] and masked[40] == "0 <secret>" and masked[43] == "again <secret>"


def test_urls(spark):
    given = ["https://WWW.Example.com/en/1?x=/fr/", "http://a.example.com/en/2#/x", "https://shop.net/fr", "https://shop.net/fr/1",
             "ftp://x.com", "http://x.com/", None, "no host", "http://bad.org?a/b", "http://notexample.com/en/1"]
    rows = [(i, url, None) for i, url in enumerate(given)]
    rows += [(100 + i, f"http://bad.org/{i}", 1) for i in range(60)]
    rows += [(1000 + i, f"http://h{i % 40}.info/{i}", 0) for i in range(800)] + [(5000, "http://once.info/", 1)]
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, bad int")).collect()}
    assert len(got) == len(rows)
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(10)] == [
        ("www.example.com", "/en/1", "www.example.com/en/"), ("a.example.com", "/en/2", "example.com/en/"),
        ("shop.net", "/fr", None), ("shop.net", "/fr/1", "net/fr/"), ("x.com", "", None), ("x.com", "/", "com/"),
        ("", "", None), ("", "", None), ("bad.org", "", None), ("notexample.com", "/en/1", "com/")]
    assert [got[i].verdict for i in (0, 1, 3, 5, 8, 9)] == ["allow", "block", "block", "allow", "block", "allow"]
    assert got[5000].verdict == got[1001].verdict == "allow"  # one bad page isn't enough
    none = spark.createDataFrame([], "page_id long, url string, bad int")
    assert urls.judge_urls(none).count() == 0


def test_domains_are_registered_below_public_suffixes(spark):
    want = {"blog.spam.co.uk": "spam.co.uk", "co.uk": "co.uk", "a.b.c.kobe.jp": "b.c.kobe.jp", "www.city.kobe.jp": "city.kobe.jp",
            "x.y.com:80": "y.com", "a.b.unlisted": "b.unlisted", "": ""}
    hosts = spark.createDataFrame([(host,) for host in want], "host string")
    assert {r.host: r.domain for r in urls.with_registered_domain(hosts).collect()} == want
    rows = [("www.spam.co.uk", 1)] * 60 + [(f"www.shop{i % 40}.co.uk", 0) for i in range(800)]
    rows += [("blog.spam.co.uk", None), ("new.co.uk", None)]
    got = {r.host: r["mean"] for r in urls.host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert got["blog.spam.co.uk"] > 0.8 and got["new.co.uk"] < 0.2
