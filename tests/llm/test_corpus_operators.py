"""Each corpus operator against a plain version of what it promises, on small made-up rows with odd ones among them."""

import collections
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
import xxhash

from pitframe.llm import (decontamination, exact_dedup, graph, html_text, language, quality, sharding, simhash_dedup,
                          substring_dedup, subwords, url_rules)

SCHEMA = "doc_id long, text string, id string, shard string, `row` int"


def sentence(rng, n, words="ab"):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Texts made up for the test: copies, near copies, shared passages, nulls, blanks, ties and one long text."""
    rng = random.Random(5)
    base = [sentence(rng, rng.randint(1, 120)) for _ in range(40)]
    passage = sentence(rng, 50)
    out = base + base[:10] + [t.replace(" ", "\n\t ", 3) for t in base[:10]] + [None, "", "   ", "\n", "a", "Ä ö", "x" * 5000]
    out += [base[i] + " " + passage + " " + base[i + 1] for i in range(6)] + ["no yes " * 60, sentence(rng, 4000)]
    out += [" ".join([*base[i].split()[:-1], "changed"]) for i in range(15, 25)]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in texts.items()], SCHEMA).repartition(5)


def by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: r for r in rows}


def test_exact_duplicates(docs, texts):
    groups = collections.defaultdict(list)
    bare = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in texts.items()}
    for i, t in texts.items():
        groups[bare[i]].append((-len(t or ""), i))
    found = by_id(exact_dedup.find_exact_duplicates(docs))
    for i in texts:
        keep = min(groups[bare[i]])[1]
        assert tuple(found[i])[1:] == (keep, len(groups[bare[i]]), keep == i, hashlib.sha256(bare[i].encode()).hexdigest())
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


@pytest.mark.parametrize("window", [7, 12, 35])
def test_repeated_passages(docs, texts, window):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    seen = collections.Counter(tuple(w[i:i + window]) for w in words.values() for i in range(len(w) - window + 1))
    found = by_id(substring_dedup.find_repeated_passages(docs, window=window))
    for i, w in words.items():
        gone = {j for s in range(len(w) - window + 1) if seen[tuple(w[s:s + window])] > 1 for j in range(s, s + window)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].kept_text) == (len(w), len(gone), kept)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0


def plain_components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in itertools.combinations(sorted(nodes), 2):
        if linked(a, b):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {n: root(n) for n in nodes}


def test_near_duplicates(docs, texts):
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    groups = plain_components(texts, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    found = by_id(simhash_dedup.find_near_duplicates(docs))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {
        i: (f"{prints[i]:016x}", groups[i]) for i in texts}


def test_similar_links_in_small_shards(spark):
    """Many shards and divided ones lose no link: chains of fingerprints that differ in one to three bits."""
    rng, points = random.Random(3), []
    for _ in range(150):
        point = rng.getrandbits(64)
        for _ in range(rng.randint(1, 6)):
            points.append(point)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                point ^= 1 << bit
    points = list(dict.fromkeys(points))
    rows = spark.createDataFrame([(int(np.uint64(p).view(np.int64)), i) for i, p in enumerate(points)], "print long, node long")
    links = simhash_dedup.similar_links(rows, shard_rows=20, sample_rows=300)
    found = {r.node: r.component for r in graph.connected_components(links).collect()}
    expected = plain_components(range(len(points)), lambda a, b: (points[a] ^ points[b]).bit_count() <= 3)
    assert {n: found.get(n, n) for n in expected} == expected


@pytest.mark.parametrize("words", [0, 1, 2, 3, 4, 65_537, 65_538, 65_539, 131_075])
def test_fingerprints_of_short_and_long_texts(words):
    """Shingles are hashed in blocks of 65,536; none is lost or counted twice at their borders."""
    rng = random.Random(words)
    text = "\n ".join(rng.choice("AbÉz") + str(rng.randrange(1000)) for _ in range(words))
    assert simhash_dedup.fingerprint(text.encode()) == plain_fingerprint(text)
    assert simhash_dedup.fingerprint(text.encode(), shingle_words=0) == 0


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
@pytest.mark.parametrize("shared", [0, 0xFFFF, 0xFFFFFFFF0000])
def test_linked_groups_equal_a_plain_search(bits, shared):
    """Fingerprints with near copies, also when a part of the bits is the same in all of them."""
    rng = random.Random(bits)
    points = [rng.getrandbits(64) & ~shared for _ in range(120)]
    for _ in range(120):
        point = rng.choice(points)
        for bit in rng.sample(range(64), rng.randint(1, 4)):
            point ^= 1 << bit
        points.append(point)
    points = list(dict.fromkeys(points))
    groups = plain_components(range(len(points)), lambda a, b: (points[a] ^ points[b]).bit_count() <= bits)
    found = simhash_dedup.linked_groups(np.array(points, np.uint64), bits)
    assert found.tolist() == [groups[i] for i in range(len(points))]
    assert [len(simhash_dedup.linked_groups(np.array(points[:n], np.uint64), bits)) for n in range(3)] == [0, 1, 2]


def test_unrelated_fingerprints_are_hardly_compared(monkeypatch):
    """A shard without near copies takes a few comparisons per fingerprint, not one for every pair."""
    compared, count = [], np.bitwise_count
    monkeypatch.setattr(np, "bitwise_count", lambda bits: compared.append(bits.size) or count(bits))
    points = np.random.default_rng(5).integers(0, 1 << 64, 4096, np.uint64)
    assert len(np.unique(simhash_dedup.linked_groups(points, 3))) == 4096
    assert sum(compared) < 4096 * 100


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    found = {r.node: r.component for r in graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 260)}


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(1)
    texts = [None, ""] + ["same text"] * 900 + [sentence(rng, rng.randint(1, 30)) for _ in range(2000)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = by_id(sharding.assign_shards(docs, shards=5, range_rows=100)).values()
    assert all(r["size"] == len((texts[r.doc_id] or "").encode()) + 1 for r in rows)
    shards = collections.defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert sorted(shards) == list(range(5)) and max(sizes) - min(sizes) <= 0.03 * sum(sizes) / 5
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())


def test_benchmark_quotes(spark):
    rng = random.Random(2)
    items = [sentence(rng, n) for n in (14, 30, 45, 60)] + ["too short", None, ""]
    clean = sentence(rng, 300)
    edited = items[3].split()
    edited[0] = "other"
    quoting = {0: items[0], 1: clean + " " + items[1].upper().replace(" ", ", ") + "! " + clean, 2: items[2] + " x " + items[1],
               3: " ".join(edited)}
    texts = list(quoting.values()) + [clean, " ".join(items[3].split()[:30]), None, "", "a", "too short"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, item int")
    bench = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): round(r.similarity, 2) for r in
             decontamination.find_benchmark_quotes(docs, bench).collect()}
    assert found == {(0, 0): 1.0, (1, 1): 1.0, (2, 2): 1.0, (2, 1): 1.0, (3, 3): round(55 / 57, 2)}
    kept = decontamination.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(4, len(texts)))


def test_subwords_decode_to_the_text(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = subwords.encode(docs, path, dropout=0.3)
    found = by_id(encoded)
    assert all(r.lossless for r in found.values())
    assert {r.doc_id: r.text for r in subwords.decode(encoded, path).collect()} == {i: t or "" for i, t in texts.items()}
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    odd = ["▁ literal ▁▁", " two  spaces ", "a\r\n\tb;\r\n", "emoji 🙂 ² ².", "x_1 = f(2);"]
    with open(path, "rb") as file:
        data = file.read()
    plain, dropped, other = (subwords.Segmenter(data, d, seed) for d, seed in ((0.0, 1), (0.3, 1), (0.3, 2)))
    ids = lambda segmenter, text: np.frombuffer(segmenter.encode(text), np.int32).tolist()
    for text in [t for t in texts.values() if t] + odd:
        assert "▁" in text or ids(plain, text) == model.encode(text)
        assert dropped.decode(ids(dropped, text)) == other.decode(ids(other, text)) == text
    assert ids(dropped, texts[0] * 9) != ids(other, texts[0] * 9)


def test_a_word_is_split_anew_wherever_it_occurs(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    text = " ".join(["reading"] * 4000)
    splits = lambda pieces: collections.Counter(" ".join(pieces).replace(" ▁", "\n▁").split("\n"))
    sampled = splits(model.encode(text, out_type=str, enable_sampling=True, alpha=0.1, nbest_size=-1))
    docs = spark.createDataFrame([(i, text) for i in range(2)], "doc_id long, text string")
    first, second = ([r.piece_ids for r in subwords.encode(docs, path).orderBy("doc_id").collect()] for _ in range(2))
    assert first == second and first[0] != first[1]
    for ids in first:
        found = splits(map(model.id_to_piece, ids))
        assert len(found) > 15 and all(abs(found[s] - sampled[s]) < 200 for s in found | sampled)


def test_long_and_short_chunks_are_merged_alike(texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        segmenter = subwords.Segmenter(file.read(), 0.3, 1)
    for i, chunk in enumerate({w for t in texts.values() for w in re.findall(" *[a-z]{1,60}", t or "")} | {" internationalisation"}):
        results = []
        for merge in (subwords.merge_short, subwords.merge_long):
            gaps = segmenter.gaps(i)
            skips = [next(gaps)]
            results.append((merge(chunk, segmenter.ranks, skips, gaps), skips))
        assert results[0] == results[1]


def test_languages_of_held_out_texts(spark):
    """Invented syllables stand for four languages."""
    rng = random.Random(4)
    syllables = {"en": "the ing tion wh", "de": "sch ung keit ch", "fr": "eau oi ç eux", "es": "ción ñ rr ll", "xx": "zq kj vv"}
    made = lambda lang: " ".join("".join(rng.choices(syllables[lang].split() + list("aeinrst"), k=3)) for _ in range(30))
    rows = [(i, made(lang), lang) for i, lang in enumerate(list(syllables) * 60)]
    train = spark.createDataFrame(rows[:200] + [(999, None, "en"), (998, "text", None)], "doc_id long, text string, lang string")
    model = language.learn_languages(train)
    test = spark.createDataFrame(rows[200:] + [(1000, None, ""), (1001, "12 !", ""), (1002, "", "")], "doc_id long, text string, lang string")
    found = by_id(language.identify_languages(test, model))
    assert {i: found[i].lang_pred for i in (1000, 1001, 1002)} == dict.fromkeys((1000, 1001, 1002), "und")
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows[200:]]) > 0.95
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.learn_languages(train.limit(0)) is None


def test_quality_of_held_out_texts(spark):
    rng = random.Random(6)
    made = lambda good: sentence(rng, 40) + "." if good else rng.choice(
        [sentence(rng, 30).upper().replace(" ", "!! "), sentence(rng, 30).replace(" ", " | "), "spam " * 30])
    rows = [(i, made(i % 3), int(i % 3 > 0)) for i in range(240)] + [(900, None, 0), (901, "", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.learn_quality(frame.select("doc_id", "text"), frame.where("doc_id < 150").select("doc_id", "quality"))
    found = by_id(quality.score_quality(frame, model))
    assert np.mean([found[i].predicted == q for i, _, q in rows[150:240]]) > 0.95 and 0 <= found[900].score <= 1
    kept = quality.drop_low_quality(frame, model)
    assert kept.columns == frame.columns and {r.doc_id for r in kept.collect()} == {i for i in found if found[i].predicted}


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<nav><a href='/'>Home</a></nav>", ""),
    ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=/x>Menu</a></ul></nav>"
     "<article><h1>One &amp;  two</h1><p><b>Text\n of<br>it<p>More &lt;b&gt;.</p><div class='comments'><p>First!</p></div>"
     "<form>Mail <input></form></article><aside>Side</aside><footer>&copy; us</footer>", "One & two\nText of it\nMore <b>."),
    ("<main><p>Kept<!-- not this --> <i>to</i>day</p><div class='cookie-notice'>We use cookies</div>", "Kept today"),
])
def test_main_text(spark, html, text):
    pages = spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string")
    assert tuple(html_text.extract_main_text(pages).first()) == (1, "u", text, len(text))


@pytest.mark.parametrize("html, text", [
    ("<main class='content has-sidebar'><p>Kept</main>", "Kept"),
    ("<main><article class='post category-social'><p>Kept</article></main>", "Kept"),
    ("<div class='page with-sidebar'><article><p>Kept<div class='share'>Share</div></article><div id=sidebar>Side</div></div>", "Kept"),
    ("<form><nav>Menu</nav><main><p>Kept</main></form>", "Kept"),
    ("<form class='widget'><h1>Title</h1><p>" + "word " * 30 + "<p>End.</form>", "Title\n" + "word " * 29 + "word\nEnd."),
    ("<article><p>Kept<div id='comments'><article><p>First!</article></div></article>", "Kept"),
    ("<div class='ad'>" * 3000 + "Buy", ""),
])
def test_marks_on_wrappers_lose_no_article(html, text):
    assert html_text.main_text(html) == text


ARTICLE = "<h1>The title</h1><p>" + "A sentence of the article. " * 8 + "<p>Short end."
KEPT = "The title\n" + " ".join(["A sentence of the article."] * 8) + "\nShort end."


@pytest.mark.parametrize("words", [5, 35, 300])
@pytest.mark.parametrize("around", ["<article>%s</article>", "<main><article class='post comments-open'>%s</article></main>", "<div class='content'>%s</div>"])
@pytest.mark.parametrize("extra", [
    "<div class='cookie-notice'><p>%s</div>", "<div id='cookieNotice'>%s</div>", "<div class='ad'>%s</div>", "<p class='advert'>%s</p>",
    "<div class='left-sidebar'><p>%s<p>%s</div>", "<form><p>%s<input></form>", "<div class='newsletter_box'>%s</div>",
    "<section id=comments><article><p>%s</article><article><p>%s</article></section>", "<aside>%s</aside>",
    "<ol class='commentlist'><li class=comment><p>%s</ol>"])
def test_no_notice_advert_sidebar_or_comment_stays(around, extra, words):
    """Made-up pages with text beside the article, of any length, before it, after it and in it."""
    extra = extra.replace("%s", "others say this " * words)
    assert html_text.main_text("<nav>Menu</nav>" + around % ARTICLE + extra) == KEPT
    assert html_text.main_text(around % (ARTICLE + extra) + "<footer>End</footer>") == KEPT
    if "comment" not in extra:
        assert html_text.main_text(extra + around % ARTICLE) == KEPT


@pytest.mark.parametrize("tag", ['<p class="a"">', "<p title=don't>", "<p title='x > y'>", '<p data-x = "</p>">', "<p a'b>", "<p\n id=x\n>"])
def test_quotes_in_tags(tag):
    assert html_text.main_text(f"<article>{tag}Kept text</p>{tag}and more</article>") == "Kept text\nand more"


def test_short_text_and_lists_of_links():
    menu = "<div><a href=/>Home</a></div><div><a href=/b>News</a></div>"
    page = "<h1>A heading</h1><p>Short one.<p>Short two.<ul><li>First<li>Second</ul><p>Some more words to read here.<p>The end."
    text = "A heading\nShort one.\nShort two.\nFirst\nSecond\nSome more words to read here.\nThe end."
    links = "<ul><li><a href=a>One</a><li><a href=b>Two</a><li><a href=c>Three</a></ul>"
    assert html_text.main_text(menu + page + menu + "<div>Imprint</div>") == text
    assert html_text.main_text(f"<article><h2><a href=/>Title</a></h2>{page}{links}<p>More.</article>") == f"Title\n{text}\nMore."


def test_url_verdicts(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    labelled = [(f"http://{'bad' if i % 2 else 'ok'}.site.com/a/{i}", bool(i % 2)) for i in range(80)]
    mined = url_rules.mine_block_rules(spark.createDataFrame(labelled, "url string, unwanted boolean"))
    urls = {"http://a.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
            "http://example.net/de": ("example.net", "/de", "net/", "block"), "http://x.org/fr": ("x.org", "/fr", None, "allow"),
            "https://bad.site.com/zz/9#f": ("bad.site.com", "/zz/9", None, "block"), None: ("", "", None, "allow"),
            "no scheme": ("", "", None, "allow"), "http://notnet/": ("notnet", "/", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = by_id(url_rules.judge_urls(pages, mined, rules), "page_id")
    assert [tuple(found[i])[1:] for i in range(len(urls))] == list(urls.values())


def test_many_query_keys_and_rules_of_two_tokens(spark):
    """Made-up URLs: two dozen keys that always come together, and a folder that is unwanted on one of two sites."""
    keys = "&".join(f"k{chr(97 + i)}=1" for i in range(25))
    labelled = [(f"http://{'bad' if i % 2 else 'ok'}.com/{i}?{keys}", bool(i % 2)) for i in range(60)]
    labelled += [(f"http://{site}.org/{folder}/{i}", (site, folder) == ("one", "shop")) for i in range(30)
                 for site in ("one", "two") for folder in ("shop", "blog")]
    mined = url_rules.mine_block_rules(spark.createDataFrame(labelled, "url string, unwanted boolean"))
    assert sorted(r.rule_tokens for r in mined.collect()) == [["folder=shop", "host=one"], ["host=bad"]]
    urls = ["http://one.org/shop/x", "http://two.org/shop/x", "http://one.org/blog", "http://bad.net", "http://ok.com/?ka=1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = by_id(url_rules.judge_urls(pages, mined, {"net/": "allow"}), "page_id")
    assert [found[i].verdict for i in range(5)] == ["block", "allow", "allow", "block", "allow"]


def test_a_small_unwanted_site_among_many_urls(spark):
    labelled = [(f"http://ok{'abcdefgh'[i % 8]}.com/a/{i}", False) for i in range(30_000)]
    labelled += [(f"http://bad.com/a/{i}", True) for i in range(20)] + [(f"http://few.com/a/{i}", True) for i in range(19)]
    mined = url_rules.mine_block_rules(spark.createDataFrame(labelled, "url string, unwanted boolean"))
    assert [r.rule_tokens for r in mined.collect()] == [["host=bad"]]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    bench = spark.createDataFrame([], "item_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for df in (exact_dedup.find_exact_duplicates(docs), simhash_dedup.find_near_duplicates(docs), sharding.assign_shards(docs),
               substring_dedup.find_repeated_passages(docs), decontamination.find_benchmark_quotes(docs, bench),
               subwords.encode(docs, path), language.identify_languages(docs, None), quality.score_quality(docs, None)):
        assert df.count() == 0
