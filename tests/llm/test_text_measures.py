"""Quality measures, source mixing, URL rules, main text and fingerprints on made-up rows."""

import re
import tracemalloc
from collections import Counter

from pyspark.sql import functions as F

from lakecandle.llm import main_text, piecewise_hash, quality_cascade, source_mix, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "one", "a b c d e a b c d e", "x " * 300, "l1 a\nl1 a\n\nl1 a \nl1 a", "#a *b $ % & | < >",
       "é ü\x0b日本 語\x1c x", "a b c d e f\n" * 3 + "tail", "A WORD IN CAPITALS " * 9]


def test_measures_equal_python(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    for row in quality_cascade.judge_quality(docs).collect():
        text = row["text"] or ""
        found = WORD.findall(text)
        windows = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)), text
        failed = len(found) < 10 or 100 * len(repeated) > 20 * len(found)
        assert row["base_failed"] == failed and not (failed and row["kept"])


def test_repeats_in_texts_with_more_windows_than_places(spark, monkeypatch):
    monkeypatch.setattr(quality_cascade, "_PLACE_BITS", 3)
    text = " ".join(map(str, [*range(40), *range(7), *range(50, 60)]))
    docs = spark.createDataFrame([(text,), ("a b c d e a b c d e",)], "text string")
    assert [r["n_repeat_words"] for r in quality_cascade.text_measures(docs).collect()] == [14, 10]


def test_apportion_gives_seats_by_highest_quotients(spark):
    votes = {"a": 53_000, "b": 24_000, "c": 23_000, "d": 0, None: 9_500}
    for seats in (1, 7, 20, 333):
        won = Counter()
        for _ in range(seats):
            won[max(votes, key=lambda p: votes[p] / (2 * won[p] + 1))] += 1
        parties = spark.createDataFrame([(p, n, seats, 1) for p, n in votes.items()], "name string, votes long, seats long, all int")
        got = source_mix.apportion(parties, "votes", "seats", ["all"], ["name"])
        assert {r["name"]: r["quota"] for r in got.collect()} == {p: won[p] for p in votes}


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (i % 97), "abc"[min(i % 7, 2)] if i % 11 else None) for i in range(3000)] + [(3000, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    mix = source_mix.mix_sources(docs, shard_words=20_000).toPandas()
    assert len(mix) == len(rows) and (mix.taken <= 2 * mix["size"]).all() and (mix.taken >= 0).all()
    by = mix.groupby("source", dropna=False).agg(target=("target", "max"), taken=("taken", "sum"), size=("size", "sum"))
    assert abs(by.target.sum() - 1.5 * by["size"].sum()) < 1 and (by.target <= 2 * by["size"] + 1e-6).all()
    assert ((by.target - by.taken).abs() < 500).all()
    taken = source_mix.take_mix(docs)
    assert taken.columns == docs.columns
    assert abs(taken.select(F.sum(F.regexp_count("text", F.lit(source_mix.WORD)))).first()[0] - by.taken.sum()) < 500
    assert source_mix.mix_sources(docs.limit(0)).count() == 0


def test_url_rules_and_words(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    urls = {"http://A.example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"), "https://x.net": ("x.net", "", None, "allow"),
            "https://x.net/": ("x.net", "/", "net/", "block"), "http://xnet/": ("xnet", "/", None, "allow"), None: ("", "", None, "allow"),
            "no host": ("", "", None, "allow"), "http://freecasinobets.example.com/play": ("freecasinobets.example.com", "/play", None, "block")}
    pages = spark.createDataFrame([(i, u, "<title>The play of words</title>") for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = url_filter.judge_urls(pages, rules, url_filter.train_url_model(pages)).collect()
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got} == urls
    assert url_filter.Segmenter({"free": 9, "casino": 5, "bets": 5, "bet": 5}).split("freecasinobets") == ["free", "casino", "bets"]


def test_rare_words_keep_clean_names_whole(spark):
    # Made-up pages: a rare word stands once in a text, after 21,000 more frequent ones and in no title.
    filler = ["".join(chr(97 + i // 26**k % 26) for k in range(4)) + "q" for i in range(21_000)]
    text = " ".join([*filler, *filler, *["es"] * 500, "essex"])
    rows = [("http://essex.com/en", f"<title>es</title><p>{text}</p>"), ("http://www.sex.com/en", "")]
    pages = spark.createDataFrame(rows, "url string, html string")
    got = {r["host"]: r["verdict"] for r in url_filter.judge_urls(pages, {}, url_filter.train_url_model(pages)).collect()}
    assert got == {"essex.com": "allow", "www.sex.com": "block"}


def test_main_text_follows_the_host(spark):
    # Made-up pages: the same frame around different articles.
    frame = ("<html><head><title>T</title><style>p{{}}</style></head><body><nav><a>Menu</a></nav><div class='cookie-notice'>We use cookies</div>"
             "<div class='post-{0}'><h1>Head {0}</h1><p><b>First &amp; <br>second<p>{1}</div><div id=comments><p>Nice post, thanks for all of it</div>"
             "<footer>&copy; all</footer></body></html>")
    pages = spark.createDataFrame([(i, "http://h.org/1", frame.format(i, "long text " * 9 * (i % 3))) for i in range(6)]
                                  + [(6, None, None), (7, "x", ""), (8, "http://h.org/2", "<div>no frame</div>")], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_text.main_texts(pages).collect()}
    assert got[1] == "Head 1\n\nFirst & second\n\n" + ("long text " * 9).strip()
    assert got[0] == "Head 0\n\nFirst & second" and got[6] == got[7] == "" and got[8] == "no frame"


def test_layout_names_do_not_hide_the_article():
    # Made-up pages whose wrappers are named after what stands beside the article.
    for wrapper in ("div class='content has-sidebar'", "div id=no-sidebar", "article class='post comments-open'"):
        page = f"<body><{wrapper}><p>{'long text ' * 9}</p><div class=sidebar>Other posts</div></{wrapper.split()[0]}><div class=share>Share</div></body>"
        assert [text for _, text in main_text._Page().read(page).blocks] == [("long text " * 9).strip()]
    advert = f"<body><div class=ad>{'Buy this now ' * 9}</div><article><h1>Short</h1></article></body>"
    assert [text for _, text in main_text._Page().read(advert).blocks] == ["Short"]


def test_main_text_keeps_all_parts_of_an_article(spark):
    # Made-up pages: one with parts beside the body, and one whose extra section its host's others lack.
    parts = "<h1>Title</h1><div class=lead>A lead</div><div class=content>{}</div>"
    body = ("long text " * 40).strip()
    pages = [f"<body><article>{parts.format(body)}</article></body>", f"<body><div class=wrap>{parts.format(body)}</div></body>",
             f"<body><article>{parts.format(body)}</article><section class=more>{body[:200]}</section></body>"]
    rows = [(i, f"http://{host}/{i}", pages[i]) for i, host in enumerate(["a.org", "b.org", "a.org"])] + [(3, "http://a.org/3", pages[0])]
    got = {r["page_id"]: r["text"] for r in main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    whole = f"Title\n\nA lead\n\n{body}"
    assert got[0] == got[1] == got[3] == whole and got[2] == f"{whole}\n\n{body[:200].strip()}"


def test_forms_and_headers_around_an_article_do_not_hide_it():
    # Made-up pages: a form around the whole page, a title in the article's own header, and a site's header.
    body = ("long text " * 9).strip()
    search = "<form><label>Search this site</label><input></form>"
    pages = {f"<body><form id=page><div class=nav>Menu</div><div><p>{body}</p></div></form></body>": [body],
             f"<body><header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>{body}</p>{search}</article></body>": ["Title", body],
             f"<body><header class=header><div>Site</div></header>{search}<main><p>{body}</p></main></body>": [body]}
    for page, blocks in pages.items():
        assert [text for _, text in main_text._Page().read(page).blocks] == blocks, page


def test_deeply_nested_page_needs_little_memory():
    tags = 50_000
    tracemalloc.start()
    try:
        page = main_text._Page().read("<body>" + "<div class=some-long-name><i>" * tags + "deep text" + "</b></i>" * tags)
        assert [text for _, text in page.blocks] == ["deep text"] and page.best_path()[1] == len("deep text")
        assert tracemalloc.get_traced_memory()[1] < 200_000_000
    finally:
        tracemalloc.stop()


def test_main_text_of_no_pages_and_with_columns_of_the_same_name(spark):
    pages = spark.createDataFrame([(1, "http://a.org/1", "<p>new</p>", "old", -1)], "page_id long, url string, html string, text string, n_chars int")
    assert [tuple(r) for r in main_text.main_texts(pages).collect()] == [(1, "http://a.org/1", "new", 3)]
    assert main_text.main_texts(pages.limit(0)).count() == 0


def test_fingerprints(spark):
    texts = [" ".join(f"{i}w{k * k * (i + 3) % 977}" for k in range(400)) for i in range(5)] + ["", None, "é"]
    ids = [5000, 4, 3, 2, 1, 0, -7, -3000]
    docs = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in piecewise_hash.compare_with_edits(docs).collect()}
    import hashlib
    for place, (i, text) in enumerate(zip(ids, texts, strict=True)):
        text, after = text or "", texts[(place + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i]["edited_fingerprint"] == piecewise_hash.fingerprint(edited)
    assert 0.3 < got[4]["near_edited"] < 0.9 and got[4]["near_next"] < 0.2
