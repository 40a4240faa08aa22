import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tessera.llm.byte_bpe import SPLIT_PATTERN, encode_texts, read_ranks
from tessera.llm.html_text import EXAMPLES, extract_main_text, grow_tree, main_text
from tessera.llm.language_id import identify_languages
from tessera.llm.quality_classifier import score_quality
from tessera.llm.quality_rules import judge_quality
from tessera.llm.url_filter import filter_urls, path_templates

ODD = [None, "", " \n\t ", "x", "é" * 20_000, "word " * 30_000, "1234 !!", "a\nb\na\n\na"]


def _docs(spark, texts):
    """Documents with columns whose names clash with those of the results."""
    rows = [(i, t, "s", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_words int")


def test_tokens_equal_those_of_tiktoken(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, special_tokens={}, mergeable_ranks={t: i for i, t in enumerate(read_ranks(ranks))}
    )
    random.seed(1)
    letters = [*range(0x250), *range(0x370, 0x500), *range(0x3040, 0x30FF), *range(0x1F600, 0x1F640)]
    texts = ODD + ["".join(map(chr, random.choices(letters, k=200))) for _ in range(60)] + ["It's  we'll\r\n\r\n x\u00a0y"]
    got = {r.doc_id: r for r in encode_texts(_docs(spark, texts), ranks).collect()}
    for i, text in enumerate(texts):
        ids = plain.encode_ordinary(text or "")
        assert got[i].ids == ids and got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert encode_texts(_docs(spark, []), ranks).count() == 0


def test_quality_measures_equal_plain_counts(spark):
    random.seed(2)
    texts = ODD + [" ".join(random.choices(["a", "b#", "c\n", "D|"], k=60)) for _ in range(20)]
    good = "The river runs past the old mill and down to the sea, where boats lie in the harbour at low tide."
    texts += [good, " ".join(f"{w} ***" for w in good.split()), good.upper() + " AND SO ON"]
    got = {r.doc_id: r for r in judge_quality(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = [tuple(words[j : j + 5]) for j in range(len(words) - 4)]
        often = Counter(runs)
        repeated = len({j + k for j, run in enumerate(runs) if often[run] > 1 for k in range(5)})
        lines = [x for x in (text or "").split("\n") if x.split()]
        want = (len(words), len("".join(words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), repeated)
        assert tuple(got[i])[1:6] == want
        assert got[i].base_failed == (len(words) < 10 or 100 * repeated > 20 * len(words))
        assert not (got[i].base_failed and got[i].kept)
    assert [got[i].kept for i in range(len(texts) - 3, len(texts))] == [True, False, False]
    assert judge_quality(_docs(spark, [])).count() == 0


def test_scripts_without_spaces_are_no_encoded_data(spark):
    """The texts are made up for this test."""
    random.seed(4)
    prose = " ".join("".join(map(chr, random.choices(range(0x4E00, 0x9FA0), k=25))) + "。" for _ in range(14))
    encoded = " ".join("".join(random.choices("abcdefghijkLMNOPQRSTUV0123456789+/", k=76)) for _ in range(14))
    got = {r.doc_id: r for r in judge_quality(_docs(spark, [prose, encoded])).collect()}
    assert [(got[i].base_failed, got[i].kept) for i in range(2)] == [(False, True), (False, False)]


def test_vowel_signs_count_with_their_letters(spark):
    """The first text is the beginning of the Universal Declaration of Human Rights in Burmese."""
    burmese = (
        "လူတိုင်းသည် တူညီ လွတ်လပ်သော ဂုဏ်သိက္ခာဖြင့် လည်းကောင်း၊ တူညီလွတ်လပ်သော အခွင့်အရေးများဖြင့် လည်းကောင်း၊ မွေးဖွားလာသူများ ဖြစ်သည်။ "
        "ထိုသူတို့၌ ပိုင်းခြား ဝေဖန်တတ်သော ဉာဏ်နှင့် ကျင့်ဝတ် သိတတ်သော စိတ်တို့ရှိကြ၍"
    )
    numbers = " ".join(str(random.randint(100, 10**6)) for _ in range(30))
    assert [r.kept for r in judge_quality(_docs(spark, [burmese, numbers])).orderBy("doc_id").collect()] == [True, False]


@pytest.fixture(scope="module")
def sentences():
    """Made-up sentences of two invented languages; every fourth is spoilt by symbols."""
    random.seed(3)
    parts = {"aa": ["ka", "to", "ri", "mu", "sen"], "bb": ["ble", "sch", "ung", "er", "ob"]}
    rows = []
    for i in range(400):
        lang = ("aa", "bb")[i % 2]
        words = ["".join(random.choices(parts[lang], k=random.randint(1, 3))) for _ in range(random.randint(5, 40))]
        bad = i % 4 >= 2
        rows.append((i, " ".join(w + "$$$" * bad for w in words), lang, int(not bad)))
    return rows


def test_languages_on_held_out_texts(spark, sentences):
    df = spark.createDataFrame(sentences, "doc_id long, text string, lang string, score int")
    odd = spark.createDataFrame([(1000 + i, t, None, 0) for i, t in enumerate(ODD)], df.schema)
    got = {r.doc_id: r for r in identify_languages(df.where("doc_id >= 200").union(odd), df.where("doc_id < 200").union(odd)).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang, _ in sentences[200:]]) > 0.97
    assert [got[1000 + i].lang_pred == "und" for i in range(len(ODD))] == [True, True, True, False, False, False, True, False]
    assert all(0 <= r.score <= 1 for r in got.values())
    signs = _docs(spark, ["½ ² ①", "½ a"]).withColumn("lang", F.lit(None).cast("string"))
    assert [r.lang_pred == "und" for r in identify_languages(signs, df).orderBy("doc_id").collect()] == [True, False]
    assert {r.lang_pred for r in identify_languages(df, df.where("false")).collect()} == {"und"}


def test_quality_scores_on_held_out_texts(spark, sentences):
    df = spark.createDataFrame(sentences, "doc_id long, text string, lang string, quality int")
    odd = spark.createDataFrame([(1000 + i, t, None, None) for i, t in enumerate(ODD)], df.schema)
    got = {r.doc_id: r for r in score_quality(df.union(odd), df.where("doc_id < 200").union(odd)).collect()}
    assert np.mean([got[i].predicted == label for i, _, _, label in sentences[200:]]) > 0.97
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values()) and len(got) == 400 + len(ODD)
    assert {r.score for r in score_quality(df, df.where("quality = 1")).collect()} == {0.5}


def test_main_text_of_pages(spark):
    """The pages are made up for this test."""
    long = "This paragraph tells the story at some length, so that it reads like the body of an article and not a label."
    marked = (
        "<html><head><title>no</title><script>var t='</p>';</script></head><body><header><h1>Site</h1></header>"
        "<nav><ul><li><a href=/>Home</a></ul></nav><article><h1>Head &amp; tail</h1><p class=lead>One\n two&nbsp;three<br>four"
        f"<p>{long}<div class='ad-box'>Buy now</div><p>End.</p></article><section id='comments'><article><p>{long}</p></article></section>"
        "<form>Name <input></form><footer>&copy; us</footer></body></html>"
    )
    bare = f"<body><div><a href=1>One</a></div><div><a href=2>Two</a></div><div>{long}</div><div>{long} More.</div><div><a href=3>Next</a></div>"
    broken = f"<article><p>{long}<a b='x<!-- never closed"
    pages = [marked, bare, broken, None, "", "<nav>x</nav>", "<![CDATA[<p"]
    df = spark.createDataFrame([(i, f"u{i}", p, 0) for i, p in enumerate(pages)], "page_id long, url string, html string, text int")
    got = {r.page_id: r for r in extract_main_text(df).collect()}
    assert got[0].text == f"Head & tail\n\nOne two three four\n\n{long}\n\nEnd."
    assert got[1].text == f"{long}\n\n{long} More."
    assert got[2].text == long
    assert [got[i].text for i in (3, 4, 5, 6)] == [""] * 4
    assert all(r.n_chars == len(r.text) and r.url == f"u{r.page_id}" for r in got.values())


def _article(html):
    return main_text(html, grow_tree(EXAMPLES))


def test_marks_are_a_hint_only():
    """The pages are made up for this test."""
    long = "This paragraph tells the story at some length, so that it reads like the body of an article and not a label."
    more = f"{long} {long} {long}"
    story = f"<p>{long}</p><p>{more}</p>"
    text = f"{long}\n\n{more}"
    for wrapper in ("form id=aspnetForm", "body class=has-sidebar", "div class='sidebar layout'", "div class=with-comments"):
        assert _article(f"<{wrapper}><article>{story}</article></{wrapper.split()[0]}>") == text, wrapper
    assert _article(f"<form id=aspnetForm><div>{more}</div><div>{more}</div></form>") == f"{more}\n\n{more}"
    links = "".join(f"<li><a href=/{i}>Part {i}</a></li>" for i in range(9))
    around = f"<{{0}} class=main-nav><ul>{links}</ul></{{0}}><{{1}}>{story}</{{1}}><div class={{2}}><p>{more}</p><p>{long}</p></div>"
    assert _article(around.format("nav", "article", "post-comments")) == text
    assert _article(f"<article>{story}<ul>{links}</ul></article>") == text
    assert _article(f"<div><ul>{links}</ul></div><div>{story}</div><div>About us</div>") == text


def test_notices_go_and_wrappers_stay():
    """The pages are made up for this test."""
    long = "This paragraph tells the story at some length, so that it reads like the body of an article and not a label."
    story, text = f"<h1>The title</h1><p>{long}</p><p>{long} {long}</p>", f"The title\n\n{long}\n\n{long} {long}"
    notice = " ".join(["We and our partners keep small files on your device."] * 5)
    for mark in ("div class='cookie-notice'", "footer", "div id=sidebar", "section class=comments"):
        element = mark.split()[0]
        for around in ("article", "div", "main"):
            assert _article(f"<{mark}>{notice}</{element}><{around}>{story}</{around}>") == text, (mark, around)
            assert _article(f"<{around}>{story}</{around}><{mark}><p>{notice}</p></{element}>") == text, (mark, around)
    for name in ("ad-free", "comment-enabled", "related", "sponsored", "x7f3 u-0", "widget"):
        for element in ("article", "div", "section"):
            assert _article(f"<nav><a href=/>Home</a></nav><{element} class='{name}'>{story}</{element}><footer>{notice}</footer>") == text, (name, element)
    inner = f"<article>{story}<section class=related><p>{long}</p></section><p><a href=/>All about it</a></p><p>{long}</p></article>"
    assert _article(inner) == f"{text}\n\n{long}\n\nAll about it\n\n{long}"
    thread = "".join(f"<article class=comment><p>{long}</p></article>" for _ in range(12))
    assert _article(f"<article>{story}</article><div id=comments>{thread}</div>") == text


def test_blocks_between_links_and_between_texts():
    """Without marks, the neighbours on both sides tell a short block's place."""
    tree = grow_tree(EXAMPLES)
    used = set()

    def walk(node):
        if not isinstance(node, bool):
            used.add(node[0])
            walk(node[2])
            walk(node[3])

    walk(tree)
    assert used & {2, 3} and used & {4, 5} and used & {3, 5}


def test_text_after_elements_without_text():
    """The pages are made up for this test."""
    long = "This paragraph tells the story at some length, so that it reads like the body of an article and not a label."
    for silent in (
        "<select><option>A<option>B</select>", "<datalist><option value=a></datalist>", "<svg/>", "<svg><g><path d=x /><title/></g></svg>",
        "<math/>", "<noscript><svg></noscript>", "<svg></div></svg>", "<div><button>Go</div>", "<button><div>Go</div></button>",
        "<select><option>A<select><option>B</select>",
    ):
        assert _article(f"<article><p>{long}</p>{silent}<p>{long}</p></article>") == f"{long}\n\n{long}", silent
    assert _article(f"<html><head><title>no</title><meta charset=x><article><p>{long}</p></article>") == long
    assert _article(f"<head><style>p {{}}</style>\n{long}") == long
    assert _article(f"<article><p>One <svg><g><text>no</text></g></svg> two <button><p>no</p></button> three: {long}</p>") == f"One two three: {long}"


def test_urls_by_rule_and_by_template(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    urls = [
        ("HTTP://WWW.Example.NET/en/1?x=/de/", "www.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://badexample.net/en/1", "badexample.net", "/en/1", "net/", "block"),
        ("http://a.org/fr/x#y", "a.org", "/fr/x", "org/fr/", "allow"),
        ("http://a.org", "a.org", "", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("x://Éa.b?u=://z/", "Éa.b", "", None, "allow"),
    ]
    made = [(f"http://shop.com/{part}/{i}.html", part == "spam") for part in ("spam", "news", "blog") for i in range(100)]
    rows = [(i, u[0], None) for i, u in enumerate(urls)] + [(100 + i, u, bad) for i, (u, bad) in enumerate(made)]
    df = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    got = {r.page_id: r for r in filter_urls(df, df, rules).collect()}
    assert [tuple(got[i])[1:5] for i in range(len(urls))] == [u[1:] for u in urls]
    assert {(got[100 + i].verdict, got[100 + i].template) for i in range(100)} == {("block", "/spam/*.html")}
    assert {got[200 + i].verdict for i in range(200)} == {"allow"}
    assert filter_urls(df.where("false"), df.where("false"), rules).count() == 0


def test_bad_sections_of_a_host_with_many(spark):
    urls = [(f"http://big.com/part{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}/{j}", i == 37) for i in range(100) for j in range(60)]
    urls += [(f"http://big.com/few/{j}", True) for j in range(15)]
    urls += [(f"http://big.com/news/{''.join(chr(97 + int(d)) for d in str(j))}", False) for j in range(1000)]
    df = spark.createDataFrame([(i, u, bad) for i, (u, bad) in enumerate(urls)], "page_id long, url string, bad boolean")
    got = filter_urls(df, df, {}).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == {i for i, (u, bad) in enumerate(urls) if bad and "/few/" not in u}
    assert {r.template for r in got if "/few/" in r.path} == {"/few/*"}
    assert {r.template for r in got if "/news/" in r.path} == {"/news/*"}


def test_numbered_sections_are_told_apart(spark):
    urls = [(f"http://talk.com/forum/{n}/{i}-{n}", n == 12) for n in range(10, 20) for i in range(30)]
    rows = [(i, u, bad) for i, (u, bad) in enumerate(urls)] + [(999, "http://talk.com/forum/12/99-12", None)]
    df = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    got = filter_urls(df, df, {}).collect()
    assert len(got) == len(rows) and all((r.verdict == "block") == ("/forum/12/" in r.path) for r in got)
    assert len({r.template for r in got if "/forum/12/" not in r.path}) == 1


def test_a_few_bad_pages_count_for_their_section(spark):
    clean = [(f"http://big.com/news/a{i}x", False) for i in range(1000)]
    mixed = [(f"http://big.com/mixed/b{i}y", i % 10 < 8) for i in range(60)]
    rows = [(i, u, bad) for i, (u, bad) in enumerate(clean + mixed + [("http://big.com/mixed/b99y", None)])]
    df = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    assert all((r.verdict == "block") == ("/mixed/" in r.path) for r in filter_urls(df, df, {}).collect())


def test_templates_need_no_window_over_a_host(spark):
    urls = spark.createDataFrame([("a.org", "/x/1", True)], "host string, path string, bad boolean")
    assert "Window" not in path_templates(urls)._jdf.queryExecution().optimizedPlan().toString()
