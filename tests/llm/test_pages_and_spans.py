"""Personal data, page texts and URL rules against plain Python."""

import re

import corpus
import pytest

from sensorlearn.llm import page_text, personal_data, urls

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, span):
    digits = re.sub("[^0-9]", "", span)
    if kind == "ip":
        return all(int(x) <= 255 for x in span.split("."))
    if kind == "card":
        value = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(v - 9 * (v > 9) for v in value) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_certain_spans_match_the_patterns(spark):
    # Invented addresses and numbers.
    samples = [
        "mail a.b@c.de_x@y.org, q@r..s t@u.v. w@x w@@x.y a@b.c.d-e", "1.2.3.4.5.6.7.8 300.1.2.3.4 001.02.3.255 1.2.3 1.2.3.4",
        "4111 1111 1111 1111 and 4111-1111-1111-1112 4111111111111111x 44111111111111111 5500 0000 0000 0004 12", "+1 (482) 555-7951 +49 30 12 +123456789012345678 +1-2 +44 20 7946 0958.",
        "é€😀 4111111111111111 ñ@ñ.de ü.x@mail.example.org +33 1 23 45 67 89", "1 2 3 4 5 6 7 8 9 0 " * 300, "a@" + "b." * 5000, "1" * 30000, "a" * 30000 + "@",
        "tel. 482 555 7951 or jo (at) example.org", "4111  1111 1111 1111 4111 1111 1111 1111 4", "+1+2 +1(2)3.4-5 67 89 0 (",
    ]
    r = corpus.random.Random(2)
    samples += ["".join(r.choice("0123456789.-+@ ab()\n") for _ in range(300)) for _ in range(150)]
    some = [*((5000 + k, t, "a") for k, t in enumerate(samples)), *corpus.rows()]
    got = {x["doc_id"]: x["spans"] for x in personal_data.find_personal_data(corpus.frame(spark, some)).collect()}
    for i, text, _ in some:
        if i is None or i == 5006:  # this one takes the plain pattern too long
            continue
        want = [(k, m.start(), m.end()) for k, kind in enumerate(personal_data.KINDS)
                for m in re.finditer(PATTERNS[kind], text or "" if len(text or "") < 9000 or kind == "phone" else "") if passes(kind, m.group())]
        assert [tuple(s)[:3] for s in got[i] if s["certain"]] == want, text
    assert personal_data.find_personal_data(corpus.frame(spark).limit(0)).count() == 0


def test_national_numbers_are_found_however_many_there_are(spark):
    # Invented numbers and addresses.
    some = [(k, f"Ask for Jo, (482) 555-{k}, or 482 555 {k} at noon", "a") for k in range(1000, 1400)]
    some += [(1, "+1 (482) 555-7951", "a"), (2, "by jo (at) example.org", "a"), (3, "with 4111.1111.1111.1111 today", "a"),
             (4, "in 2010 2011 2012, 12 500 000 took a look (at) this", "a"), (5, "with 4111.1111.1111.1112 today", "a")]
    got = {x["doc_id"]: len(x["spans"]) for x in personal_data.find_personal_data(corpus.frame(spark, some)).collect()}
    assert got == dict.fromkeys(range(1000, 1400), 2) | {1: 1, 2: 1, 3: 1, 4: 0, 5: 0}


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="ad">Buy this now, it is a very long advert text.</div>
<article><h1>A &amp; title</h1><p><b>First&nbsp;<i>part</i>,<br>second\n  line<p>Short.</p><ul><li>one<li>two</ul><div class="comments"><p>Nice</p></div>
<form>Name <input></form></article><aside>More</aside><div id="cookie-notice">We use cookies</div><footer>&copy; x</footer></body></html>"""


@pytest.mark.parametrize(("html", "text"), [
    (PAGE, "A & title\n\nFirst part, second line\n\nShort.\n\none\n\ntwo"), (None, ""), ("", ""), ("plain words", "plain words"),
    ("<nav>Menu</nav>", ""), ("<article><p>" + "x " * 20000 + "</p></article>", "x " * 19999 + "x"), ("<p>open <b>tag", "open tag"),
    ("</div></p><body><div>a</div>", "a"), ("<div>" * 3000 + "deep", "deep"),
])
def test_page_texts(html, text):
    assert page_text.main_text(html) == text


@pytest.mark.parametrize(("html", "text"), [
    ('<div class="has-sidebar"><p>A text.</p></div>', "A text."), ('<div id="x" class="row no-sidebar"><article><p>A text.</p></article></div>', "A text."),
    ('<div class="widget"><article><p>A text.</p></article></div>', "A text."), ('<form><main><p>A text.</p></main></form>', "A text."),
    ('<article><header class="entry-header"><h1>Title</h1></header><p>A text.</p></article>', "Title\n\nA text."),
    ('<article><div class="header"><h1>Title</h1></div><p>A text.</p></article>', "Title\n\nA text."),
    ('<div class="site-header">Site</div><article><p>A text.</p><div class="related-posts">Other</div></article><aside><article>More</article></aside>', "A text."),
    ('<article><h2 id="navigation">Finding the way</h2><p>A text.</p></article>', "Finding the way\n\nA text."),
    ('<article><p>Buy a <span class="share">share</span> of it.</p></article>', "Buy a share of it."),
    ('<article><p>A text.</p><ul><li class="share">Send<li>one<li class="share">Print</ul><p>The end.</p></article>', "A text.\n\none\n\nThe end."),
    ('<article><table><tr><td class="ad">Buy<td>one<tr><td>two</table></article>', "one\n\ntwo"),
    ('<article><ul><li class="menu">Go<ul><li>here</ul><li>one</ul></article>', "one"),
    ('<article><p>A text.</p></article><div id="comments"><article><p>I like this text a lot.</p></article><article>Me too</article></div>', "A text."),
])
def test_names_of_wrappers_take_no_text_away(html, text):
    assert page_text.main_text(html) == text


def test_short_paragraphs_outside_of_articles_stay():
    long, menu = "<div><p>" + "A long text. " * 40 + "</p></div>", "<ul>" + "<li><a href='/'>Menu</a></li>" * 5 + "</ul>"
    page = f"<div>{menu}</div><div><h1>Title</h1></div>{long}<div><p>Short.</p></div>{long}<div><a>Source</a></div><div><p>One.</p><p>Two.</p></div><div>{menu}</div>"
    whole = ("A long text. " * 40).strip()
    assert page_text.main_text(page).split("\n\n") == ["Title", whole, "Short.", whole, "Source", "One.", "Two."]
    assert page_text.main_text(f"<main><p>Lead.</p><article>{long}</article></main>").split("\n\n") == ["Lead.", whole]


def test_pages_table(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, 3), (None, None, None, None), (1, "u", PAGE, 3)], "page_id long, url string, html string, text int")
    got = page_text.extract_text(pages).collect()
    assert sorted(len(x["text"]) for x in got) == [0, 52, 52] and page_text.extract_text(pages.limit(0)).count() == 0


def by_rules(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].translate(corpus.LOWER), m[2]) if m else ("", "")
    fits = [(len(r), r, v) for v, r in rules for h, p in [r.split("/", 1)] if f".{host}".endswith(f".{h}") and path.startswith(f"/{p}")]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_url_rules(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]
    r = corpus.random.Random(4)
    found = [f"{r.choice(['http', 'HTTPS', ''])}://{r.choice(['', 'www.', 'A.B.'])}{r.choice(['example.org', 'Example.COM', 'org', 'xorg', 'é.com', 'a.org:80', ''])}"
             f"{r.choice(['', '/', '/es/', '/en/1', '/en/12?x', '/de/.org/', '/fr/#a', '?/fr/', '/de'])}" for _ in range(400)]
    found += [None, "", "no url", "a://b://c.org/x", "http://x.com/" + "a/" * 5000, "http://cheap-pills.example.net/", "http://a.net/pills"]
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(found)], "page_id long, url string, rule string")
    for x in urls.judge_urls(pages, rules).collect():
        host, path, rule, verdict = by_rules(found[x["page_id"]], rules)
        assert (x["host"], x["path"], x["rule"]) == (host, path, rule), found[x["page_id"]]
        assert x["verdict"] == (verdict or ("block" if "pills" in host else "allow"))
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


def test_unwanted_words_are_whole_parts_of_a_host(spark):
    hosts = {"alphabets.net": "allow", "replicate.net": "allow", "a.net/x.bets/": "allow", "bets.net": "block", "my-bets.net/a": "block",
             "www.casino": "block", "x.poker/a": "block", "x.poker:80/": "block", "spam-a.net": "block"}
    pages = spark.createDataFrame([(k, f"http://{h}") for k, h in enumerate(hosts)], "page_id long, url string")
    assert [x["verdict"] for x in urls.judge_urls(pages, []).orderBy("page_id").collect()] == list(hosts.values())


def test_automaton_fits_globs():
    patterns = ["a*c", "a**c", "*", "**", "", "abc" * 50, "*b*b*", "x**"]
    texts = ["ac", "abc", "a/c", "", "/", "abc" * 50, "bb", "b/b", "abbc", "x/y/z"]
    regex = [re.escape(p).replace(r"\*\*", ".*").replace(r"\*", "[^/]*") for p in patterns]
    want = [[bool(re.fullmatch(p, t, re.S)) for p in regex] for t in texts]
    assert urls.Automaton(patterns).matches([t.encode() for t in texts]).tolist() == want
