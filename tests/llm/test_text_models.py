"""Personal data, quality scores, page text, token encoding and URL rules on made-up rows."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadflow.llm import byte_bpe, page_text, personal_data, quality_model, url_filter

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# -- personal data; all addresses and numbers are made up for the test

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if kind == "ip" and max(map(int, m.group().split("."))) > 255:
                continue
            if kind == "card" and not (13 <= len(digits) <= 19 and sum(
                    sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(digits[::-1])) % 10 == 0):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            out.append((kind, *m.span()))
    return out


def test_patterns_match_plain_search():
    draw = random.Random(3)
    for _ in range(20000):
        text = "".join(draw.choice("0123449999....  --++()@@ab\n") for _ in range(draw.randint(0, 60)))
        assert personal_data.pattern_spans(text) == plain_spans(text)
    assert personal_data.pattern_spans("7" * 100_000 + "@" + "a" * 100_000) == []


def test_field_carries_labels_to_partial_repeats(spark):
    texts = ["Call +1 (446) 555-8962 today. Later (446) 555-8962 again, not 2019-2020 or 1234-5678.", None, "",
             "Card 4111 1111 1111 1111, pages 10-20 and 10-20.", "Mail é@x, a.b@c.example now; 1.2.3.4 is up. " + "filler " * 20000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs, personal_data.fit_field(docs)).collect()}
    for i, t in enumerate(texts):
        assert [tuple(s) for s in got[i].base_spans] == plain_spans(t or "")
        assert {tuple(s) for s in got[i].base_spans} <= {tuple(s) for s in got[i].spans}
    added = [texts[0][s.start:s.end] for s in got[0].spans if s not in got[0].base_spans]
    assert added == ["(446) 555-8962"] and all(got[i].spans == got[i].base_spans for i in (1, 2, 3, 4))
    assert personal_data.find_personal_data(docs.filter("false"), personal_data.fit_field(docs.filter("false"))).count() == 0


def test_numbers_return_without_their_prefix(spark):
    text = "Call +1-446-555-8962 today. Later 446-555-8962 again, not 446-555-8963."
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = personal_data.find_personal_data(docs, personal_data.fit_field(docs)).first()
    assert [text[s.start:s.end] for s in row.spans] == ["+1-446-555-8962", "446-555-8962"]


def test_numbers_return_in_other_groups_of_digits(spark):
    groups = ["446 555 8962", "446-555-8962", "(446) 555-8962", "4465558962", "446.555.8962"]
    texts = [f"Since {1990 + i} call +52 446 555 8962 or visit. Pages 10 20 and 1200 3400 say {g} is open, 446 555 8963 is not."
             for i, g in enumerate(groups)] + ["In 2019 we had 1200 3400 visits, page 8962. In 2019 we had 1200 3400 visits."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [r.text[s.start:s.end] for s in r.spans]
           for r in personal_data.find_personal_data(docs, personal_data.fit_field(docs)).collect()}
    assert got == {i: ["+52 446 555 8962", g] for i, g in enumerate(groups)} | {len(groups): []}


def test_long_words_are_compared_whole():
    words = personal_data.Words()
    personal_data.add_words(words, 0, " ".join("1234" + "x" * 300 + end for end in ("a5", "b6", "a5")), [])
    assert words.skip == [(0, 2), (0, 2)] and words.digits == [5, 5, 5]


# -- quality scores

def test_held_out_rows_are_scored_right(spark):
    draw = random.Random(9)
    words = ["the", "river", "of", "stone", "light", "and", "walks", "under", "bridge", "quiet", "morning", "song", "letter"]

    def good():
        return " ".join(draw.choice(words) + draw.choice(["", "", "", ",", "."]) for _ in range(draw.randint(30, 300)))

    def bad():
        return draw.choice([lambda: " ".join(w + draw.choice(["###", "$$$"]) for w in good().split()),
                            lambda: good().upper().replace(" ", "!! "), lambda: "buy now " * 80])()

    rows = [(i, (good, bad)[i % 4 == 0](), int(i % 4 != 0)) for i in range(800)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(900, None, "x"), (901, "", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(1, None), (2, 7), (5000, 1)], "doc_id long, quality int")
    model = quality_model.fit_quality_model(docs, labels, fold="doc_id % 5")
    scores = {r.doc_id: r.score for r in quality_model.score_documents(docs, model).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 802
    held_out = [(scores[i] >= 0.3) == bool(q) for i, _, q in rows if i % 5 == 0]
    assert sum(held_out) / len(held_out) > 0.97
    untaught = quality_model.fit_quality_model(docs, labels.filter("false"), fold="doc_id % 5")
    assert all(r.score == pytest.approx(0.5, abs=0.01) for r in quality_model.score_documents(docs, untaught).collect())


# -- page text

def page(body):
    return f"<html><head><title>T</title></head><body><div>My site</div><div>Home, About</div>{body}<div>Call us &amp; visit</div></body></html>"


def test_pages_lose_what_neighbours_share(spark):
    rows = [
        (1, "http://a.example/x/1", page("<div>First story.</div><div>Own words.</div>")),
        (2, "http://a.example/x/2?q=1", page("<div>Second<br>story &lt;3.</div>")),
        (3, "http://a.example/x/3", page("<article><h2>Third</h2><p>Second story &lt;3.<p>Own<b>ed</b> text<div class='comments'>nice!</div></article>")),
        (4, None, "<p>No url"), (5, "http://b.example/", None), (6, "http://b.example/q", "<p>plain <i>page</i></p><script>var a='<p>'</script> tail"),
        (1, "http://a.example/x/1", page("<div>First story.</div><div>Own words.</div>")),
        (8, "http://c.example/1", page("<p>copy</p>")), (9, "http://c.example/2", page("<p>copy</p>"))]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").withColumn("text", F.lit("x"))
    got = sorted((r.page_id, r.text) for r in page_text.extract_pages(pages).collect())
    whole = "My site\n\nHome, About\n\ncopy\n\nCall us & visit"
    assert got == [(1, "First story.\n\nOwn words."), (1, "First story.\n\nOwn words."), (2, "Second story <3."),
                   (3, "Third\n\nSecond story <3.\n\nOwned text"), (4, "No url"), (5, ""), (6, "plain page\n\ntail"), (8, whole), (9, whole)]
    assert page_text.extract_pages(pages.filter("false")).count() == 0


def test_near_copies_do_not_delete_each_other(spark):
    story = "<p>The bridge over the river was closed for a week.</p><p>Boats carried people across until it opened again.</p>"
    bodies = {f"b{i}": f"{story}<p>Printed on day {i}</p>" for i in range(4)} | {
        "a": "<p>A quite different page tells of the market and of what was sold there.</p>",
        "c": "<p>The last page lists the songs that the choir practised during the winter.</p>"}
    pages = spark.createDataFrame([(k, f"http://a.example/{k}", page(b)) for k, b in bodies.items()], "page_id string, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_pages(pages).collect()}
    assert got == {k: b.replace("</p><p>", "\n\n").replace("<p>", "").replace("</p>", "") for k, b in bodies.items()}


def test_neighbours_decide_what_stands_around_an_article(spark, monkeypatch):
    monkeypatch.setattr(page_text, "BLOCK", 2)  # runs of near copies go on over several blocks
    story = "<p>The bridge over the river was closed for a week.</p><p>Boats carried people across.</p>"
    bodies = {f"b{i}": f"<h1>Closed bridge</h1><article>{story}<p>Day {i}</p></article>" for i in range(7)} | {
        "a": "<h1>Market</h1><article><p>Boats carried people across.</p><p>What was sold there.</p></article>", "c": "<article>Songs</article>"}
    pages = spark.createDataFrame([(k, f"http://a.example/{k}", page(b)) for k, b in bodies.items()]
                                  + [("alone", "http://b.example/", page("<h1>One</h1><article>page</article>"))], "page_id string, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_pages(pages).collect()}
    tale = "The bridge over the river was closed for a week.\n\nBoats carried people across."
    assert got == {f"b{i}": f"Closed bridge\n\n{tale}\n\nDay {i}" for i in range(7)} | {
        "a": "Market\n\nBoats carried people across.\n\nWhat was sold there.", "c": "Songs", "alone": "page"}


def test_alignment_is_a_longest_common_subsequence():
    def longest(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
            row = new
        return row[-1]

    draw = random.Random(1)
    for _ in range(500):
        a, b = ([draw.randint(0, 5) for _ in range(draw.randint(0, 12))] for _ in range(2))
        at = page_text.shared_lines(a, b)
        rest = iter(b)
        assert at == sorted(set(at)) and all(a[i] in rest for i in at) and len(at) == longest(a, b)


# -- token encoding

def test_encoding_equals_the_tokenizer_library(spark):
    draw = random.Random(2)
    texts = [None, "", " ", "<|endoftext|> and <|endoftext|>", "a" * 5000, "ab" * 3000, "=-" * 2000, "é世🙂" * 500, "don't  stop\r\n\n\tnow ",
             "".join(draw.choice("abcdefgh") for _ in range(5000)), " ".join(f"w{i}" for i in range(40000)),
             *("".join(draw.choice("aaabcdeth  \n\t'sé1.=-!") for _ in range(draw.randint(1, 80))) for _ in range(2000))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    library = Tokenizer.from_file(VOCABULARY)
    for r in byte_bpe.encode_documents(docs, VOCABULARY, decoded="decoded").collect():
        ids = [int.from_bytes(r.token_ids[i:i + 4], "little") for i in range(0, len(r.token_ids), 4)]
        assert ids == library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False) == (texts[r.doc_id] or "")
    assert byte_bpe.encode_documents(docs.filter("false"), VOCABULARY).count() == 0


# -- URL rules

def test_longest_rule_wins(spark):
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]
    urls = ["http://a.Example.ORG/es/1?x#y", "https://example.org/en/17", "https://example.org/en/2", "http://notexample.org/es/", "http://x.com/de/",
            "http://x.com/de", "http://org", "http://x.net/a://b", None, "no url", "://", "http://x.com/fr/\nz"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, host string")
    got = [tuple(r) for r in url_filter.judge_urls(pages, rules).orderBy("page_id").select("host", "path", "rule", "verdict").collect()]
    assert got == [("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/17", "example.org/en/1", "block"),
                   ("example.org", "/en/2", "org/", "allow"), ("notexample.org", "/es/", "org/", "allow"), ("x.com", "/de/", "com/de/", "block"),
                   ("x.com", "/de", None, "allow"), ("org", "", None, "allow"), ("x.net", "/a://b", None, "allow"), ("", "", None, "allow"),
                   ("", "", None, "allow"), ("", "", None, "allow"), ("x.com", "/fr/\nz", "com/fr/", "allow")]
    assert url_filter.judge_urls(pages.filter("false"), rules).count() == 0
