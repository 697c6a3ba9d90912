from __future__ import annotations

import json
import random
import time

from pyspark.sql import functions as F

from tabwright.llm import html_text, leaks, quality, shards, tool_calls


def test_quality_sample_tells_held_out_documents_apart(spark):
    """Documents made up for the test: plain ones, and ones with words that no good document has."""
    rng = random.Random(8)
    plain = [f"word{i}" for i in range(200)]
    docs = [(i, " ".join(rng.choices(plain, k=60) + (["vile", "nasty", "awful"] if i % 5 == 0 else []))) for i in range(1500)]
    good = spark.createDataFrame([(i,) for i in range(0, 1500) if i % 5 and i % 2], "doc_id bigint")
    kept = {r.doc_id for r in quality.resample(spark.createDataFrame(docs, "doc_id bigint, text string"), good).collect()}
    held_out = [i for i in range(1500) if i % 2 == 0]
    assert sum(i in kept for i in held_out if i % 5) >= 0.97 * sum(1 for i in held_out if i % 5)
    assert sum(i in kept for i in held_out if i % 5 == 0) <= 0.03 * len(held_out)


def test_quality_sample_of_odd_rows(spark, odd_docs):
    none = odd_docs.select("doc_id").limit(0)
    assert quality.keep_sampled(odd_docs, none).count() == 11
    assert quality.keep_sampled(odd_docs.limit(0), none).count() == 0
    assert quality.resample(odd_docs, none, size=3).count() == 3


def test_kth_largest_equals_sorting(spark):
    rng = random.Random(9)
    values = [rng.choice([rng.gauss(0, 1), 0.5, rng.gauss(0, 1e6)]) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v double").cache()
    assert [quality.kth_largest(df, "v", k) for k in (1, 700, 1500, 3000)] == [sorted(values, reverse=True)[k - 1] for k in (1, 700, 1500, 3000)]
    assert quality.kth_largest(df, "v", 4500) == min(values)


def test_leaks_are_found_whole_and_nothing_else(spark, odd_docs):
    rng = random.Random(10)
    word = lambda: f"t{rng.randint(0, 900)}"
    items = [(i, " ".join(word() for _ in range(12)), " ".join(word() for _ in range(8))) for i in range(150)]
    docs = []
    for i in range(200):
        words = [word() for _ in range(rng.randint(0, 400))]
        if i % 4 == 0:
            at = rng.randint(0, len(words))
            words[at:at] = f"{items[i % 150][1].upper()}? {items[i % 150][2]}!".split()
        elif i % 4 == 1:
            words += items[i % 150][1].split()  # the question without its answer
        docs.append((i, " ".join(words)))
    table = spark.createDataFrame([*items, (None, None, None), (999, "", "")], "item_id bigint, question string, answer string")
    found = leaks.find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), table)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i % 150) for i in range(0, 200, 4)}
    assert leaks.drop_leaks(odd_docs, table).count() == 11
    assert leaks.find_leaks(odd_docs, table.limit(0)).count() == 0


def test_short_items_are_found_with_a_changed_word(spark):
    items = [(i, " ".join(f"q{i}x{k}" for k in range(7)), " ".join(f"a{i}x{k}" for k in range(7))) for i in range(40)]
    filler = " ".join(f"f{k}" for k in range(50))
    docs = [(i, f"{filler} {q.replace(f'q{i}x3', 'other')} {a.replace(f'a{i}x3', 'word')} {filler}") for i, q, a in items]
    docs += [(100 + i, f"{filler} {q} {' '.join(reversed(a.split()))}") for i, q, a in items]  # the answer's words in another order
    found = leaks.find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, question string, answer string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(40)}


PAGE = """<html><head><title>No</title></head><body><header class=site><a href=/>Home</a></header>
<div class="cookie-notice">Please accept everything on this page before you read on.</div><ul class=menu><li><a href=1>One</a><li><a href=2>Two</a></ul>
<div><h1>Title &amp; more</h1><p>First   paragraph with <b>bold</b>
text and a <a href=x>link</a>, long enough to be read.<p>Second<script>if (a<b) write("</p>")</script><aside>Beside the point.</aside></div>
<section id=comments><p>A reader's long comment that must not be taken for the article itself.</p></section><form>Name</form><footer>End</footer>"""


def test_main_text_of_made_up_pages():
    assert html_text.main_text(PAGE) == "Title & more First paragraph with bold text and a link, long enough to be read. Second"
    assert [html_text.main_text(p) for p in (None, "", "<p>", "a < b", "<p>cut &am", "<p>cut <a hre")] == ["", "", "", "a < b", "cut &am", "cut"]
    deep = "<div>" * 3000 + "deep" + "</div>" * 3000
    assert html_text.main_text(deep) == "deep"


def test_marked_wrappers_keep_the_article():
    """Pages made up for the test, with the whole body in an element that is marked like a menu or form."""
    text = "The first paragraph of the article, long enough to be read. And the second one, which is no shorter than that."
    body = f"<h1>Title</h1><p>{text[:60]}</p><p>{text[60:]}</p>"
    small = '<label>Name</label><select><option>One</select><div class="sidebar">Beside the point.</div><div id="comments"><p>Well said!</p></div>'
    for start, end in (("<form action=x>", "</form>"), ('<div class="content with-sidebar">', "</div>"), ('<div id="page-no-comments">', "</div>"), ('<form><div class="widget Blog">', "</div></form>")):
        assert html_text.main_text(f"<body>{start}<div>{body}</div>{small}{end}<footer>End</footer>") == f"Title {text}"
    # Comments longer than the article are still none of it.
    assert html_text.main_text(f"<div>{body}</div><div class='comments-area'><p>{text * 3}</p></div>") == f"Title {text}"
    assert html_text.main_text(f"<article>{body}</article><aside><p>{text * 3}</p></aside>") == f"Title {text}"


def test_headings_and_further_articles_beside_the_nearest_one():
    """Pages made up for the test."""
    parts = [f"Part {k} of the story is told in a paragraph of some length, and it goes on for a while{' and a while' * k}." for k in range(3)]
    page = "".join(f"<article><p>{p}</p><p>{p}</p></article>" for p in parts)
    links = "<ul><li><a href=1>One more story</a><li><a href=2>And another</a></ul>"
    assert html_text.main_text(f"<main><h1>Title</h1><article><p>{parts[0]}</p><p>{parts[1]}</p></article>{links}</main><p>Imprint</p>") == f"Title {parts[0]} {parts[1]}"
    assert html_text.main_text(f"<main><header><h1>Title</h1></header><div>{page}</div></main>") == " ".join(["Title", *(f"{p} {p}" for p in parts)])
    long = f"<article><p>{parts[2]}</p><p>{parts[2]}</p><p>{parts[2]}</p></article><article><p>{parts[0]}</p></article>"
    assert html_text.main_text(f"<main><h1>Title</h1>{long}</main>") == " ".join(["Title", *[parts[2]] * 3, parts[0]])


def test_names_do_not_cut_headings_chapters_or_code():
    """An article made up for the test, whose topics sound like parts of a page."""
    words = "A paragraph that belongs to the article and is long enough to be read by everyone who cares."
    chapters = [("related-work", "Related work"), ("social-impact", "Social impact"), ("advertising-history", "History of advertising")]
    body = "".join(f'<section id="{i}"><h2 id="{i}">{t}</h2><p>{words}</p></section>' for i, t in chapters)
    code = '<pre><span class="hljs-comment"># a comment</span> x = 1</pre><p>See <span class="ad">this</span>.</p>'
    around = '<div class="related-posts"><p>Read another one.</p></div><div class="share-this-now"><a href=1>Here</a> <a href=2>There</a></div><div class="ad-slot">Buy it!</div>'
    expected = " ".join([*(f"{t} {words}" for _, t in chapters), "# a comment x = 1 See this."])
    assert html_text.main_text(f"<article>{body}{code}{around}</article>") == expected


def test_references_are_decoded_before_markup_goes():
    assert html_text.main_text("<p>a&am<b>p;</b>b &lt;i&gt; &amp;amp;</p>") == "a&amp;b <i> &amp;"


def test_broken_pages_take_time_in_proportion():
    """Tags and quotes that never end, made up for the test: four times the page may not take sixteen times as long."""
    for part in ("<b>", "<div>", "<p><div class=x>", "<a href='>", "<table><td>", "<ul><li>", "<article>", "</p>", "<form><div class=widget>"):
        taken = []
        for size in (100_000, 400_000):
            begun = time.process_time()
            assert html_text.main_text(part * (size // len(part)) + "end") == "end"
            taken.append(time.process_time() - begun)
        assert taken[1] < 10 * taken[0] + 0.5, part


def test_every_page_gives_a_row(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (None, None, None, None)], "page_id bigint, url string, html string, text string")
    out = html_text.extract_main_text(pages)
    assert out.columns == ["page_id", "url", "text"] and out.count() == 3 and out.where("text = ''").count() == 1


def test_shards_fit_and_no_bucket_splits_without_need(spark, odd_docs):
    # Half of all rows share one key.
    docs = spark.range(4000).select(F.when(F.col("id") % 2 == 0, F.col("id")).alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("text"), F.lit(1).alias("shard"))
    sizes = {r.shard: r.size for r in shards.assign_shards(docs, limit=5000).groupBy("shard").agg(F.sum(F.length("text")).alias("size")).collect()}
    assert max(sizes.values()) <= 5000 and sum(sizes.values()) == sum(i % 90 for i in range(4000))
    for name in sizes:
        sibling = name[:-1] + ("1" if name[-1] == "0" else "0")
        assert sum(s for n, s in sizes.items() if n.startswith((name, sibling))) > 5000
    assert {r.shard for r in shards.assign_shards(odd_docs).collect()} == {""} and shards.assign_shards(odd_docs.limit(0)).count() == 0


def test_tool_calls_are_linked_ordered_and_checked(spark):
    """A conversation made up for the test; call "b" waits for the later "c", and "e" and "f" for each other."""
    calls = spark.createDataFrame(
        [
            (1, "a", 1, "find", '{"n": 2.50, "text": "x"}'), (1, "b", 2, "find", '{"text": "@c"}'), (1, "c", 3, "find", '{"text": "@a", "z": {"k": 1, "b": 2}}'),
            (1, "d", 4, "find", '{"n": "two"}'), (1, "e", 5, "find", '{"text": "@f"}'), (1, "f", 6, "find", '{"text": "@e"}'), (1, "g", 7, "fly", "{"), (1, "a", 9, "find", "{}"), (None, "a", 1, "find", "{}"),
        ],
        "conv_id bigint, call_id string, position bigint, name string, arguments string",
    )
    results = spark.createDataFrame([(1, "a", "done"), (1, "zz", "lost")], "conv_id bigint, call_id string, content string")
    tools = spark.createDataFrame([("find", "text", "string", True), ("find", "n", "number", False)], "name string, parameter string, type string, required boolean")
    rows = {r.call_id: r for r in tool_calls.link_tool_calls(calls, results, tools).collect()}
    assert (rows["a"].status, rows["a"].n_calls, rows["b"].status, rows["zz"].status) == ("linked", 2, "no result", "no call")
    assert (rows["a"].place, rows["a"].step) < (rows["c"].place, rows["c"].step) < (rows["b"].place, rows["b"].step) < (rows["d"].place, rows["d"].step)
    assert rows["d"].errors == ["missing text", "type of n"] and rows["c"].errors == ["unknown z"] and rows["g"].errors == ["unknown tool"]
    assert "waits for itself" in rows["e"].errors and "waits for itself" in rows["f"].errors
    assert rows["a"].json == '{"arguments":{"n":2.5,"text":"x"},"id":"a","name":"find","result":"done"}'
    assert json.loads(rows["c"].json)["arguments"]["z"] == {"b": 2, "k": 1} and '"z":{"b":2,"k":1}' in rows["c"].json
    assert tool_calls.link_tool_calls(calls.limit(0), results.limit(0), tools).count() == 0


def test_order_of_random_call_graphs(spark):
    """Calls made up for the test: each follows all it uses, unless it leads into a cycle."""
    rng = random.Random(12)
    calls, uses = [], []
    for conv in range(60):
        n = rng.randint(2, 9)
        calls += [(conv, str(i), i) for i in range(n)]
        uses += [(conv, str(i), str(j)) for i in range(n) for j in range(n) if rng.random() < 0.7 / n and (conv % 2 == 0 or (i * 5) % 11 > (j * 5) % 11)]
    uses += [(99, str(i), str(i + 1)) for i in range(5)]
    calls += [(99, str(i), i) for i in range(6)]
    order = tool_calls.dependency_order(spark.createDataFrame(calls, "conv_id bigint, call_id string, position bigint"), spark.createDataFrame(uses, "conv_id bigint, call_id string, used string"))
    got = {(r.conv_id, r.call_id): (r.place, r.step, r.in_cycle) for r in order.collect()}
    assert len(got) == len(calls) == order.count()
    free = set(got)  # peel off what waits only for calls already peeled off
    while ready := {c for c in free if not any((u[0], u[1]) == c and (u[0], u[2]) in free for u in uses)}:
        free -= ready
    assert {c for c, v in got.items() if v[2]} == free and free
    assert all(got[conv, used][:2] < got[conv, call][:2] for conv, call, used in uses if (conv, call) not in free)


def test_plan_of_the_call_order_does_not_grow_with_the_chains(spark, capsys):
    """Calls made up for the test: each uses the next one, so a longer chain takes more rounds."""
    sizes = []
    for n in (3, 9):
        calls = spark.createDataFrame([(1, str(i), i) for i in range(n)], "conv_id bigint, call_id string, position bigint")
        uses = spark.createDataFrame([(1, str(i), str(i + 1)) for i in range(n - 1)], "conv_id bigint, call_id string, used string")
        order = tool_calls.dependency_order(calls, uses)
        assert [r.call_id for r in order.orderBy("place", "step").collect()] == [str(i) for i in reversed(range(n))]
        capsys.readouterr()
        order.explain()
        sizes.append(len(capsys.readouterr().out.splitlines()))
    assert sizes[0] == sizes[1] > 1
