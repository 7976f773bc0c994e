"""Archives, page texts and vector searches against plain versions, on rows made up for the tests."""

import base64
import hashlib
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.llm.html import extract_text, main_text, parse
from barwise.llm.topk import top_inner_products
from barwise.llm.vectors import near_duplicate_vectors
from barwise.llm.warc import header_field, original_records, read_archive, write_archive

PAGES = "page_id long, url string, html string, digest string"


def test_archive_stores_payloads_once_and_restores_records(spark, tmp_path):
    rows = [(3, "http://a/3", "<p>é</p>", "x"), (1, "http://a/1", "<p>é</p>", "x"), (2, None, None, "x"), (5, "http://a/\r\n5", "", "x"), (None, "u", "", "x"), (1, "http://a/1", "<p>é</p>", "x")]
    folder = str(tmp_path / "archive")
    write_archive(spark.createDataFrame(rows, PAGES), folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == 2
    archive = read_archive(spark, folder)
    found = archive.select(*(header_field(f"WARC-{name}").alias(name[:4]) for name in ("Record-ID", "Type", "Refers-To")), "payload_bytes", "payload_digest").collect()
    page = "<urn:page:{}>".format
    assert sorted((r[0], r[1], r[2] or "") for r in found) == [
        (page(1), "response", ""), (page(1), "revisit", page(1)), (page(2), "response", ""), (page(3), "revisit", page(1)), (page(5), "revisit", page(2)), (page("none"), "response", ""),
    ]
    assert {(r.payload_bytes, r.payload_digest) for r in found} == {(len(b), base64.b32encode(hashlib.sha1(b).digest()).decode()) for b in (b"", "<p>é</p>".encode())}
    for record, in original_records(archive).collect():
        head, block = bytes(record).split(b"\r\n\r\n", 1)
        length = int(dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])[b"Content-Length"])
        assert len(block) == length + 4 and block.endswith(b"\r\n\r\n")

    plain = str(tmp_path / "plain")
    write_archive(spark.createDataFrame(rows, PAGES), plain, least=1)
    types = read_archive(spark, plain).where("payload_bytes = 0").select(header_field("WARC-Type")).distinct().collect()
    assert [r[0] for r in types] == ["response"]
    spark.createDataFrame([("0" * 64, bytearray(b"changed"))], "digest string, payload binary").write.mode("append").parquet(f"{plain}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, plain).count()


def page(i: int, body: str) -> str:
    """A page made up for the tests, with a site's usual parts around the article."""
    return (
        f'<!DOCTYPE html><html class="ads"><head><title>T{i}</title><script>var a="</p><article>no</article>";</script></head><body><header>Site</header>'
        f'<nav><a href="/">Home</a></nav><div id="cookie-notice">Accept</div><div>Best shop in town</div>{body}<aside>More</aside>'
        f'<form>Name <input name="q"></form><section class="comments"><p>First!</p></section><footer>&copy; {i}</footer>'
    )


def test_page_text_is_the_article(spark):
    article = "<article><header><h1>Title &amp; more</h1></header><p>One<b>two</b>\n three<br>four<p>Licence text<ul><li>a<li>b</ul><div class='share'>Share</div><!-- <p>no</p> --></article>"
    own = lambda i: article.replace("One", f"One{i}").replace("more", f"more {i}").replace("<li>a", f"<li>a{i}")
    rows = [(i, f"https://Shop.example:80/{i}", page(i, own(i)), "x") for i in range(8)]
    # Without an article element only the recurring part tells the site's text from the page's own.
    rows += [(i, f"https://shop.example/{i}", page(i, f"<div>Own text {i}</div>"), "x") for i in range(8, 16)]
    rows += [(20, None, None, "x"), (21, "https://other.example/", "", "x"), (22, "broken", "5 < 6 &lt; 7 &#233; <b unclosed", "x"), (22, "broken", "<p>" * 3000 + "deep", "x")]
    found = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    for i in range(8):
        assert found[i].text == f"Title & more {i} One{i}two three four Licence text a{i} b"
        assert found[i].n_chars == len(found[i].text)
    assert all(found[i].text == f"Own text {i}" for i in range(8, 16))
    assert found[20].text == found[21].text == "" and found[20].n_chars == 0
    assert extract_text(spark.createDataFrame([], PAGES)).count() == 0


def test_templates_of_a_small_section_go_from_a_large_host(spark):
    # Pages made up for the test: the menu and the notice are on 6 of 100 pages, and so is a cell of the pages' own tables.
    menu = "<ul><li><a href='/a'>Garden</a><li>Tools</ul><p>Closed on Sundays</p>"
    rows = [(i, f"https://large.example/{i}", f"<body>{menu if i < 6 else ''}<table><tr><td>Own {i}<td>{'red' if i < 6 else i}</table>", "x") for i in range(100)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame([*rows, rows[0]], PAGES)).collect()}
    assert found == {i: f"Own {i} {'red' if i < 6 else i}" for i in range(100)}


@pytest.mark.parametrize("size", [20, 100])
def test_repeated_sentences_are_no_templates_on_small_or_large_hosts(spark, size):
    # A made-up forum: six threads share an answer and a heading, and every page has the site's own parts.
    site = "<div><a href='/'>Forum</a> <a href='/new'>New</a></div><div>Be kind to others</div>{}<div>All times are local</div><footer>Contact</footer>"
    answer = lambda i: "<h2>Solved</h2><div class='post'><p>Yes, that works.</p></div>" if i < 6 else f"<div class='post'><p>Try {i}</p></div>"
    rows = [(i, f"https://forum.example/{i}", site.format(f"<div class='post'><p>Question {i}</p></div>{answer(i)}"), "x") for i in range(size)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {i: f"Question {i} " + ("Solved Yes, that works." if i < 6 else f"Try {i}") for i in range(size)}


def test_names_that_hold_a_label_keep_article_text():
    read = lambda source: main_text(parse(source), set())
    own = "<p class='share-price'>Price</p><section id='related-work'>Work</section><div class='ad-hoc networks'>Nets</div>"
    assert read(f"<article>{own}<div class='share-buttons'>Share</div><div class='post-comments'>First!</div><div class='x ad'>Buy</div></article>") == "Price Work Nets"
    assert read("<p class='share-price'>Price</p><p class='ad'>Buy</p>") == "Price"


BROKEN = ["<a ", "<a b=\"", "<a b='x\" ", "<b>", "<nav>", "<div>x", "</p><b>", "<!", "<script ", "<form><nav>", "<ul><li>x", "<article>", "<!--", "<p><table><b><h2>x</h2>"]


@pytest.mark.parametrize("part", BROKEN)
def test_broken_pages_take_time_in_line_with_their_length(part):
    def seconds(times: int) -> float:
        start = time.process_time()
        main_text(parse(part * times), set())
        return time.process_time() - start

    assert seconds(40_000) < 0.2 + 8 * max(seconds(10_000), seconds(10_000))


@pytest.mark.parametrize(
    "frame",
    [
        "<form id='aspnetForm'><nav>Menu</nav>{}</form>", "<div class='content-sidebar-wrap'>{}<div class='sidebar'>Side</div></div>", "<div class='site has-sidebar'>{}</div>",
        "<div class='promo-2024'>{}<aside><article>Teaser</article></aside></div>", "<div class='related'><article>Teaser</article></div>{}", "<head><title>T</title><body>{}",
    ],
)
def test_a_frame_does_not_hide_the_article(frame):
    read = lambda source: main_text(parse(frame.format(source)), set())
    assert read("<article>Own<div class='share'>Share</div> text</article>") == "Own text"
    assert read("<main class='no-sidebar'>Own text<form>Name</form></main>") == "Own text"
    assert read("<article class='post tag-cookies'>Own text</article><ol class='comments'><li><article>First!</article></ol>") == "Own text"


def test_comments_are_not_the_article_of_an_unmarked_page():
    assert main_text(parse("<div>Own text of the page</div><div id='comments'><article>First!</article></div>"), set()) == "Own text of the page"


def test_odd_markup_is_read_to_the_end():
    read = lambda source: main_text(parse(source), set())
    assert read("<p>a</div></p>b<table><tr><td>c<td>d</table>") == "a b c d"
    assert read("x <a title='1 > 0'>y</a><!-- open") == "x y"
    assert read("<div>" * 2000 + "z") == "z"


def odd_vectors(make: np.random.Generator, size: int) -> list[tuple]:
    """Vectors that take no part, ties and repeats."""
    one = make.normal(size=size).tolist()
    return [(9001, 1, None), (9002, 1, [None] + one[1:]), (9003, 1, [float("nan")] + one[1:]), (9004, 1, [float("inf")] + one[1:]), (9005, 1, [0.0] * size), (9050, None, one), (9006, 1, one), (9007, 1, one), (9007, 1, one)]


def test_top_products_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr("barwise.llm.topk.SHARD", 300)
    monkeypatch.setattr("barwise.llm.topk.QUERIES", 10)
    make = np.random.default_rng(1)
    rows = [(i, 0, v) for i, v in enumerate((make.normal(size=(1500, 8)) * 0.05).tolist())] + odd_vectors(make, 8)
    found: dict[int, list] = {}
    for r in top_inner_products(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>"), F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    good = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, _, v in rows if v and None not in v and np.isfinite(v).all()}
    ids, vectors = np.array(list(good)), np.array(list(good.values()))
    assert set(found) == {i for i in good if i % 50 == 0}
    for query, rows in found.items():
        score = vectors @ good[query]
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != query][:5]
        assert rows == [(n + 1, ids[i], int(score[i])) for n, i in enumerate(order)]
    assert top_inner_products(spark.createDataFrame(rows_of_two(), "vec_id long, embedding array<double>"), F.lit(True)).count() == 2


def rows_of_two() -> list[tuple]:
    return [(1, [1.0, 2.0]), (2, [0.5, 1.0]), (3, [1.0])]


def test_near_vectors_equal_a_search_over_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("barwise.llm.vectors.BLOCK", 16)
    monkeypatch.setattr("barwise.llm.vectors.FANOUT", 3)
    make = np.random.default_rng(2)
    centres = make.normal(size=(30, 6))
    vectors = centres[make.integers(30, size=500)] + make.normal(size=(500, 6)) * make.choice([0.02, 0.2], (500, 1))
    rows = [(1000 - i, i % 3, v) for i, v in enumerate(vectors.tolist())] + odd_vectors(make, 6)
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")).collect()
    assert len(found) == len(rows)
    good = [(i, label, np.array(v, np.float32).astype(float)) for i, label, v in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.array([v / np.linalg.norm(v) for _, _, v in good])
    labels, ids = (np.array([g[k] for g in good]) for k in (1, 0))
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    root = ids.copy()
    for _ in range(len(ids)):
        root = np.where(near, root, 1 << 60).min(axis=1)
    want = sorted(zip(ids.tolist(), (near.sum(axis=1) - 1).tolist(), root.tolist()))
    alone = {i for i, *_ in rows} - set(ids.tolist())
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found if r.vec_id not in alone) == want
    assert all((r.n_links, r.component_id, r.kept) == (0, r.vec_id, True) for r in found if r.vec_id in alone)
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).count() == 0
