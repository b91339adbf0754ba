"""Main text of made-up pages, with and without an article."""

import pytest

from shelfwise.llm.html_text import extract_main_text, main_text, marks_furniture


def test_short_paragraphs_in_their_own_elements_stay():
    long, short, last = "Long text. " * 55, "A short paragraph. " * 8, "End."
    page = (f"<body><div><div><p>{long}</p></div></div><div><div><p>{short}</p></div></div>"
            f"<div><div><div><p>{last}</p></div></div></div>")
    assert main_text(page) == "\n\n".join(t.strip() for t in (long, short, last))


def test_menus_go_and_links_inside_the_text_stay():
    menu = "<ul>" + "".join(f"<li><a href=x>Page {i}</a></li>" for i in range(5)) + "</ul>"
    bar = "<div><a href=x>Home</a> | <a href=x>About</a></div>"
    page = (f"<body>{bar}{menu}<p>One</p><h2><a href=x>Linked heading</a></h2>"
            f"<p>Two <a href=x>and\n        more</a></p>{menu}<p>Three</p>{menu}")
    assert main_text(page) == "One\n\nLinked heading\n\nTwo and more\n\nThree"


def test_notices_site_names_and_copyright_lines_go():
    page = ("<body><div>We use cookies to improve your experience.</div><div>My Site</div>"
            "<div><a href=x>Home</a></div><h1>Title</h1><div>By A. Writer</div><p>Short.</p>"
            "<p>We baked cookies.</p><div>© 2024 My Site. All rights reserved.</div>")
    assert main_text(page) == "Title\n\nBy A. Writer\n\nShort.\n\nWe baked cookies."


def test_only_the_main_article_stays():
    menu = "<ul>" + "<li><a href=x>More</a></li>" * 4 + "</ul>"
    page = ("<body><p>Outside.</p><main><article><h1>Title</h1><p>The first paragraph is long enough.</p>"
            "<p class='share-price'>Up.</p><div class='related work'>Others agree.</div>"
            f"<p><a href=x>A linked sentence.</a></p>{menu}<article class='comment'><p>First!</p></article>"
            "</article><article><h2>Teaser</h2><p>Read on.</p></article></main>")
    assert main_text(page) == ("Title\n\nThe first paragraph is long enough.\n\nUp.\n\nOthers agree."
                               "\n\nA linked sentence.")


def test_equal_articles_stay_together():
    posts = [f"Post number {i} says this." for i in range(4)]
    assert main_text("<main>" + "".join(f"<article><p>{p}</p></article>" for p in posts)
                     + "</main>") == "\n\n".join(posts)


@pytest.mark.parametrize("end, text", [
    ("if a <b then stop", "if a <b then stop"), ("cut <a href='x", "cut"), ("cut </p", "cut"),
    ("a &lt; b &amp; c", "a < b & c"), ("", "")])
def test_the_end_of_a_page(end, text):
    assert main_text(f"<article><p>{end}") == text


@pytest.mark.parametrize("value, furniture", [
    ("ad", True), ("ad-slot x7", True), ("comment even", True), ("share buttons", True), ("cookie_banner", True),
    ("share-price", False), ("related work", False), ("page-with-sidebar", False), ("main-content", False)])
def test_classes_that_name_furniture(value, furniture):
    assert marks_furniture(value) == furniture


def test_no_pages(spark):
    pages = spark.createDataFrame([(1, None, None, "x")], "page_id long, url string, html string, text string")
    assert [tuple(r) for r in extract_main_text(pages).collect()] == [(1, None, "", 0)]
    assert extract_main_text(pages.limit(0)).count() == 0
