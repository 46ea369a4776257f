"""Articles stay whole whatever surrounds them, and ordinary addresses and paths are no secrets."""

import random

import pytest

from cardflow.llm import page_text, secrets

ARTICLE = "<article><h1{}>Title here</h1><p>" + "word " * 80 + "</p><h2 id='related-work'>Related work</h2><p>End.</p></article>"
TEXT = "Title here " + "word " * 80 + "Related work End."
SCORES = {"article": -3.0, "/article": -3.0, "ul": -3.0, "/ul": -3.0}


@pytest.mark.parametrize("page", [
    f"<div class='site-content has-sidebar'>{ARTICLE.format('')}</div>",
    ARTICLE.format(" class='article-header'"),
    f"<div>{'notice ' * 120}</div>{ARTICLE.format('')}<div>{'more ' * 60}</div>",
    f"<form id='form'>{ARTICLE.format('')}<div class='comments'><article>{'nice ' * 30}</article></div></form>",
    f"<div class='widget'>{ARTICLE.format('')}</div><div class='cookie-notice'>{'cookies ' * 90}</div>",
    ARTICLE.format("").replace("<h1>", "<div class='page-header'><h1>").replace("</h1>", "</h1></div>"),
])
def test_article_is_returned_alone_and_whole(page):
    assert page_text.main_text(f"<html><body>{page}<footer>imprint</footer></body></html>", SCORES) == TEXT


def test_pages_without_marked_up_article():
    words = "word " * 90
    assert page_text.main_text(f"<form><div class='menu'>a b c</div><p>{words}</p></form>", SCORES) == words.strip()
    assert page_text.main_text("<div class='ad'>all of it</div>", SCORES) == "all of it"


WORDS = "release notes user guide project install library python network client server update quick brown report".split()


def harmless_strings():
    """Addresses, paths and names as they stand in documentation."""
    pick = random.Random(11)

    def words(n, joiner):
        return joiner.join(pick.choice(WORDS) for _ in range(n))

    for i in range(25):
        yield f"https://example.org/{words(2, '/')}/{2000 + i}/{words(4, '-')}-{i}"
        yield f"/usr/lib/python3/dist-packages/{words(3, '/')}_{i}"
        yield f"docs/api/v{i % 4}/" + "".join(pick.choice(WORDS).capitalize() for _ in range(4))
        yield f"{words(3, '_')}_{20240101 + i}-{words(2, '-').upper()}.tar"


def test_ordinary_addresses_paths_and_names_are_no_secrets():
    found = {s: secrets.entropy_spans(s) for s in harmless_strings()}
    assert len(found) == 100 and not any(found.values())


def test_random_keys_in_paths_are_still_cut():
    """Made-up keys."""
    pick = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    whole = 0
    for extra in ("", "+/", "-_"):
        for _ in range(200):
            key = "".join(pick.choice(letters + extra) for _ in range(40))
            text = f"https://example.org/hooks/{key}"
            start = len(text) - len(key)
            whole += secrets.entropy_spans(text)[-1:] != [] and any(
                a <= start + 2 and b >= len(text) - 2 for a, b in secrets.entropy_spans(text))
    assert whole >= 570
