"""Main text of pages that the labelled table does not hold. All pages are made up."""

import pytest

from sitefeatures.llm import html

BODY = "<p>The mill ground barley for four villages until the stream was led away to fill the new canal.</p>"
TEXT = "The mill ground barley for four villages until the stream was led away to fill the new canal."
CHATTER = "<p>My grandfather worked there as a boy and never forgot the noise of the great wheel.</p>"


def text(page):
    return html.main_text(page, html.default_tree())


@pytest.mark.parametrize("name", ["responses", "disqus_thread", "comments", "reader-talk", "box7"])
def test_comments_after_an_article_go(name):
    assert text(f"<article>{BODY}{BODY}</article><div id='{name}'>{CHATTER}</div>") == f"{TEXT} {TEXT}"


@pytest.mark.parametrize("name", ["responses", "disqus_thread", "comment-list"])
def test_comments_inside_an_article_go(name):
    assert text(f"<article>{BODY}<section class='{name}'>{CHATTER}</section></article>") == TEXT


@pytest.mark.parametrize("name", ["alert", "gdpr-bar", "cookie-notice", "strip"])
def test_notices_go(name):
    assert text(f"<div class='{name}'><p>We store small files on your device to see which pages are read.</p></div>"
                f"<main>{BODY}{BODY}</main>") == f"{TEXT} {TEXT}"


def test_paragraphs_that_are_links_stay():
    linked = "A full account of the mill, with its plans and the names of all its keepers, is kept in the town hall"
    assert text(f"<article>{BODY}<p><a href='/a'>{linked}</a></p>{BODY}</article>") == f"{TEXT} {linked} {TEXT}"


def test_pages_without_an_article_keep_their_text():
    assert text(f"<body><div><a href='/'>Start</a> <a href='/b'>News</a></div><div>{BODY}{BODY}</div></body>") == f"{TEXT} {TEXT}"
    assert text(None) == text("") == text("<p> </p>") == ""
