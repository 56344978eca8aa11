"""Layout of tables, numbered lists and very deep pages; all pages are made up for the tests."""

import time

import pytest

from airlens.llm.html_text import page_text


@pytest.mark.parametrize("page, text", [
    ("<table><tr><th rowspan=2>north<td>1<td>2<tr><td>3<td>4</table>", "north  1  2\n       3  4"),
    ("<table><tr><td>a<td rowspan=0>b<td>c<tr><td>d<td>e<tr><td>f<td>g</table>", "a  b  c\nd     e\nf     g"),
    ("<table><tr><td colspan=2>one wide cell<td>z<tr><td>a<td>b<td>c</table>", "one wide cell  z\na  b           c"),
    ("<table><tr><td colspan=x rowspan=-3>a<td>b<tr><td>c<td>d</table>", "a  b\nc  d"),
    ("<table><tr><td rowspan=2><td>a<tr><td>b</table>", "  a\n  b"),
])
def test_cells_stand_in_their_columns(page, text):
    assert page_text(page) == text


@pytest.mark.parametrize("page, text", [
    ("<ol start=5><li>a<li>b</ol>", "5. a\n6. b"),
    ("<ol><li>a<li value=' 9th'>b<li hidden>c<li>d</ol>", "1. a\n9. b\n10. d"),
    ("<ol start=zero><li><li>b</ol>", "2. b"),
])
def test_numbered_lists(page, text):
    assert page_text(page) == text


@pytest.mark.parametrize("tag", ["<div>", "<b>", "<p><i>", "<span><div>"])
def test_deep_pages_take_time_in_proportion(tag):
    def seconds(n):
        start = time.process_time()
        assert page_text(tag * n + "end") == "end"
        return time.process_time() - start

    seconds(100)
    assert seconds(40_000) < 40 * seconds(4_000) + 0.5


def test_very_long_text():
    words = "word " * 400_000
    assert page_text(f"<p>{words}</p>") == words.strip()
