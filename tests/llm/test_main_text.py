"""Main text of made-up pages."""

import pytest

from folio.llm.main_text import extract

SENTENCE = "The river rose again, and the old bridge held. "
MENU = "<nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li></ul></nav>"


def page(body):
    return f"<html><head><title>Site</title></head><body>{MENU}{body}<footer>Imprint of the site.</footer></body></html>"


def paragraphs(number, times=6):
    return [f"Part {n}. {SENTENCE * times}".strip() for n in range(number)]


def tagged(name, texts):
    return "".join(f"<{name}>{text}</{name}>" for text in texts)


def test_a_long_block_leaves_the_other_blocks_in():
    texts, quotation = paragraphs(5), (SENTENCE * 85).strip()
    html = page(f"<article><h1>Flood</h1>{tagged('p', texts)}<blockquote>{quotation}</blockquote></article>")
    assert extract(html) == "\n\n".join(["Flood", *texts, quotation])


def test_lists_cells_and_captions_stay():
    texts = paragraphs(5)
    html = page(f"<article><h1>Flood</h1>{tagged('p', texts)}<ul><li>Boats</li><li><a href='/r'>Ropes</a></li></ul>"
                "<table><tr><td>Level</td><td>7 m</td></tr></table>"
                "<figure><img src='b.png'><figcaption>The bridge</figcaption></figure></article>")
    assert extract(html) == "\n\n".join(["Flood", *texts, "Boats", "Ropes", "Level", "7 m", "The bridge"])


def test_a_lead_outside_the_section_stays():
    lead, *texts = paragraphs(10)
    assert extract(page(f"<article><p>{lead}</p><section>{tagged('p', texts)}</section></article>")) == "\n\n".join([lead, *texts])
    assert extract(page(f"<div><p>{lead}</p><div>{tagged('p', texts)}</div></div>")) == "\n\n".join([lead, *texts])


def test_a_title_above_the_text_stays():
    texts = paragraphs(4)
    for html in (f"<article><h1>Flood</h1><div>{tagged('p', texts)}</div></article>",
                 f"<h1>Flood</h1><article>{tagged('p', texts)}</article>",
                 f"<div><h1>Flood</h1><div>{tagged('p', texts)}</div></div>"):
        assert extract(page(html)) == "\n\n".join(["Flood", *texts])


def test_unmarked_menus_stay_out_of_a_page_without_an_article():
    texts, menu = paragraphs(3), "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li></ul>"
    assert extract(page(menu + tagged("p", texts) + menu)) == "\n\n".join(texts)
    assert extract(page(menu + tagged("p", texts) + "<h2>Sources</h2>" + menu)) == "\n\n".join([*texts, "Sources", "Home", "News"])


@pytest.mark.parametrize("attributes", [
    "class='has-sidebar'", "class='overflow-hidden no-ads'", "aria-hidden='false'", "data-state='hidden'",
    "class='widget'", "hidden"])
def test_elements_around_an_article_are_no_side_parts(attributes):
    texts = paragraphs(3)
    for name in ("article", "main"):
        assert extract(page(f"<div {attributes}><{name}>{tagged('p', texts)}</{name}></div>")) == "\n\n".join(texts)


def test_names_of_side_parts_count_as_a_whole():
    texts = paragraphs(3)
    for attributes in ("class='has-sidebar'", "class='search-and-rescue'", "aria-hidden='false'"):
        assert extract(page(f"<div {attributes}>{tagged('p', texts)}</div>")) == "\n\n".join(texts)
    for attributes in ("class='left sidebar'", "id=comments", "role='navigation'", "hidden", "aria-hidden='true'",
                       "style='display: none'"):
        html = page(f"<article>{tagged('p', texts)}<div {attributes}><p>{SENTENCE}</p></div></article>")
        assert extract(html) == "\n\n".join(texts)


def test_comments_marked_as_articles_stay_out():
    texts = paragraphs(3)
    comments = f"<div class='comments'><article><p>{SENTENCE}</p></article></div>"
    assert extract(page(f"<article>{tagged('p', texts)}</article>{comments}")) == "\n\n".join(texts)


@pytest.mark.parametrize("tag", [
    "<svg width='9' />", "<svg/>", "<iframe src='/a'>", "<iframe src='/a'/>", "<object data='/a'>", "<video src=/a/b>",
    "<select name='s'>", "<canvas>", "<div class='ad'/>", "<span class='ad'>", "<script src='/a.js'/>", "<textarea>"])
def test_open_and_self_closed_elements_hide_no_text(tag):
    """Deliberately broken markup."""
    first, *texts = paragraphs(4)
    name = tag[1:].split()[0].strip("/>")
    for later in ("", f"<{name}>x</{name}>" if name not in ("div", "span") else ""):
        html = page(f"<article><p>{first}</p>{tag}{tagged('p', texts)}{later}</article>")
        assert extract(html) == "\n\n".join([first, *texts])


def test_embedded_elements_and_code_are_no_text():
    first, *texts = paragraphs(3)
    for part in ("<svg><g><svg><text>Icon</text></svg></g><text>Icon</text></svg>", "<script src=/a/>var a = '<p>b</p>';</script>",
                 "<select><option>One<option>Two</select>", "<span hidden>No <span>text</span> here</span>"):
        assert extract(page(f"<article><p>{first}</p>{part}{tagged('p', texts)}</article>")) == "\n\n".join([first, *texts])
    assert extract(page(f"<article><p>{first}</p><script>var a = 1;")) == first


@pytest.mark.parametrize("name", [
    "comments-section", "comment-body", "user-comments", "sidebar-right", "cookie-bar", "ad-wrapper", "related-content",
    "share-bar", "newsletter_box", "widget"])
def test_named_parts_inside_an_article_stay_out(name):
    texts = paragraphs(4)
    html = page(f"<article>{tagged('p', texts)}<div class='{name}'><p>{SENTENCE}</p></div></article>")
    assert extract(html) == "\n\n".join(texts)


def test_a_form_around_the_page_hides_nothing():
    texts, field = paragraphs(4), "<form><label>Your name</label><input></form>"
    for start, end in (("<form action='/'>", "</form>"), ("<div class='widget'>", "</div>")):
        html = f"<html><body>{start}{MENU}<div><h1>Flood</h1>{tagged('p', texts)}</div><footer>Imprint</footer>{end}</body></html>"
        assert extract(html) == "\n\n".join(["Flood", *texts])
    assert extract(page(f"<div>{tagged('p', texts)}{field}</div>")) == "\n\n".join(texts)


def test_long_comments_never_replace_the_text():
    texts = paragraphs(2)
    html = page(f"<div>{tagged('p', texts)}</div><div id='comments'>{tagged('p', paragraphs(30))}</div>")
    assert extract(html) == "\n\n".join(texts)


def test_empty_comments_end_at_once():
    texts = paragraphs(3)
    for mark in ("<!-->", "<!--->", "<!-- a > b -->", "<!---->", "<!-- a --!>"):
        assert extract(page(f"<article>{mark}{tagged('p', texts)}</article>")) == "\n\n".join(texts)


def test_teasers_marked_as_articles_stay_out():
    texts, teaser = paragraphs(5), f"<article><h3>More</h3><p>{SENTENCE}</p></article>"
    for html in (f"<article>{tagged('p', texts)}</article>{teaser * 3}", f"<main><article>{tagged('p', texts)}</article>{teaser}</main>"):
        assert extract(page(html)) == "\n\n".join(texts)
    both = f"<article>{tagged('p', texts[:2])}</article><article>{tagged('p', texts[2:])}</article>"
    assert extract(page(both)) == "\n\n".join(texts)
