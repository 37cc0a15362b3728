"""Main text of made-up pages whose names mislead or say nothing."""

from transitwx.llm.page_text import main_text, names_aside

BODY = [f"Sentence {i} of the article, which is long enough, ends here." for i in range(6)]


def article(*parts):
    return "<html><body><article><h1>Head</h1>" + "".join(parts) + "</article></body></html>"


def test_parts_of_names_do_not_hide_article_text():
    parts = [
        '<h2 id="related-work">Related work</h2>', f'<p class="ad-hoc">{BODY[0]}</p>', f'<section id="social-history"><p>{BODY[1]}</p></section>',
        f'<p>{BODY[2]}</p>', f'<div class="x related-posts"><p>{BODY[3]}</p></div>', f'<div class="site-footer">{BODY[4]}</div>',
    ]
    assert main_text(article(*parts)).split("\n\n") == ["Head", "Related work", *BODY[:3]]
    assert names_aside("wide cookie-notice") and names_aside("adverts") and not names_aside("add-on") and not names_aside("")


def test_path_scores_find_link_lists_without_names():
    links = "".join(f'<li><a href="/{i}">Page {i}</a></li>' for i in range(8))
    text = "".join(f"<p>{b}</p>" for b in BODY)
    page = f"<html><body><div><div>{text}</div><div><ul>{links}</ul></div><ul><li>Short item</li></ul></div></body></html>"
    assert main_text(page).split("\n\n") == [*BODY, "Short item"]
    # With a threshold of zero every path holds content.
    assert "Page 3" in main_text(page, threshold=0)


def test_links_inside_sentences_and_headings_stay():
    linked = [f'<p>{b} <a href="#">More of it, at length, in the other article.</a></p>' for b in BODY]
    page = article('<div><h2><a href="#">Linked heading</a></h2></div>', *linked)
    assert main_text(page).split("\n\n") == ["Head", "Linked heading", *[f"{b} More of it, at length, in the other article." for b in BODY]]
