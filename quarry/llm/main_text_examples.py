"""Labelled pages from which the main-text model is trained.

All pages are made up.  ``main-text`` says whether an element and what it holds are
main text (1) or not (0).
"""

_SENTENCE = "The river rose in the night and by morning the lower fields were under water. "
_LONG, _SHORT = _SENTENCE * 5, "Water on the fields"

_MENU = '<ul><li><a href="/a">News</a></li><li><a href="/b">Weather</a></li><li><a href="/c">Sport</a></li></ul>'
_BODY = (f"<h1>{_SHORT}</h1><p>{_LONG}</p><p>{_SENTENCE}</p><h2>Later</h2><p>Yes.</p><p>{_LONG}</p>"
         f"<ul><li>{_SENTENCE}</li><li>Boats</li></ul><blockquote><p>{_SENTENCE}</p></blockquote>"
         f"<table><tr><td>Depth</td><td>2 m</td></tr></table><pre>{_SENTENCE}</pre><figure><figcaption>"
         f"{_SHORT}</figcaption></figure><section><h3>Why</h3><p>{_SENTENCE}</p></section><div>{_LONG}</div>")
_PLAIN = f"<h1>{_SHORT}</h1><p>{_SENTENCE}</p><p>{_LONG}</p><p>{_SHORT}</p>"

#: What surrounds main text: element, names it goes by, and what it holds.
_AROUND = (
    ("nav", "", _MENU), ("nav", "main-nav", _MENU), ("div", "menu", _MENU), ("div", "navigation navbar", _MENU),
    ("header", "", f"<h2>The Daily Field</h2>{_MENU}"), ("div", "header top masthead", "<p>The Daily Field</p>"),
    ("footer", "", "&copy; The Daily Field"), ("footer", "site-footer", f"<p>{_SENTENCE}</p>{_MENU}"),
    ("div", "footer copyright", f"<p>{_SENTENCE}</p>"), ("aside", "", f"<h3>More</h3><p>{_SENTENCE}</p>"),
    ("aside", "sidebar", f"<p>{_LONG}</p>"), ("div", "sidebar widget", f"<h3>Most read</h3>{_MENU}"),
    ("div", "ad", _SENTENCE), ("div", "ads advert advertisement", f"<p>{_SENTENCE}</p>"),
    ("div", "sponsor sponsored promo banner", f"<p>{_LONG}</p>"), ("section", "ad-slot", f"<p>{_SENTENCE}</p>"),
    ("div", "cookie notice consent", f"<p>{_SENTENCE}</p>"), ("div", "cookie-banner gdpr", f"<p>{_LONG}</p>"),
    ("div", "notice alert popup modal", f"<p>{_SENTENCE}</p>"), ("form", "", "<p>Search the site</p><button>Go</button>"),
    ("form", "newsletter subscribe signup", f"<p>{_SENTENCE}</p><input type=text>"),
    ("div", "newsletter subscribe", f"<p>{_SENTENCE}</p>"), ("div", "login search", "<form><p>Name</p></form>"),
    ("section", "comments", f"<h3>Comments</h3><div class=comment><p>{_LONG}</p></div><p>{_SENTENCE}</p>"),
    ("div", "comments comment-list", f"<ol><li class=comment><p>{_LONG}</p></li></ol>"),
    ("div", "comment reply responses disqus", f"<p>{_LONG}</p><p>{_SENTENCE}</p>"),
    ("div", "related recommended", f"<h3>Read on</h3>{_MENU}"), ("div", "share social", _MENU),
    ("div", "breadcrumb breadcrumbs", _MENU), ("ul", "pagination tags", "<li><a href=/2>2</a></li>"),
)

#: What holds main text.
_HOLDERS = (
    ("article", ""), ("main", ""), ("article", "post"), ("article", ""), ("div", "content"), ("div", "article-body"),
    ("div", "content"), ("div", "post-content main-content"), ("div", "post entry-content"), ("section", "story text"), ("div", "main"), ("div", "page-content body"), ("div", ""),
)


def _element(tag: str, names: str, inside: str, label: int) -> str:
    return f'<{tag} class="{names}" main-text="{label}">{inside}</{tag}>'


def _page(turn: int) -> str:
    """Every page has one holder, three neighbours around it and every other page one inside it."""
    tag, names = _HOLDERS[turn % len(_HOLDERS)]
    before, after, last, within = (
        _element(*_AROUND[(turn * step + shift) % len(_AROUND)], 0)
        for step, shift in ((1, 0), (7, 3), (11, 8), (13, 5)))
    text = (_PLAIN, _BODY, _PLAIN + within + f"<p>{_SENTENCE}</p>", _BODY + within + f"<p>{_SENTENCE}</p>")[turn % 4]
    return (f"<html><head><title>x</title></head><body>{before}"
            f"{_element(tag, names, text, 1)}{after}{last}</body></html>")


PAGES = tuple(_page(turn) for turn in range(3 * len(_AROUND)))
