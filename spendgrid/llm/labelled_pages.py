"""Made-up web pages in which the elements that hold the article are marked.

They teach the text extractor which surroundings an article has.  Layouts,
element names and texts vary at random; every part of a page that isn't the
article occurs both around it and inside it.
"""

from __future__ import annotations

import random

#: Attribute values that pages use for each part, as class or id.
NAMES = {
    "article": "article content post entry story body text main blog-post entry-content article-body main-content page-content",
    "menu": "nav menu navbar navigation topnav breadcrumb breadcrumbs links tabs pagination pager",
    "header": "header masthead logo site-title topbar brand head",
    "sidebar": "sidebar aside widget related recommended rail more-stories popular trending tags side",
    "advert": "ad ads advert advertisement sponsor sponsored banner promo promotion adbox",
    "notice": "notice cookie cookies consent gdpr alert popup modal warning message disclaimer paywall",
    "form": "form newsletter subscribe signup search login contact survey poll",
    "comments": "comments comment discussion replies reply respond disqus responses reviews",
    "footer": "footer copyright legal bottom colophon imprint credits",
    "share": "share social sharing follow tools buttons",
}
#: Elements made for a part; a div with a telling name is always possible.
ELEMENTS = {"article": ["article", "main", "section"], "menu": ["nav"], "header": ["header"], "sidebar": ["aside"], "form": ["form"], "footer": ["footer"]}


def _word(rng: random.Random) -> str:
    return "".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4)))


def _words(rng: random.Random, low: int, high: int) -> str:
    return " ".join(_word(rng) for _ in range(rng.randint(low, high)))


def _sentences(rng: random.Random, most: int) -> str:
    return " ".join(_words(rng, 1, 14).capitalize() + rng.choice("...?!") for _ in range(rng.randint(1, most)))


def _open(rng: random.Random, part: str, extra: str = "") -> tuple[str, str]:
    """Start and end tag of an element for ``part``, named by its tag, its class or id, or both."""
    tag = rng.choice(ELEMENTS.get(part, ["div"]) + ["div", "section"])
    named = tag in ("div", "section") or rng.random() < 0.4
    name = f' {rng.choice(["class", "id"])}="{rng.choice(NAMES[part].split())}"' if named else ""
    return f"<{tag}{name}{extra}>", f"</{tag}>"


def _part(rng: random.Random, part: str) -> str:
    """Something that isn't the article."""
    start, end = _open(rng, part)
    link = lambda: f'<a href="/x">{_words(rng, 1, 4)}</a>'
    if part in ("menu", "share") or part == "sidebar" and rng.random() < 0.6:
        inner = "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(rng.randint(2, 7))) + "</ul>"
    elif part == "form":
        inner = f"<label>{_words(rng, 1, 5)}</label><input><button>{_words(rng, 1, 2)}</button>" + rng.choice(["", f"<p>{_sentences(rng, 2)}</p>"])
    elif part == "comments":
        inner = "".join(f"<div><b>{_word(rng)}</b><p>{_sentences(rng, 4)}</p></div>" for _ in range(rng.randint(1, 5)))
    elif part == "footer":
        inner = rng.choice(["&copy; ", "", "<p>"]) + _sentences(rng, 2)
    else:
        inner = rng.choice(["{}", "<p>{}</p>", "<h3>x</h3><p>{}</p>"]).format(_sentences(rng, 3))
    return start + inner + end


def _article(rng: random.Random) -> str:
    start, end = _open(rng, "article", " data-article")
    if rng.random() < 0.1:
        start, end = "<div data-article>", "</div>"
    title = f"<h1>{_words(rng, 1, 12)}</h1>"
    parts = [f"<header>{title}</header>" if rng.random() < 0.2 else title]
    for _ in range(rng.randint(1, 12)):
        kind = rng.random()
        text = _sentences(rng, 6)
        if kind < 0.08:
            parts.append(f"<h2>{_words(rng, 1, 6)}</h2>")
        elif kind < 0.14:
            parts.append("<ul>" + "".join(f"<li>{_sentences(rng, 1)}</li>" for _ in range(rng.randint(2, 5))) + "</ul>")
        elif kind < 0.18:
            parts.append(f"<blockquote>{text}</blockquote>")
        elif kind < 0.22:
            parts.append(f"<table><tr><td>{_word(rng)}</td><td>{_words(rng, 1, 3)}</td></tr></table>")
        elif kind < 0.34:
            parts.append(f"<!--x--><aside data-other>{_sentences(rng, 2)}</aside>" if rng.random() < 0.2 else
                         _part(rng, rng.choice(["advert", "share", "sidebar", "form", "notice", "comments"])).replace(">", " data-other>", 1))
        else:
            parts.append(f'<p>{text}{rng.choice(["", "", f" <a href=x>{_words(rng, 1, 3)}</a>."])}</p>')
    return start + "".join(parts) + end


def labelled_pages(count: int = 500, seed: int = 1) -> list[str]:
    """Pages whose articles have the attribute ``data-article`` and foreign parts in them ``data-other``."""
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        before = [_part(rng, p) for p in ("header", "menu", "notice", "advert", "form", "sidebar") if rng.random() < 0.5]
        after = [_part(rng, p) for p in ("share", "comments", "sidebar", "advert", "form", "menu", "notice", "footer") if rng.random() < 0.5]
        rng.shuffle(before)
        pages.append("<html><body>" + "".join(before) + _article(rng) + "".join(after) + "</body></html>")
    return pages
