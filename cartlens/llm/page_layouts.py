"""Made-up web pages with known main text, to train the block labeller on.

Pages vary in structure, naming and length.  Their words are random syllables,
but for phrases that menus, notices and forms really use.
"""

from __future__ import annotations

import numpy as np

_MAIN = (
    "article", "article", "article", "main", "main article", "div.content", "div.article-body", "div.post", "div.entry-content",
    "section.story", "div#main-content", "div.text", "article.post", "div#content div.body", "div.page div.article",
)
_NOISE = {
    "nav": ("nav", "nav", "nav", "ul.menu", "div.navigation", "div#nav", "nav.breadcrumb", "div.breadcrumbs", "div.toc", "header nav"),
    "head": ("header", "header", "header", "div.header", "div#top", "header.site-header", "div.masthead"),
    "foot": ("footer", "footer", "footer", "div.footer", "div#footer", "footer.site-footer", "div.copyright"),
    "side": ("aside", "aside", "aside", "div.sidebar", "div#sidebar", "aside.related", "div.widget", "div.related", "section.recommended", "div.tags"),
    "ad": ("div.ad", "div.ad", "div.ad", "div.ads", "div.advert", "div.sponsored", "aside.ad", "div.promo", "div.banner", "div#ad"),
    "note": ("div.cookie", "div.notice", "div.cookie-banner", "div.consent", "div.alert", "div.popup", "div.newsletter"),
    "form": ("form", "form.search", "form.subscribe", "div.login form", "form.contact"),
    "talk": ("div.comments", "section#comments", "div.comment-list", "div.discussion", "ol.comments", "div.replies"),
}
_PHRASES = {
    "nav": ("Home", "About us", "Contact", "Products", "News", "Next page", "Back to top"),
    "head": ("Welcome", "Menu", "Log in", "Search", "Skip to content"),
    "foot": ("© 2024 All rights reserved", "Privacy policy", "Terms of use", "Imprint", "Powered by"),
    "side": ("Related articles", "Most read", "Tags", "Follow us", "Share this", "Latest posts"),
    "ad": ("Advertisement", "Buy now", "Special offer", "Sponsored", "Save 20% today"),
    "note": ("We use cookies to improve this site", "Accept all", "Subscribe to our newsletter", "Your browser is out of date"),
    "form": ("Your name", "Your e-mail", "Submit", "Search", "Sign up", "Password"),
    "talk": ("Reply", "Posted by", "Leave a comment", "3 comments", "Great article, thanks"),
}
_SYLLABLES = "the an er on in re ti es or te de la que ung ción ment eau sch ver ra mi to lo ne si ka ".split()


def _words(rng: np.random.Generator, least: int, most: int) -> str:
    words = ["".join(rng.choice(_SYLLABLES, rng.integers(1, 4))) for _ in range(rng.integers(least, most + 1))]
    return " ".join(words).capitalize() + rng.choice([".", "", ".", "!"])


def _path(path: str) -> list[str]:
    """``div.post`` as the tokens tag ``div`` and name ``post``."""
    return [token for part in path.split() for token in part.replace("-", ".").replace("#", ".").split(".")]


def made_up_page(rng: np.random.Generator) -> list[tuple[list[str], str, float, bool]]:
    """Blocks in page order: tokens of the tag path, text, share of linked text, whether it is main text."""
    blocks: list[tuple[list[str], str, float, bool]] = []
    outer = [["div", "wrapper"], ["div", "container"], ["div"], [], [], []][rng.integers(6)]

    def noise(kind: str, inside: list[str]) -> None:
        path = inside + _path(str(rng.choice(_NOISE[kind])))
        for _ in range(rng.integers(1, 8 if kind in ("nav", "talk", "side") else 4)):
            text = str(rng.choice(_PHRASES[kind])) if rng.random() < 0.5 else _words(rng, 1, 30 if kind in ("talk", "ad", "foot") else 8)
            linked = kind in ("nav", "side") and rng.random() < 0.8
            blocks.append((path + [["li"], ["p"], [], ["div"], ["ul", "li"]][rng.integers(5)], text, float(linked), False))

    for kind in ("note", "head", "nav", "ad", "side"):
        if rng.random() < 0.5:
            noise(kind, outer)
    main = outer + _path(str(rng.choice(_MAIN)))
    if rng.random() < 0.8:
        blocks.append((main + [str(rng.choice(["h1", "h1", "h2"]))], _words(rng, 2, 12), 0.0, True))
    for _ in range(rng.integers(1, 14)):
        tag = str(rng.choice(["p", "p", "p", "p", "p", "h2", "li", "blockquote", "td", "pre", ""]))
        most = int(rng.choice([2, 8, 60, 60]))
        blocks.append((main + [tag] * bool(tag), _words(rng, 1, most), float(rng.random() < 0.05), True))
        if rng.random() < 0.06:
            noise(str(rng.choice(["ad", "side", "note", "form"])), main)
    for kind in ("talk", "form", "side", "ad", "nav", "foot", "note"):
        if rng.random() < 0.45:
            noise(kind, outer if kind != "talk" or rng.random() < 0.7 else main)
    return blocks
