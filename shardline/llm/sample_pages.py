"""Labelled web pages in many layouts, made from invented words, to train and test the main-text model.

Each page is a list of (html, is main text) pieces, so labels come with it.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo za".split()

#: Containers of the main text, and of everything around it, as sites commonly name them.
MAIN = [
    "<article>", "<main>", '<div class="content">', '<div class="post-content">', '<div class="entry">', '<div id="story">',
    '<div class="article-body">', '<section class="text">', '<main role="main"><article>', "<div>", '<div class="page"><article class="post">',
]
AROUND = {
    "menu": ["<nav>", '<div class="menu">', '<ul class="navigation">', '<div id="navbar">', '<div class="breadcrumbs">', '<nav class="toc">'],
    "header": ["<header>", '<div id="header">', '<div class="masthead">', '<div class="site-title">', '<div class="topbar">'],
    "footer": ["<footer>", '<div id="footer">', '<div class="copyright">', '<div class="legal">', '<footer class="site-footer">'],
    "side": ["<aside>", '<div class="sidebar">', '<div id="related">', '<div class="widget">', '<section class="recommended">', '<div class="popular">'],
    "notice": ['<div class="cookie">', '<div id="consent">', '<div class="notice">', '<div class="banner">', '<div class="alert">', '<div role="alert">', '<div class="popup modal">', '<div class="newsletter subscribe">'],
    "advert": ['<div class="ad">', '<div class="ads">', '<div class="advert">', '<div class="sponsored">', '<div class="promo">', '<aside class="advertisement">'],
    "form": ["<form>", '<form class="search">', '<form id="login">', '<div class="signup"><form>'],
    "comments": ['<div id="comments">', '<section class="comments">', '<div class="comment-list">', '<ol class="commentlist">', '<div class="replies discussion">', '<div class="responses reviews">'],
    "share": ['<div class="share">', '<div class="social">', '<ul class="tags">', '<div class="author-bio">'],
}


def closing(opening: str) -> str:
    names = [part.split()[0].strip("<>") for part in opening.split("<") if part]
    return "".join(f"</{n}>" for n in reversed(names))


def prose(rng: random.Random, words: int) -> str:
    """Invented sentences."""
    out, start = [], True
    for _ in range(words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        stop = rng.random() < 0.12
        out.append((word.capitalize() if start else word) + ("." if stop else "," if rng.random() < 0.08 else ""))
        start = stop
    return " ".join(out).rstrip(",.") + "."


def short(rng: random.Random) -> str:
    return prose(rng, rng.randint(1, 4)).rstrip(".")


def surrounding(rng: random.Random, kind: str) -> Iterator[tuple[str, bool]]:
    """Pieces of one part of the page that is not main text: links, short lines or prose."""
    opening = rng.choice(AROUND[kind])
    yield opening, False
    for _ in range(rng.randint(1, 5)):
        style = rng.random() if kind != "comments" else 0.9
        if kind == "form":
            yield f"<label>{short(rng)}</label><input name='q'><button>{short(rng)}</button>", False
        elif style < 0.4 or kind == "menu":
            yield f'<li><a href="/x">{short(rng)}</a></li>', False
        elif style < 0.6:
            yield f"<div>{short(rng)}</div>", False
        else:
            tag = rng.choice(["p", "div", "p"])
            yield f"<{tag}>{prose(rng, rng.randint(4, 60))}</{tag}>", False
    yield closing(opening), False


def main_text(rng: random.Random) -> Iterator[tuple[str, bool]]:
    """Pieces of the main text: headings, paragraphs, lists, quotes and tables, at times with an advert between."""
    opening = rng.choice(MAIN)
    yield opening, True
    if rng.random() < 0.85:
        yield f"<h1>{short(rng)}</h1>", True
    for _ in range(rng.randint(1, 12)):
        kind = rng.random()
        if kind < 0.72:
            yield f"<p>{prose(rng, rng.randint(3, 120))}" + rng.choice(["</p>", "</p>", "<br>"]), True
        elif kind < 0.8:
            yield f"<h2>{short(rng)}</h2>", True
        elif kind < 0.88:
            yield "<ul>" + "".join(f"<li>{prose(rng, rng.randint(2, 15))}</li>" for _ in range(3)) + "</ul>", True
        elif kind < 0.92:
            yield f"<blockquote>{prose(rng, 20)}</blockquote>", True
        elif kind < 0.95:
            yield f"<table><tr><td>{short(rng)}</td><td>{short(rng)}</td></tr></table>", True
        else:
            yield from surrounding(rng, rng.choice(["advert", "share", "side", "notice"]))
    yield closing(opening), True


def sample_page(rng: random.Random) -> list[tuple[str, bool]]:
    """One page as (html, is main text) pieces."""
    parts: list[tuple[str, bool]] = [("<html><body>", False)]
    for kind in ("notice", "header", "menu", "advert", "form"):
        if rng.random() < 0.5:
            parts += surrounding(rng, kind)
    parts += main_text(rng)
    for kind in ("share", "comments", "side", "form", "advert", "notice", "footer"):
        if rng.random() < 0.5:
            parts += surrounding(rng, kind)
    return [*parts, ("</body></html>", False)]
