"""Small labelled web pages, made up to train the main-text model.

Each page puts one of the usual containers of an article among the usual
surroundings.  ``data-main`` says where content begins (yes) and where
something else begins inside or beside it (no).
"""

from __future__ import annotations

CONTAINERS = (
    "<article>", '<article class="post">', "<main>", '<main id="main"><article>', '<div class="content">',
    '<div id="content">', '<div class="article-body">', '<div class="entry-content">', '<div class="post-content">',
    '<div class="post">', '<div class="article">', '<div class="main">', '<div class="body">', '<section class="story">', '<div role="main">', '<div class="text">', "<div>", "<section>", '<div itemprop="articleBody">', "",
)
"""Start tags around the main text; the empty one leaves it in the body."""

SURROUNDINGS = (
    "nav", "header", "footer", "aside", "form", "menu", "dialog",
    "div navbar", "div nav", "div menu", "ul menu", "div breadcrumb", "ol breadcrumbs", "div header", "div masthead", "div footer",
    "div sidebar", "div widget", "div related posts", "section related", "div recommended", "div ad", "div ads", "div advert",
    "div advertisement", "div banner", "div sponsored", "div sponsor", "div promo", "aside promotion", "div cookie notice",
    "div cookie consent", "div gdpr", "div notice", "p notice", "div alert", "div popup modal", "div newsletter", "div subscribe",
    "div signup", "div login", "form search", "div search", "div share", "ul social", "div comments", "section comments",
    "ol comment list", "div comment", "li comment", "div replies", "div disqus thread", "div copyright", "div legal", "div disclaimer",
    "div pagination", "div tags", "div toolbar", "div author box", "div respond",
)
"""Tag and class names of what is not main text."""

SENTENCE = "The river rose again last night, and the people of the lower town carried what they could up the hill. "
LINKS = "".join(f'<li><a href="/{word}">{word}</a></li>' for word in ("Home", "World", "Sport", "Culture", "About us"))


def _surrounding(kind: str, number: int, label: str = "data-main=no") -> str:
    """A piece of that kind, filled in turn with links, a short line, a paragraph or a longer text."""
    tag, _, names = kind.partition(" ")
    attributes = f'{label} {"id" if number % 5 == 4 else "class"}="{names.replace(" ", "-" if number % 2 else " ")}"' if names else label
    inside = (f"<ul>{LINKS}</ul>", "Read more here", f"<p>{SENTENCE}</p>", f"<div><p>{SENTENCE * 2}</p><p>{SENTENCE}</p></div>", SENTENCE)
    return f"<{tag} {attributes}>{inside[number % len(inside)]}</{tag}>"


def _article(number: int) -> str:
    parts = [
        "<h1>High water in the lower town</h1>",
        f"<p>{SENTENCE * (1 + number % 4)}</p>",
        "<h2>A long night</h2><p>It rained.</p>",
        f"<p>{SENTENCE}<a href='/map'>See the map</a> for the streets that are closed.</p>",
        f"<ul><li>{SENTENCE}</li><li>Sandbags</li></ul>" if number % 2 else f"<blockquote><p>{SENTENCE}</p></blockquote>",
        "<table><tr><th>Day</th><td>Level</td></tr></table>" if number % 3 else f"<pre>{SENTENCE}</pre>",
        "<p>Yes.</p>",
        "<figure><figcaption>The old bridge at noon</figcaption></figure>" if number % 4 else f"<div><p>{SENTENCE * 3}</p></div>",
    ]
    return "".join(parts[i] for i in range(len(parts)) if (number + i) % 5)


def labelled_pages() -> list[str]:
    """Pages in which every surrounding stands beside and inside an article several times, and bare texts."""
    pages = []
    for number in range(3 * len(SURROUNDINGS)):
        start = CONTAINERS[number % len(CONTAINERS)]
        around = [_surrounding(SURROUNDINGS[(number + 7 * i) % len(SURROUNDINGS)], number + i) for i in range(3)]
        article = _article(number)
        if start:
            tags = start[1:-1].split("><")
            opened = "".join(f"<{tag} data-main=yes>" for tag in tags)
            body = f"{opened}{article}{around[1]}{''.join(f'</{tag.split()[0]}>' for tag in reversed(tags))}"
        else:
            body = article.replace("><p>", "><p data-main=yes>").replace("<h1>", "<h1 data-main=yes>").replace("<h2>", "<h2 data-main=yes>")
            for tag in ("ul", "blockquote", "table", "pre", "figure", "div"):
                body = body.replace(f"<{tag}>", f"<{tag} data-main=yes>")
            body = body if not body.startswith("<p>") else f"<p data-main=yes>{body[3:]}"
        if number % 3:
            body = f'<div data-main=no class="{("wrap", "container", "page", "row")[number % 4]}">{around[0]}{body}</div>'
        pages.append(f"<html><head><title>High water</title></head><body>{around[0] * (number % 3 == 0)}{body}{around[2]}</body></html>")
        if number % 5 == 0:
            pages.append(f"<html data-main=yes>{_article(number)}</html>" if number % 2 else f"<body data-main=yes>{SENTENCE * (number % 7)}<p>{SENTENCE}</p></body>")
    return pages
