"""Labelled web pages to train the content extractor on.

Pages are put together from the parts that news sites, blogs and shops use.
An element marked ``data-main="yes"`` holds the article, one marked
``data-main="no"`` holds something else within it. Words are made up, since
the extractor looks at structure only. In a part, ``{w}`` stands for a word or two, ``{s}``
for a sentence, ``{p}`` for a paragraph's text and ``{l}`` for a few links. What stands in square brackets
occurs once to many times.
"""

from __future__ import annotations

import random
import re

BEFORE = [
    "<nav><ul>{l}</ul></nav>", "<div class='menu'><ul>{l}</ul></div>", "<div id='navigation'>{l}</div>",
    "<header><a href='/'>{w}</a><nav>{l}</nav></header>", "<div class='masthead'><h1>{w}</h1><p>{s}</p></div>",
    "<header class='site-header'><h1>{w}</h1><p>{s}</p></header>", "<div role='banner'><h2>{w}</h2></div>",
    "<header><p>{s}</p></header>", "<div class='breadcrumbs'><a href='/'>{w}</a> &gt; <a href='/b'>{w}</a> &gt; {w}</div>",
    "<div class='ad'>{s}</div>", "<div class='advertisement'><p>{p}</p></div>", "<div class='ad-slot'>{s} {s}</div>",
    "<div class='cookie-notice'><p>{s} {s}</p><button>{w}</button></div>", "<div id='consent'>{p}<button>{w}</button></div>",
    "<div class='notice'>{s}</div>", "<form action='/search'><input name='q'><button>{w}</button></form>",
    "<form class='login'><label>{w}</label><input><p>{s}</p></form>", "<div class='top-bar'>{w} {l}</div>",
    "<a class='skip' href='#main'>{w}</a>", "<noscript><p>{s}</p></noscript>",
    "<select><option>{w}</option><option>{w}</option></select>", "<dialog><p>{s}</p></dialog>", "<template><p>{p}</p></template>",
]
AFTER = [
    "<footer>{w} {s}</footer>", "<footer><p>{s}</p><ul>{l}</ul></footer>", "<div class='footer'><p>{p}</p></div>",
    "<div id='copyright'>&copy; {w}</div>", "<footer>&copy; {w} &middot; {s} {s}</footer>", "<div role='contentinfo'>{s}</div>",
    "<aside><h3>{w}</h3>[<p>{p}</p>]</aside>", "<aside><ul>{l}</ul></aside>", "<div class='sidebar'><h3>{w}</h3>[<p>{p}</p>]{l}</div>",
    "<div class='widget'><h4>{w}</h4><p>{s}</p></div>", "<div class='related'><h3>{w}</h3>{l}</div>",
    "<section class='comments'><h3>{w}</h3>[<div class='comment'><b>{w}</b><p>{p}</p></div>]</section>",
    "<div id='comments'><ol>[<li><p>{p}</p></li>]</ol></div>",
    "<ul class='comment-list'>[<li><div class='comment-body'><p>{p}</p><p>{s}</p></div></li>]</ul>",
    "<section id='discussion'>[<article class='comment'><p>{p}</p></article>]</section>",
    "<form class='newsletter'><p>{s}</p><input><button>{w}</button></form>", "<form><label>{w}</label><textarea></textarea></form>",
    "<div class='newsletter'><h3>{w}</h3><p>{s} {s}</p></div>", "<div class='share'>{l}</div>", "<div class='ads'><p>{p}</p></div>",
    "<div class='sponsored'><h3>{w}</h3><p>{s}</p></div>", "<div class='popup'><p>{p}</p></div>",
    "<div class='recommended'>[<div><h4>{w}</h4><p>{s}</p></div>]</div>", "<footer><address>{w}<br>{s}</address></footer>",
    "<table class='menu'><tr><td><a href='/x'>{w}</a></td><td><a href='/y'>{w}</a></td></tr></table>",
]
# Where the article stands: {a} is its text.
ARTICLES = [
    "<article data-main='yes'>{a}</article>", "<main><article data-main='yes'>{a}</article></main>", "<main data-main='yes'>{a}</main>",
    "<article data-main='yes'><header><h1>{w} {w}</h1></header>{a}</article>", "<div class='content' data-main='yes'>{a}</div>",
    "<div id='main'><div class='post' data-main='yes'>{a}</div></div>", "<section class='story' data-main='yes'>{a}</section>",
    "<div class='container'><div class='entry-content' data-main='yes'>{a}</div></div>", "<div data-main='yes'>{a}</div>",
    "<div class='row'><div data-main='yes'>{a}</div></div>", "<table><tr><td data-main='yes'>{a}</td></tr></table>",
    "<div id='article-body' data-main='yes'><div class='text'>{a}</div></div>", "<div role='main' data-main='yes'>{a}</div>",
]
CONTENT = [
    "<p>{p}</p>", "<p>{p}</p>", "<p>{p}</p><p>{p}</p>", "<p>{s}</p>", "<p>{w}.</p>", "<p><b>{p}<br><p>{s}</p>", "<h2>{w} {w}</h2><p>{p}</p>",
    "<h3>{s}</h3>", "<ul><li>{s}</li><li>{w}</li><li>{p}</li></ul>", "<ol><li>{p}</li><li>{p}</li></ol>", "<blockquote><p>{p}</p></blockquote>",
    "<blockquote>{s}</blockquote>", "<table><tr><th>{w}</th><td>{w}</td></tr><tr><td>{w}</td><td>{s}</td></tr></table>",
    "<figure><img src='/i.png'><figcaption>{s}</figcaption></figure>", "<pre>{w} {w}</pre>", "<p>{s} <a href='/in'>{w}</a> {p}</p>",
    "<p><a href='/in'>{w} {w}</a></p>", "{p}", "<div>{p}</div>", "<section><h2>{w}</h2><p>{p}</p></section>",
    "<dl><dt>{w}</dt><dd>{s}</dd></dl>", "<details><summary>{w}</summary><p>{p}</p></details>", "<h4>{w}</h4><p>{s}</p>",
    "<h5>{w}</h5><p>{s}</p>", "<center>{s}</center>",
]
INSERTS = [
    "<div class='ad' data-main='no'>{s}</div>", "<aside data-main='no'><p>{p}</p></aside>", "<nav data-main='no'>{l}</nav>",
    "<div class='share-buttons' data-main='no'>{l}</div>", "<div class='related-posts' data-main='no'><p>{w}</p>{l}</div>",
    "<footer data-main='no'>{s}</footer>", "<form data-main='no'><p>{s}</p><input></form>",
    "<section class='comments' data-main='no'><h3>{w}</h3>[<p>{p}</p>]</section>",
    "<div class='newsletter-signup' data-main='no'><p>{s}</p><button>{w}</button></div>",
]


def _words(rnd: random.Random, low: int, high: int) -> str:
    return " ".join("".join(rnd.choices("aeinorst", k=rnd.randrange(1, 10))) for _ in range(rnd.randrange(low, high)))


def _filled(rnd: random.Random, part: str) -> str:
    makers = {
        "{w}": lambda: _words(rnd, 1, 4), "{s}": lambda: _words(rnd, 4, 16).capitalize() + ".",
        "{p}": lambda: " ".join(_words(rnd, 3, 20).capitalize() + "." for _ in range(rnd.randrange(1, 9))),
        "{l}": lambda: "".join(f"<li><a href='/{i}'>{_words(rnd, 1, 5)}</a></li>" for i in range(rnd.randrange(2, 9)))}
    repeated = re.sub(r"\[(.*?)\]", lambda m: m[1] * rnd.choice([1, 1, 2, 4, 10, 25]), part)
    return re.sub(r"\{[wspl]\}", lambda m: makers[m[0]](), repeated)


def labelled_page(rnd: random.Random) -> str:
    """One page with its parts drawn by ``rnd``."""
    inner = [rnd.choice(CONTENT) for _ in range(rnd.choice([1, 1, 2, 4, 7, 15]))]
    if rnd.random() < 0.8:
        inner.insert(0, "<h1>{s}</h1>")
    if rnd.random() < 0.4:
        inner.insert(rnd.randrange(1, len(inner) + 1), rnd.choice(INSERTS))
    article = rnd.choice(ARTICLES).replace("{a}", "".join(inner))
    before, after = rnd.sample(BEFORE, rnd.randrange(5)), rnd.sample(AFTER, rnd.randrange(5))
    body = "".join([*before, article, *after])
    if rnd.random() < 0.3:
        body = f"<div id='page' class='wrapper'>{body}</div>"
    return _filled(rnd, f"<html><head><title>{{s}}</title><style>p{{}}</style></head><body>{body}</body></html>")


def labelled_pages(n: int, seed: int = 1) -> list[str]:
    """``n`` labelled pages; the same for the same seed."""
    rnd = random.Random(seed)
    return [labelled_page(rnd) for _ in range(n)]
