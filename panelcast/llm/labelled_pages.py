"""Labelled pages that the main-text model is trained on.

The pages are invented layouts, common on news sites, blogs, forums and manuals.  ``data-main`` marks an element and
all below it as main text (1) or not (0).  Each layout is filled with texts of several lengths, so that the model learns
to trust the layout more than the length of a text.
"""

from __future__ import annotations

from itertools import product

SHORT = "Rain."
TITLE = "What the harbour looks like after the storm"
HEADING = "Boats, piers and roads | A list"
LINE = "The boats came back before noon, and nobody was hurt."
LONG = " ".join([LINE, "Crews worked through the night to clear the pier and the road behind it."] * 4)
LIST = "boat pier road " * 30
MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li><li><a href='/s'>Sport and weather</a></li></ul>"

# Parts around the main text.  {t} is replaced by a text of any length.
BEFORE = [
    f"<nav>{MENU}</nav>",
    f"<header><h1>The Harbour Post</h1><p>{{t}}</p>{MENU}</header>",
    f"<div class='header top'><div class='logo'>The Post</div><div class='menu navigation navbar'>{MENU}</div></div>",
    "<div class='breadcrumb'><a href='/'>Home</a> › <a href='/n'>News</a></div><div class='ad'>{t}</div>",
    "<div class='cookie consent notice banner' role='alert'><p>{t}</p><button>Accept</button></div>",
    "<div id='ads' class='advert advertisement sponsored promo'><p>{t}</p></div>",
    "<form class='search login' role='search'><p>{t}</p><label>Find</label><input name='q'></form>",
]
AFTER = [
    "<footer>© 2020 The Harbour Post · {t}</footer>",
    f"<aside><h3>Most read</h3>{MENU}<p>{{t}}</p></aside><footer><p>{{t}}</p></footer>",
    "<div class='sidebar widget' role='complementary'><h3>About us</h3><p>{t}</p></div>",
    "<section class='comments' id='comments'><h3>2 comments</h3><div class='comment'><p>{t}</p></div>"
    "<div class='comment reply'><p>{t}</p><p>{t}</p></div></section>",
    f"<div class='related recommended'><h3>Read more</h3>{MENU}</div><div class='newsletter subscribe'><p>{{t}}</p></div>",
    "<div class='share social'><a href='#'>Share</a></div><div class='footer copyright' role='contentinfo'><p>{t}</p></div>",
    "<div class='ad'><p>{t}</p></div><div class='popup modal notice'>{t}</div>",
]
# Around the blocks of the main text, with parts inside it that do not belong to it.
MAIN = [
    "<article data-main='1'>{b}</article>",
    "<main role='main'><article data-main='1'>{b}<div class='ad' data-main='0'>{t}</div>{b}</article></main>",
    "<div id='content' class='post entry article' data-main='1'>{b}</div>",
    "<main data-main='1'><section>{b}</section><section>{b}</section></main>",
    "<article data-main='1'><div class='body text story'>{b}</div>"
    "<section class='comments' data-main='0'><h3>Comments</h3><p>{t}</p><p>{t}</p></section></article>",
    "<article data-main='1'>{b}<aside data-main='0'><p>{t}</p></aside><footer data-main='0'>{t}</footer></article>",
    "<article data-main='1'>{b}<form data-main='0'><p>{t}</p></form><nav data-main='0'>" + MENU + "</nav></article>",
]
BLOCKS = [
    f"<h1>{TITLE}</h1><p>{{t}}</p>",
    "<h1>{t}</h1><p>{t}</p>",
    "<h1>{t}</h1><p>The Post</p><p>{t}</p>",
    f"<h1>{TITLE}</h1><p>{{t}}</p><p>{{t}}</p><p>{SHORT}</p>",
    "<h1>{t}</h1><p>{t}</p><h2>Later</h2><ul><li>{t}</li><li>Two boats</li></ul><blockquote><p>{t}</p></blockquote>",
    "<h2>{t}</h2><p>{t}</p><pre>{t}</pre><table><tr><th>Boat</th><td>{t}</td></tr></table><p>{t}</p>",
]
# Pages without telling tags or names.  {n} becomes a name that no other page has, as generated style sheets do.
PLAIN = [
    "<body data-main='1'>{b}</body>",
    "<body data-main='1'><div>{b}</div></body>",
    f"<body><div class='{{n}}a'>{MENU}</div><div class='{{n}}b' data-main='1'>{{b}}</div><div class='{{n}}c'>{MENU}</div></body>",
    f"<body><div id='{{n}}a'><div class='{{n}}b'>{MENU}</div><div class='{{n}}c' data-main='1'><div>{{b}}</div></div></div>"
    "<div class='{n}d'><a href='/'>The Post</a></div></body>",
]


def labelled_pages() -> list[str]:
    """Every main layout with each kind of block and text, each time between other parts, and pages without known names."""
    out = []
    for number, (main, blocks, text) in enumerate(product(MAIN, BLOCKS, (SHORT, HEADING, LINE, LONG, LIST))):
        parts = [BEFORE[(number + i) % len(BEFORE)] for i in (0, 3)] + [main.replace("{b}", blocks)] \
            + [AFTER[(number + i) % len(AFTER)] for i in (0, 2)]
        out.append(f"<html><body>{''.join(parts)}</body></html>".replace("{t}", text))
    for number, (page, blocks, text) in enumerate(product(PLAIN, BLOCKS, (LINE, LONG))):
        name = "".join(chr(ord("a") + number // 26 ** i % 26) for i in (2, 1, 0))
        out.append(f"<html>{page}</html>".replace("{b}", blocks).replace("{t}", text).replace("{n}", f"z{name}q"))
    return out
