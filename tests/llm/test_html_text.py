import itertools
import math
import time

from panelcast.llm.html_text import ContentModel, Page, extract_text
from panelcast.llm.labelled_pages import labelled_pages

# An invented page with an unclosed element, references, a script and parts that are not the article.
PAGE = """<html><head><title>No</title><script>var a = "<p>no</p>";</script></head><body><nav><ul><li><a href=x>No</a></ul></nav>
<article><h1>Caf&eacute; &amp; bar</h1><p><b>One
 line,<br>still one.<p>Two &lt;b&gt;.</article><div class="ad">No no no.</div><footer>No.</footer></body></html>"""


def test_main_text(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "<p"), (5, "x", "<div>" * 3000 + "deep")]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
             .collect()}
    assert found[1] == "Café & bar\nOne line, still one.\nTwo <b>." and found[2] == found[3] == "" and len(found) == 5
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_head_without_end_tag():
    head = "<html><head><meta charset=utf-8><title>No</title><script>no()</script>\n"
    for start in ("<body>", "", "<noscript>No<body>"):
        page = Page(f"{head}{start}<div><p>One.</div>")
        assert [text for text in page.texts if text] == ["One."], start
    assert [text for text in Page(head + "Bare <b>text</b>.").texts if text] == ["Bare text."]
    model = ContentModel(labelled_pages())
    assert model.text(PAGE.replace("</head>", "")) == model.text(PAGE) != ""


def test_labelled_pages_are_told_apart():
    pages = labelled_pages()
    model = ContentModel(pages[::2])
    wrong = total = 0
    for page in map(Page, pages[1::2]):
        for text, share, mark in zip(page.texts, model.marginals(page), page.marks):
            total += text is not None
            wrong += text is not None and (share > 0.5) != (mark == "1")
    assert wrong < 0.02 * total


def test_marginals_equal_a_sum_over_all_labellings():
    model = ContentModel(labelled_pages(), steps=1)
    page = Page("<div><p>Some words.</p><ul><li>a<li>b</ul></div>")
    weights = [sum(model.weight.get(f, 0) for f in features) for features in page.features]
    total, ones = 0, [0] * len(weights)
    for labels in itertools.product((0, 1), repeat=len(weights)):
        chance = math.exp(sum(w * y for w, y in zip(weights, labels)) + sum(
            model.pair[labels[page.parents[i]]][labels[i]] for i in range(1, len(labels))))
        total += chance
        ones = [a + chance * y for a, y in zip(ones, labels)]
    assert all(abs(a / total - b) < 1e-9 for a, b in zip(ones, model.marginals(page)))


def test_pages_without_known_names():
    # Invented pages: bare elements, generated class names and Spanish ones.
    text = ["Un puerto tras la tormenta", "Los barcos volvieron antes del mediodía y nadie resultó herido.", "Las cuadrillas trabajaron. " * 9]
    body = "<h1>{}</h1><p>{}</p><p>{}</p>".format(*text)
    menu = "<ul><li><a href=/>Inicio</a></li><li><a href=/n>Noticias</a></li><li><a href=/d>Deportes</a></li></ul>"
    model = ContentModel(labelled_pages())
    for page in (f"<body>{body}</body>", f"<body><div class='css-1x2 kjh'>{menu}</div><div class='css-9z sdf'>{body}</div></body>",
                 f"<body><div class=barra>{menu}</div><div class=contenido><div class=articulo>{body}</div></div></body>"):
        assert model.text(f"<html>{page}</html>").split("\n") == [x.strip() for x in text]


def test_time_grows_with_the_page_alone():
    def seconds(page):
        start = time.process_time()
        Page(page)
        return time.process_time() - start

    for tag in ("<div>", "<b>", "<table><p>"):
        assert seconds(f"{tag}x" * 32_000) < 30 * seconds(f"{tag}x" * 4_000)
