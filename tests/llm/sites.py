"""Synthetic websites for the tests. Each page is a tuple of its HTML and the expected extracted text."""

from itertools import product

from tests.llm.corpus import invented_word, prose

LEGAL_BOILERPLATE = "These terms apply to every reader of this site. " * 40
# Only the first layout has class names that identify boilerplate.
LAYOUTS = {
    "marked": """<header><h1>Site</h1></header><nav>{menu}</nav><div class="cookie-notice">{noise}</div><main><article>
        <header><h1>{title}</h1></header>{body}<div class="ad">{noise}</div><form><p>{noise}</p></form>
        <section id="comments">{comments}</section></article></main><aside>{noise}</aside><footer>{noise}</footer>""",
    "unmarked": f"""<div class="a">{{menu}}</div><div class="b"><div class="c"><h1>{{title}}</h1>{{body}}<p>Thanks for
        reading us.</p><ul>{{menu}}</ul></div><div class="d">{{noise}}</div><div class="e">{{comments}}</div></div>
        <div class="f"><p>{LEGAL_BOILERPLATE}</p></div>""",
    "title apart": """<div>{menu}</div><div><div class="t"><h1>{title}</h1></div><div class="u">{body}</div>
        <div class="v">{noise}</div></div><div>Imprint</div>""",
    "table": f"""<table><tr><td>{{menu}}<td><h2>{{title}}</h2>{{body}}<td>{{noise}}<tr><td>{LEGAL_BOILERPLATE}</table>""",
    "wrapped in a form": """<form class="has-sidebar"><div>{menu}</div><div><h1>{title}</h1>{body}</div></form>""",
}
COLUMN_LAYOUT = "<div>{menu}</div><div><h2>{title}</h2>{body}</div><div>{noise}</div>"
EDGE_CASE_LAYOUTS = {
    "after many empty siblings": "<div></div>" * 300 + COLUMN_LAYOUT,
    "deeply nested": "<div>" * 3000 + COLUMN_LAYOUT,
    "in a form without a headline": f"<form>{COLUMN_LAYOUT}</form>",
    "with a header in a post": """<header><h1>{noise}</h1></header><div class="blog-post"><div><header><h1>{title}</h1>
        </header>{body}</div></div>""",
    "in a social category": """<main><article class="post category-social"><h2>{title}</h2>{body}</article></main>""",
    "hinted throughout": """<div class="widget"><article class="post social"><h2>{title}</h2>{body}
        <div class="share-buttons"><p>{noise}</p></div></article></div><div class="widget"><p>{noise}</p></div>""",
    "beside a longer sidebar": """<div><h2>{title}</h2>{body}<div id="leftSidebar"><h3>{noise}</h3>{body}{body}</div>
        <section class="related-posts"><h2>Read on</h2><p>{noise}</p></section></div>""",
}


def make_site_page(layout, seed):
    title = prose(seed, 5)
    paragraphs = [prose(100 * seed + i, 40) for i in range(2 + seed % 4)]
    html = (LAYOUTS | EDGE_CASE_LAYOUTS)[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        menu="".join(
            f'<li><a href="/{i}">{prose(seed + i, 2)}</a>' for i in range(3 + seed % 3)
        ),
        noise=prose(-seed, 12),
        comments="".join(
            f"<div><p>{prose(7 * seed + i, 15)}</p></div>" for i in range(seed % 4)
        ),
    )
    return html, "\n".join([title, *paragraphs])


def make_repeated_sections(template, seed, num_words, names=range(3)):
    """Render ``template`` once per name with a short heading and a longer body. Return the HTML and its text."""
    texts = [
        (prose(seed + i, 2), prose(-seed - i, num_words)) for i in range(len(names))
    ]
    html = "".join(
        template.format(*pair, name=name) for pair, name in zip(texts, names)
    )
    return html, "\n".join(text for pair in texts for text in pair)


def make_page_with_comments(template, seed):
    sections, article = make_repeated_sections(
        '<div class="s"><h2>{}</h2><p>{}</p></div>', 10 * seed, 30
    )
    comments, _ = make_repeated_sections(
        '<div class="c"><span>{}</span><p>{}</p></div>',
        100 + 10 * seed,
        90,
        range(1 + seed % 4),
    )
    return template.format(sections, comments), article


def make_multipart_page(outer, inner, longest_part, seed):
    names = ("intro", "usage", "faq")
    texts = [
        prose(10 * seed + i, 90 if name == longest_part else 20)
        for i, name in enumerate(names)
    ]
    parts = [
        f'<{inner} id="{name}"><p>{text}</p></{inner}>'
        for name, text in zip(names, texts)
    ]
    replies, _ = make_repeated_sections("<div><b>{}</b><p>{}</p></div>", seed, 30)
    html = f"""<{outer}><h1>{prose(seed, 5)}</h1>{parts[0]}<aside>{prose(-seed, 9)}</aside>{parts[1]}
        <{inner} id="a"><a href="/">{prose(-seed, 4)}</a></{inner}><{inner} id="b"><p>{LEGAL_BOILERPLATE}</p></{inner}>
        {parts[2]}<{inner} id="c">{replies}</{inner}></{outer}><div class="d">{prose(-seed, 12)}</div>"""
    return html, "\n".join([prose(seed, 5), *texts])


def make_article_page(template, names, seed, ending=""):
    sections, article = make_repeated_sections(template, 1000 * seed, 20, names)
    link = f'<p class="next"><a href="/">{prose(seed, 4)}</a></p>'
    return (
        f"<article>{sections}{ending and f'<p>{ending}</p>'}{link}</article>",
        f"{article}\n{ending}".strip(),
    )


def make_page_with_unique_anchors(seed):
    """Build a page whose sections and boilerplate are wrapped in elements with ids unique to that page."""
    names = [invented_word(100 * seed + i) + "x" for i in range(3 + seed % 5)]
    template = (
        '<section id="{name}"><h2><a href="#{name}">{}</a></h2><p>{}</p></section>'
    )
    sections, article = make_repeated_sections(template, 10 * seed, 20, names)
    return (
        f'<article id="post-{names[0]}">{sections}<div>Thanks for reading us.</div></article>',
        article,
    )


def make_page_with_boundary_tag(tag, seed):
    template = f'<section id="a"><{tag}><p>{{}}</p></{tag}></section><section id="b"><p>{{}}</p></section>'
    return template.format(prose(seed), prose(100 + seed, 12)), prose(seed)


def make_page_revision(seed):
    html, article = make_site_page("marked", 1)
    return (
        html.replace('<div class="ad">', f'<p>Update {seed}</p><div class="ad">'),
        f"{article}\nUpdate {seed}",
    )


def second_layout(seed):
    """Build a page in a site's less common layout, where optional siblings shift the position of the boilerplate."""
    paragraphs = [prose(10 * seed + i, 30) for i in range(seed)]
    body = "".join(f"<div><p>{paragraph}</p></div>" for paragraph in paragraphs)
    return (
        f'<main class="docs">{body}<div>Was this page helpful?</div></main>',
        "\n".join(paragraphs),
    )


MALFORMED_HTML = """<title>T</title><style>p{}</style><script>x="</p>"</script><article><h1> A &amp;\n B&#33; </h1>
    <p><b>in<i>line</b> text<br>next<p>1 < 2 &eacute;<!-- gone --><span hidden>gone</span> on<![odd]>
    <ul><li>one<li>two</ul>bare<p>same<p>same</div></article><p cut="""
TOPICS = [
    "related-work",
    "binary-search",
    "market-share",
    "social-impact",
    "search",
    "cookies",
    "navigation",
]
SEEDS = range(1, 9)
ARTICLES = {
    "sections named like furniture": (
        '<section id="{name}"><h2 id="{name}">{}</h2><p>{}</p></section>',
        TOPICS,
    ),
    "parts named like furniture": (
        '<div id="{name}"><h3>{}</h3><div><p>{}</p></div></div>',
        TOPICS,
    ),
    "steps with small headings": (
        '<div class="step"><h4>{}</h4><p>{}</p></div>',
        range(4),
    ),
    "many named paragraphs": (
        '<p class="{name}">{}</p><p>{}</p>',
        [*map(invented_word, range(200))],
    ),
}
SITES = {
    **{
        layout: [make_site_page(layout, seed) for seed in SEEDS]
        for layout in LAYOUTS | EDGE_CASE_LAYOUTS
    },
    **{
        name: [make_article_page(*args, seed) for seed in SEEDS]
        for name, args in ARTICLES.items()
    },
    **{
        f"parts of {outer} in {inner}, {longest} longest": [
            make_multipart_page(outer, inner, longest, seed) for seed in SEEDS
        ]
        for (outer, inner), longest in product(
            [("main", "section"), ("main", "div"), ("div", "section")],
            ["intro", "usage", "faq"],
        )
    },
    **{
        f"sections beside {tag}": [
            make_page_with_boundary_tag(tag, seed) for seed in SEEDS
        ]
        for tag in ("article", "main")
    },
    "comments apart": [
        make_page_with_comments('<div class="a">{}</div><div class="b">{}</div>', seed)
        for seed in SEEDS
    ],
    "comments after": [
        make_page_with_comments("<div>{}{}</div>", seed) for seed in SEEDS
    ],
    "comments within": [
        make_page_with_comments("<article>{}<div>{}</div></article>", seed)
        for seed in SEEDS
    ],
    "an interview": [
        make_article_page("<div><b>{}</b><p>{}</p></div>", range(4), seed, prose(seed))
        for seed in SEEDS
    ],
    "names of single pages": [make_page_with_unique_anchors(seed) for seed in SEEDS],
    "two layouts": [
        *(make_site_page("unmarked", seed) for seed in SEEDS),
        *map(second_layout, range(1, 5)),
    ],
    "tied containers": [
        (f"<div><p>aa {seed}</p></div><div><p>bb {seed}</p></div>", f"aa {seed}")
        for seed in SEEDS
    ],
    "copies": [make_site_page("marked", 1)] * 5,
    "versions": [make_page_revision(seed) for seed in SEEDS],
    "broken markup": [
        (
            MALFORMED_HTML,
            "A & B!\ninline text\nnext\n1 < 2 é on\none\ntwo\nbare\nsame\nsame",
        )
    ],
}
