"""Generator for random web pages with known article text. All content is synthetic."""

import random

from tests.llm.corpus import prose


def random_page(seed: int, naming: str) -> tuple[str, str]:
    """Return a page's HTML and article text.

    `naming` selects the semantic markup that identifies elements: `tags`, `classes` or `nothing`.
    """
    rng = random.Random(seed)

    def random_text(min_words, max_words):
        return prose(rng.random(), rng.randint(min_words, max_words))

    def make_element(tag, css_class, *content, probability=1.0):
        if rng.random() > probability:
            return ""
        tag = tag if naming == "tags" else "div"
        css_class = f"x{sum(css_class.encode())}" if naming == "nothing" else css_class
        return f'<{tag} class="{css_class}">{"".join(content)}</{tag}>\n'

    def make_links(max_words):
        items = (
            f'<li><a href="/a">{random_text(1, max_words)}</a></li>'
            for _ in range(rng.randint(3, 9))
        )
        return f"<ul>{''.join(items)}</ul>"

    def make_block():
        first = random_text(1, 40)
        second = random_text(1, 4)
        third = random_text(1, 40)
        template = rng.choice(
            ["<p>{} {} {}</p>"] * 4
            + ['<p>{} <a href="/b">{}</a> {}</p>', "<p>{} <em>{}</em>\n{}</p>"]
            + ["<p>{}</p><h2>{}</h2><p>{}</p>", "<p>{}</p><ul><li>{}<li>{}</ul>"]
        )
        return template.format(first, second, third), f"{first} {second} {third}"

    def make_comment():
        author_template = rng.choice(
            ['<a href="/u">{}</a>', "<b>{}</b>", "<div>{}</div>"]
        )
        return make_element(
            "div",
            "comment",
            author_template.format(random_text(1, 2)),
            f"<p>{random_text(5, 70)}</p>",
        )

    headline = random_text(3, 8)
    blocks = [make_block() for _ in range(rng.choice([2, 3, 5, 8, 20]))]
    mid = len(blocks) // 2
    first_half, second_half = (
        "".join(html for html, _ in half) for half in (blocks[:mid], blocks[mid:])
    )
    ad = make_element(
        "div", "ad", f'<a href="/buy">{random_text(4, 12)}</a>', probability=0.5
    )
    body = rng.choice(
        [
            first_half + ad + second_half,
            make_element("div", "text", first_half, ad, second_half),
            make_element("section", "text", first_half)
            + ad
            + make_element("section", "text", second_half),
        ]
    )
    thread = [make_comment() for _ in range(rng.randint(2, 15))]
    comments = make_element(
        "section", "comments", "<h3>Comments</h3>", *thread, probability=0.6
    )
    inner_comments, outer_comments = rng.choice(
        [(comments, ""), ("", comments), ("", comments)]
    )
    article = make_element(
        "article", "post", f"<h1>{headline}</h1>", body, inner_comments
    )
    html = (
        make_element(
            "div",
            "cookie-notice",
            f"<p>{random_text(10, 50)}</p><button>OK</button>",
            probability=0.5,
        )
        + make_element(
            "header",
            "site-header",
            f"<div>{random_text(1, 5)}</div>",
            make_element("nav", "menu", make_links(2)),
        )
        + make_element(
            "div",
            "columns",
            make_element(
                "main",
                "content",
                article,
                make_element("div", "related", make_links(8), probability=0.5),
                outer_comments,
            ),
            make_element(
                "aside",
                "sidebar",
                f"<p>{random_text(5, 40)}</p>",
                make_links(6),
                probability=0.7,
            ),
        )
        + make_element(
            "footer", "footer", make_links(2), f"<p>{random_text(5, 40)}</p>"
        )
    )
    return html, " ".join([headline, *(text for _, text in blocks)])
