import random

from forecourt.llm.extraction import best_region, extract, learn_penalties, main_text

WORDS = "several words of invented prose in a row "


def _page(article, before="", after="", tag="article"):
    return f"<!DOCTYPE html><html><head><title>A title</title><style>p {{}}</style></head><body><nav><ul><li><a href='/a'>Menu entry</a><li>Other entry</ul></nav>{before}<{tag}>{article}</{tag}>{after}<footer>Imprint and terms</footer></body></html>"


def test_main_text(table):
    advert = "<div class='ad'>Buy this thing now</div>"
    pages = {
        1: (_page(f"<h1>Head</h1><p>{WORDS}<b>bo</b>ld &amp; &lt;b&gt;<br>new\n\n line<p>{WORDS}", advert), f"Head {WORDS}bold & <b> new line {WORDS}".strip()),
        2: (_page(f"<p>{WORDS}</p>{advert}<script>var t='</p>'</script><p>{WORDS}</p>", after=f"<section class='comments'><p>{WORDS * 9}</p></section>"), f"{WORDS}{WORDS}".strip()),
        3: (_page(f"<p>{WORDS}</p><form>Your name <input></form><p>end</p>", advert, tag="div"), f"{WORDS}end"),
        4: (f"<article><p>{WORDS}", WORDS.strip()),
        5: (f"{WORDS} 1 < 2", f"{WORDS}1 < 2"),
        6: ("<nav>only a menu</nav>", ""),
        7: ("", ""),
        8: (None, ""),
        9: (_page(f"<p>{WORDS}</p>" * 20_000), " ".join([WORDS.strip()] * 20_000)),
        10: ("<p" * 3000 + "<div>" * 3000 + WORDS, WORDS.strip()),
    }
    rows = table([(i, html, "old") for i, (html, _) in pages.items()], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in extract(rows, learn_penalties(rows)).collect()}
    assert found == {i: text for i, (_, text) in pages.items()}


def test_pages_with_more_comments_than_content(table):
    comments = f"<section class='comments'><p>{WORDS * 9}</p></section>"
    rows = table([(i, _page(f"<p>{WORDS}</p>", after=comments)) for i in range(30)], "page_id long, html string")
    assert {r.text for r in extract(rows, learn_penalties(rows)).collect()} == {WORDS.strip()}


def test_asides_that_always_stand_in_the_article(table):
    rows = table([(i, _page(f"<header><h1>Head</h1></header><p>{WORDS}</p><div class='comments'><p>A reply</p></div>")) for i in range(30)], "page_id long, html string")
    assert {r.text for r in extract(rows, learn_penalties(rows)).collect()} == {f"Head {WORDS}".strip()}


def test_long_asides_do_not_part_the_article(table):
    advert = f"<div class='advert'>{WORDS * 5}</div>"
    rows = table([(1, _page(f"<h1>A heading of five words</h1>{advert}<p>{WORDS * 2}</p>{advert}<p>The end</p>"))], "page_id long, html string")
    assert extract(rows, learn_penalties(rows)).first().text == f"A heading of five words {WORDS * 2}The end"


def test_empty_table(table):
    none = table([], "page_id long, html string")
    assert extract(none, learn_penalties(none)).count() == 0


def test_names_that_only_begin_like_an_aside_keep_their_text():
    penalties = {"outside": 2.0}
    article = "<article><h2 id='related-work'>Head</h2><section id='form-of-government'><p>One</p></section><p class='social-history'>Two</p></article>"
    assert main_text(article, penalties) == "Head One Two"
    assert main_text(f"<div class='menu-history'><p>{WORDS}</p></div>", penalties) == WORDS.strip()
    assert main_text(f"<nav>Menu</nav><p>Start</p><div class='cookie-banner'>{WORDS * 9}</div><ul><li>One</ul><p>End</p>", penalties) == "Start One End"
    assert main_text(f"<form id='page'><div class='menu'>Menu</div><p>{WORDS}</p><form>Name</form><p>End</p></form>", penalties).startswith(WORDS)


def test_best_region_matches_trying_every_start_and_end():
    rng = random.Random(4)
    for _ in range(300):
        scores = [rng.choice([-3, -1, 0, 1, 2]) for _ in range(rng.randint(0, 12))]
        a, b = best_region(scores)
        assert sum(scores[a:b]) == max(sum(scores[i:j]) for i in range(len(scores) + 1) for j in range(i, len(scores) + 1))
