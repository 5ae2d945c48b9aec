"""Main text of made-up pages, and the labeller's gradients against differences."""

import numpy as np
import pytest

from cardlift.llm import html_text
from tests.llm.corpus import text


def page(i: int) -> tuple[str, str]:
    parts = [text(i * 10 + k, 5 + 3 * k) for k in range(1 + i % 6)]
    body = "".join(f"<p><b>{p} &amp; x<br>" if k % 3 == 2 else f"<P class='t'>{p} &amp;\n  x</p>" for k, p in enumerate(parts))
    html = f"<!DOCTYPE html><html><head><title>{parts[0]}</title><script>var a='</p><p>no';</script></head><body><nav><ul><li>{text(i, 2)}</ul></nav><!-- no <p> -->"
    html += f"<article><h1>T{i}</h1>{body}</article><div class='sidebar'>{text(i + 5, 6)}</div><footer>&copy; {text(i + 7, 9)}</footer></body></html>"
    return html, "\n".join([f"T{i}", *(f"{p} & x" for p in parts)])


def test_blocks():
    found = html_text.blocks("a<p>b <b>c</b>&nbsp;d<p id='x y'>e<br>f<style>g</style><div>h</div></p> i <li>j<li>k & l < m<!-- n")
    assert [t for _, t in found] == ["a", "b c d", "e f", "h", "i", "j", "k & l < m"]
    assert found[2][0] == ("<p>", "x", "y") and html_text.blocks("") == []


@pytest.mark.parametrize(("html", "texts"), [
    ("<p title=it's>Hello</p><p>It's</p>", ["Hello", "It's"]),
    ('<p class="a"">Hello', ["Hello"]),
    ('<p title="a > b" class=x>One</p><p title = \'"\'>Two', ["One", "Two"]),
    ("<p a=>One</p><p =\"x>Two", ["One", "Two"]),
])
def test_quotes_in_tags(html, texts):
    assert [t for _, t in html_text.blocks(html)] == texts


def test_gradients():
    model = html_text.Labeller(seed=3)
    rng = np.random.default_rng(0)
    pages = [rng.random((n, html_text.PATH_SIZE + html_text.WORD_SIZE + 1)).astype(np.float32) for n in (3, 5)]
    labels = [np.float32([1, 0, 1]), np.float32([0, 1, 1, 0, 0])]
    model.weights = {k: w.astype(np.float64) for k, w in model.weights.items()}

    def loss():
        chances, wanted = np.concatenate(model.chances(pages)), np.concatenate(labels)
        return -np.mean(wanted * np.log(chances) + (1 - wanted) * np.log(1 - chances))

    grads = model.gradients(pages, labels)
    for name, weights in model.weights.items():
        at = tuple(rng.integers(0, n) for n in weights.shape)
        old = weights[at]
        weights[at] = old + 1e-3
        up = loss()
        weights[at] = old - 1e-3
        down = loss()
        weights[at] = old
        assert grads[name][at] == pytest.approx((up - down) / 2e-3, rel=0.02, abs=2e-5), name


def test_articles_are_found(spark):
    pages = [page(i) for i in range(60)]
    rows = [(i, f"u{i}", html, "clash") for i, (html, _) in enumerate(pages)]
    rows += [(60, None, None, "x"), (61, "u", "", "x"), (62, "u", "<nav>Menu</nav>", "x"), (63, "u", pages[5][0].replace("article>", "main>"), "x"), (63, "u", pages[5][0], "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(3)
    model = html_text.train(df)
    found = html_text.extract(df, model).collect()
    assert len(found) == len(rows)
    expected = {i: t for i, (_, t) in enumerate(pages)} | {60: "", 61: "", 62: "", 63: pages[5][1]}
    assert [r.page_id for r in found if r.text != expected[r.page_id]] == []
    assert html_text.extract(df.limit(0), model).count() == 0
    html_text.train(df.limit(0))
