"""Web page extraction: parsing, the network's gradients, and held-out pages."""

from __future__ import annotations

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from wardstar.llm.extract import BlockLabeller, PageSampler, blocks_of, extract_pages, padded


def test_blocks_decode_and_collapse():
    html = (
        "<!DOCTYPE html><title>T</title><head><style>p{}</style><script>var t='</p>';</script></head><body>"
        "<nav><a href=x>Home</a></nav><p><b>One &amp;\n two<br>three<p>F&eacute;<i>e</i> &lt;x&gt;<!-- no --></p>tail"
    )
    assert [b[1] for b in blocks_of(html)][-4:] == ["Home", "One & two three", "Fée <x>", "tail"]
    assert blocks_of("") == [] and blocks_of("plain")[0][1] == "plain"


def test_gradients_match_differences():
    rnd = np.random.default_rng(2)
    net = BlockLabeller(dims=5, hidden=3)
    net.weights = {k: w.astype(float) for k, w in net.weights.items()}
    x, mask = padded([rnd.normal(size=(n, 5)) for n in (4, 2, 1)])
    labels = rnd.integers(0, 2, mask.shape)

    def loss():
        p = net.probabilities(x, mask)[0]
        return -(np.log(np.where(labels, p, 1 - p)) * mask).sum() / mask.sum()

    for name, gradient in net.gradients(x, mask, labels).items():
        weight = net.weights[name]
        at = tuple(rnd.integers(0, n) for n in weight.shape)
        kept = weight[at]
        weight[at] = kept + 1e-2
        up = loss()
        weight[at] = kept - 1e-2
        down = loss()
        weight[at] = kept
        assert abs((up - down) / 2e-2 - gradient.reshape(weight.shape)[at]) < 2e-3


def page(i, words, main, extra):
    inside = "".join(f"<p>{words} {i} {k}.</p>" for k in range(1 + i % 5))
    return (
        f"<html><head><title>t</title></head><body><nav><ul><li><a href='/'>menu {i}</a></li></ul></nav>"
        f"<{main}><h1>Title {i}</h1>{inside}</{main.split()[0]}>{extra}<footer>foot {i}</footer></body></html>"
    )


def test_pages_of_known_and_new_layouts(spark):
    extra = ("<div class='comments'><p>I agree with this.</p></div>", "<aside><p>Read more.</p></aside>", "<form>Mail me</form>", "")
    mains = ("article", "main", "div class='content'")
    rows = [(i, f"u{i}", page(i, "some words stand here", mains[i % 3], extra[i % 4])) for i in range(60)]
    rows += [(100, None, None), (101, "u", ""), (None, "u", "<p>"), (5, "u5", rows[5][2])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("own"))
    got = extract_pages(pages).collect()
    assert len(got) == len(rows)
    for r in got:
        i = r["page_id"]
        wanted = "" if i is None or i >= 100 else "\n".join([f"Title {i}", *(f"some words stand here {i} {k}." for k in range(1 + i % 5))])
        assert (r["text"], r["n_chars"]) == (wanted, len(wanted))
    assert extract_pages(pages.limit(0)).count() == 0


def test_composed_pages_have_both_labels():
    vectors, labels = zip(*PageSampler([]).batch(40))
    assert 0.2 < np.concatenate(labels).mean() < 0.9
    assert all(len(v) == len(y) for v, y in zip(vectors, labels))


def test_very_long_page_is_labelled_as_if_alone():
    html = ["<nav><a href=x>Home</a></nav><article>" + "".join(f"<p>part {i} of page</p>" for i in range(n)) + "</article>" for n in [20_000, *range(255)]]
    pages, net = [blocks_of(h) for h in html], BlockLabeller()
    tracemalloc.start()
    together = net.label(pages)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [len(labels) for labels in together] == [len(p) for p in pages] and peak < 400e6
    for i in (0, 1, 200):
        assert (together[i] == net.label([pages[i]])[0]).all()
