"""Address rules and link ranks."""

from __future__ import annotations

import random

from phenoweave.llm import url_filter


def test_rules_and_ranks_decide(spark):
    link = lambda *hosts: "".join(f'<a href="https://{host}/x">x</a>' for host in hosts)
    pages = [
        (1, "https://A.Example.ORG/es/1?q#f", link("far.net")),
        (2, "http://example.org/en/12", None),
        (3, "http://example.org/en/2", link("good.net")),
        (4, "x://shop.com/de/", ""),
        (5, "http://notorg/es/", ""),
        (6, None, link("good.net")),
        (7, "no host", ""),
        (8, "http://good.net", ""),
        (9, "http://bad.net/a#b", link("shop.com", "shop.com")),
        (10, "http://worse.net?a=/x", link("bad.net")),
        (11, "http://far.net/a://b/c", "<a href=/local>"),
        (None, "http://far.net/", ""),
        (8, "http://good.net", ""),
    ]
    rows = [(*page, "x") for page in pages]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, host string").repartition(3)
    found = {(r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_filter.judged_pages(frame).collect()}
    assert found == {
        (1, "a.example.org", "/es/1", "example.org/es/", "block"),
        (2, "example.org", "/en/12", "example.org/en/1", "block"),
        (3, "example.org", "/en/2", "org/", "allow"),
        (4, "shop.com", "/de/", "com/de/", "block"),
        (5, "notorg", "/es/", None, "allow"),
        (6, "", "", None, "allow"),
        (7, "", "", None, "allow"),
        (8, "good.net", "", None, "allow"),
        (9, "bad.net", "/a", None, "block"),
        (10, "worse.net", "", None, "block"),
        (11, "far.net", "/a://b/c", None, "allow"),
        (None, "far.net", "/", None, "allow"),
    }
    assert url_filter.judged_pages(frame).count() == len(pages)
    assert url_filter.judged_pages(frame.where("false")).count() == 0


def plain_rank(edges: dict[tuple[str, str], int], seeds: dict[str, float]) -> dict[str, float]:
    """The same walk by repeated multiplication, far beyond the tolerance."""
    out = {}
    for (source, _), n in edges.items():
        out[source] = out.get(source, 0) + n
    ranks = {}
    for _ in range(300):
        new = {host: 0.15 * weight for host, weight in seeds.items()}
        for (source, target), n in edges.items():
            if source in ranks:
                new[target] = new.get(target, 0) + 0.85 * n / out[source] * ranks[source]
        ranks = new
    return ranks


def test_rank_equals_plain_multiplication(spark):
    rnd = random.Random(3)
    edges = {(f"h{rnd.randrange(30)}", f"h{rnd.randrange(40)}"): rnd.randint(1, 4) for _ in range(90)}
    edges |= {(f"c{i}", f"c{i + 1}"): 1 for i in range(30)} | {("h1", "c0"): 2}
    seeds = {"h1": 0.5, "h2": 0.25, "alone": 0.25}
    frame = spark.createDataFrame([(*pair, n) for pair, n in edges.items()], "source string, target string, n long")
    found = url_filter.personalised_rank(frame, spark.createDataFrame(list(seeds.items()), "host string, weight double"))
    expected = plain_rank(edges, seeds)
    ranks = {row.host: row["rank"] for row in found.collect()}
    assert sum(abs(ranks.get(host, 0) - rank) for host, rank in expected.items()) < 1e-5
    assert ranks["c30"] > 0


def test_distrust_reaches_far_along_a_chain(spark):
    """Each host links to the next and the last one is blocked by a rule."""
    pages = [(i, f"http://h{i}.net/", f'<a href="http://h{i + 1}.net/">x</a>') for i in range(30)]
    pages.append((30, "http://h29.net/bad", '<a href="http://shop.com/">x</a>'))
    pages.append((31, "http://shop.com/de/", ""))
    found = url_filter.judged_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {row.verdict for row in found} == {"block"}
