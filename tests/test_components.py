"""Connected components: shapes that defeat naive label passing, and odd rows."""

import random

from jobsight.operators.components import connected_components
from jobsight.operators.similarity import company_entity_resolution


def brute(links):
    root = {}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        if a is None or b is None:
            continue
        root.setdefault(a, a), root.setdefault(b, b)
        x, y = find(a), find(b)
        root[max(x, y)] = min(x, y)
    return {x: find(x) for x in root}


def test_chain_star_and_random_links(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(200)]
    links += [(1000, 1000 + i) for i in range(150)]
    links += [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(170)]
    links += [(5, 4), (4, 5), (None, 7), (9000, None), (9001, 9001)]
    got = connected_components(spark.createDataFrame(links, "x long, y long"))
    assert {r.node: r.component for r in got.collect()} == brute(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "x string, y string")).count() == 0


def test_long_chain_of_companies_is_one_entity(spark):
    # Company i shares one page with its neighbour i + 1 (made up for this test).
    rows = []
    for i in range(200):
        rows += [(f"co{i:03}", f"https://x.test/c/{i}"), (f"co{i:03}", f"https://x.test/c/{i + 1}?r=1")]
    got = company_entity_resolution(spark.createDataFrame(rows, "company string, company_url string"))
    assert {(r.entity, r.size) for r in got.collect()} == {("co000", 200)}
