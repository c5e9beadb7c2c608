"""Ranked search and career paths against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from math import isclose, log

import pytest

from jobsight.operators import search
from jobsight.plans import reports

EDGE = ".,;:!?()\"'"


def plain_words(text):
    return [w for w in (w.strip(EDGE) for w in text.lower().split()) if w]


def plain_search(rows, queries, n):
    last = {}
    for link, when, title, text in rows:
        if link is not None:
            last[link] = max(last.get(link, (dt.datetime.min, "", "")), (when, text or "", title or ""))
    texts = {link: Counter(plain_words(f"{title}\n{text}")) for link, (_, text, title) in last.items()}
    mean = sum(sum(t.values()) for t in texts.values()) / len(texts)
    found = {}
    for query in {q for q in queries if q is not None}:
        scores = []
        for link, counts in texts.items():
            score = 0.0
            for word in set(plain_words(query)) & set(counts):
                holding = sum(word in other for other in texts.values())
                f = counts[word]
                score += (log(1 + (len(texts) - holding + 0.5) / (holding + 0.5)) * 2.2 * f
                          / (f + 0.3 + 0.9 * sum(counts.values()) / mean))
            if score:
                scores.append((-round(score, 9), link, score))
        for rank, (_, link, score) in enumerate(sorted(scores)[:n], 1):
            found[query, rank] = (link, score)
    return found


def assert_same_ranking(got, want):
    got = {(r.query, r.rank): (r.job_link, r.score) for r in got}
    assert got.keys() == want.keys()
    for key, (link, score) in want.items():
        assert got[key][0] == link and isclose(got[key][1], score, abs_tol=1e-9)


def test_search_equals_a_full_scan(spark):
    rng = random.Random(5)
    words = ["Data", "data,", "engineer", "(SQL)", "c++", "the", "the", "the", "Köln", "...", "\n", "node.js."]
    start = dt.datetime(2026, 7, 1)
    rows = [(rng.choice([None, *(f"l{i}" for i in range(40))]), start + dt.timedelta(days=rng.randrange(4)),
             rng.choice([None, "", "Data Engineer", "Cook"]),
             rng.choice([None, "", " ".join(rng.choices(words, k=rng.randrange(30)))])) for _ in range(150)]
    queries = ["data engineer", "Engineer DATA data", "the", "sql c++", "nowhere", "", " .", None, "node.js Köln", "the"]
    scraped = spark.createDataFrame(rows, "job_link string, scraped_at timestamp, job_title string, job_description string")
    asked = spark.createDataFrame([(q,) for q in queries], "query string")
    want = plain_search(rows, queries, 7)
    got = search.ranked_search(scraped, asked, 7).collect()
    assert_same_ranking(got, want)
    assert [r[2:] for r in sorted(got) if r.query == "data engineer"] == \
        [r[2:] for r in sorted(got) if r.query == "Engineer DATA data"]
    assert search.ranked_search(scraped.limit(0), asked).count() == 0
    assert search.ranked_search(scraped, asked.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_search_for_the_skill_phrases(spark, folder, request):
    folder = request.getfixturevalue(folder)
    rows = [tuple(r) for r in reports._t(spark, folder, "scraped_postings")
            .select("job_link", "scraped_at", "job_title", "job_description").collect()]
    queries = [r.phrase for r in reports._t(spark, folder, "skill_phrases").collect()]
    assert_same_ranking(reports.ranked_search(spark, folder).collect(), plain_search(rows, queries, 20))


def plain_paths(moves):
    """Best (cost, moves, path) of every pair, improved until nothing changes."""
    best = {(a, b): (cost, 2, (a, b)) for (a, b), cost in moves.items()}
    changed = True
    while changed:
        changed = False
        for (a, b), (cost, size, path) in list(best.items()):
            for (start, end), more in moves.items():
                longer = (cost + more, size + 1, (*path, end))
                if start == b and end != a and longer < best.get((a, end), (float("inf"),)):
                    best[a, end], changed = longer, True
    return {(a, b, cost, path) for (a, b), (cost, _, path) in best.items()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_paths_between_stored_occupations(spark, folder, request):
    folder = request.getfixturevalue(folder)
    moves = {(r.mapped_onet_title, r.next_title): len(r.to_learn) for r in reports.career_moves(spark, folder).collect()}
    paths = {(r.from_title, r.to_title): r for r in reports.career_paths(spark, folder).collect()}
    assert set(moves) <= set(paths)
    for (start, end), row in paths.items():
        assert row.path[0] == start and row.path[-1] == end
        assert row.skills_to_learn == sum(moves[step] for step in zip(row.path, row.path[1:]))
        for (a, b), cost in moves.items():  # no move more makes a path cheaper
            if a == end and b != start:
                assert paths[start, b].skills_to_learn <= row.skills_to_learn + cost
