"""Jobs without reference SQL checked against straightforward pandas/Python versions."""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import re
import unicodedata

import numpy as np
import pandas as pd
import pytest

from jobsight.functions.html import scan_detail_page, scan_listing_page
from jobsight.operators import skills
from jobsight.plans import reports

SPACES = " \u00a0" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u3000"


def table(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def items(value):
    if value is None or (isinstance(value, float) and np.isnan(value)):
        return []
    return [x.strip(SPACES) for x in value.split(",") if x.strip(SPACES)]


def pooled(row):
    return set(items(row["hard_skills"])) | set(items(row["soft_skills"]))


def test_skill_cooccurrence(spark, odd_dir):
    raw = table(odd_dir, "raw_postings")
    sets = [s for s in (pooled(r) for _, r in raw.iterrows()) if s]
    n = len(sets)
    support, together = {}, {}
    for s in sets:
        for a in s:
            support[a] = support.get(a, 0) + 1
        for a, b in itertools.combinations(sorted(s), 2):
            together[(a, b)] = together.get((a, b), 0) + 1
    want = {k: (v, v * n / (support[k[0]] * support[k[1]]))
            for k, v in together.items() if v >= 5}
    got = {(r["skill_a"], r["skill_b"]): (r["together"], r["lift"])
           for r in reports.skill_cooccurrence(spark, odd_dir).collect()}
    assert set(got) == set(want)
    for k, (t, lift) in want.items():
        assert got[k][0] == t and got[k][1] == pytest.approx(lift)


def absolute(href):
    if href is None:
        return None
    if href.startswith("/"):
        return "https://jobs.example.com" + href
    return href if href.startswith("http") else None


def latest_pages(folder):
    pages = table(folder, "detail_pages")
    ok = pages[(pages["status"] < 400) & pages["html"].notna()]
    ok = ok.sort_values(["fetched_at", "page_id"]).groupby("url").tail(1)
    return ok


def test_listing_pipeline(spark, odd_dir):
    listing = table(odd_dir, "listing_pages")
    ok = listing[(listing["status"] < 400) & listing["html"].notna()]
    links = []
    for _, p in ok.iterrows():
        for link in scan_listing_page(p["html"])["links"]:
            links.append((p["page_id"], p["crawl_id"], p["page_no"], link["pos"],
                          link["href"], absolute(link["href"])))
    got = sorted(tuple(r) for r in reports.listing_links(spark, odd_dir).collect())
    assert got == sorted(links)
    firsts = {}
    for page_id, crawl, page_no, pos, href, job_link in links:
        if job_link is None:
            continue
        key = (crawl, job_link)
        best, count = firsts.get(key, ((page_no, pos), 0))
        firsts[key] = (min(best, (page_no, pos)), count + 1)
    dedupe = {(r["crawl_id"], r["job_link"]): ((r["page_no"], r["pos"]), r["sightings"])
              for r in reports.dedupe_links(spark, odd_dir).collect()}
    assert dedupe == firsts
    fetched = set(latest_pages(odd_dir)["url"])
    ranks = {}
    for crawl in {k[0] for k in firsts}:
        cands = sorted((v[0], k[1]) for k, v in firsts.items()
                       if k[0] == crawl and k[1] in fetched)
        for rank, (_, link) in enumerate(cands[:200], start=1):
            ranks[(crawl, link)] = rank
    got_ranks = {(r["crawl_id"], r["job_link"]): r["rank"]
                 for r in reports.first_n_postings(spark, odd_dir).collect()}
    assert got_ranks == ranks


def clean(text):
    if not text:
        return text
    for bad, good in [("â€™", "'"), ("â€œ", '"'), ("â€", '"'), ("Â", "")]:
        text = text.replace(bad, good)
    text = unicodedata.normalize("NFKC", text).replace("\u00a0", " ")
    text = re.sub(r"[ \t]+", " ", text)
    text = re.sub(r"\n\s*\n", "\n\n", text)
    return text.strip()


def test_page_fields(spark, odd_dir):
    pages = latest_pages(odd_dir)
    want = {}
    for _, p in pages.iterrows():
        scan = scan_detail_page(p["html"])
        title = scan["title_topcard"] if scan["title_topcard"] is not None else scan["title_h1"]
        tier = (1 if scan["has_jsonld"] else 2 if scan["tier2_text"] is not None else
                3 if scan["tier3_text"] is not None else 4 if scan["tier4_text"] is not None
                else None)
        want[p["url"]] = (clean(title), tier, scan["employment_type"], scan["flexibility"])
    titles = {r["url"]: r["title"] for r in reports.extract_titles(spark, odd_dir).collect()}
    tiers = {r["url"]: r["tier"] for r in reports.description_cascade(spark, odd_dir).collect()}
    kinds = {r["url"]: r["employment_type"]
             for r in reports.employment_types(spark, odd_dir).collect()}
    flex = {r["url"]: r["flexibility"] for r in reports.job_flexibility(spark, odd_dir).collect()}
    got = {u: (titles[u], tiers[u], kinds[u], flex[u]) for u in titles}
    assert got == want
    place = re.compile(r"\b(remote|egypt|cairo|dubai|saudi|uk|usa|canada|germany|france|"
                       r"australia)\b")
    others = {}
    for _, p in pages.iterrows():
        scan = scan_detail_page(p["html"])
        location = next((t for t in scan["flavors"] if place.search(t.lower())), None)
        others[p["url"]] = (clean(scan["company_text"]), absolute(scan["company_href"]),
                            location, scan["has_jsonld"], scan["jsonld_description"])
    companies = {r["url"]: (r["company"], r["company_url"])
                 for r in reports.extract_companies(spark, odd_dir).collect()}
    locations = {r["url"]: r["location"] for r in reports.extract_locations(spark, odd_dir).collect()}
    jsonld = {r["url"]: (r["has_jsonld"], r["description"])
              for r in reports.jsonld_descriptions(spark, odd_dir).collect()}
    got = {u: (*companies[u], locations[u], *jsonld[u]) for u in companies}
    assert got == others


def test_price_postings_and_unmatched(spark, odd_dir):
    matches = {r["job_title"]: (r["mapped_title"], r["onet_score"])
               for r in reports.match_titles(spark, odd_dir).collect()}
    local = {r["title"]: r for r in reports.localize_salaries(spark, odd_dir).collect()}
    scraped = table(odd_dir, "scraped_postings")
    priced = reports.price_postings(spark, odd_dir).toPandas()
    assert len(priced) == len(scraped)
    for _, r in priced.iterrows():
        title = r["job_title"]
        hit = matches.get(title) if isinstance(title, str) else None
        if hit is None or hit[0] not in local:
            assert pd.isna(r["mapped_onet_title"]) and pd.isna(r["median_salary_egp"])
        else:
            assert r["mapped_onet_title"] == hit[0]
            assert r["median_salary_egp"] == local[hit[0]]["median_salary_egp"]
    unmatched = {r["job_title"] for r in reports.unmatched_titles(spark, odd_dir).collect()}
    assert unmatched == {t for t, (m, _) in matches.items() if m not in local}


def test_search_postings(spark, odd_dir):
    scraped = table(odd_dir, "scraped_postings")
    end = scraped["scraped_at"].max() + pd.Timedelta(microseconds=1)
    words = "|".join(re.escape(k) for k in reports.SEARCH_KEYWORDS)
    pattern = re.compile(rf"(?i)(?<![^\W_])(?:{words})(?![^\W_])")

    def hit(value):
        return isinstance(value, str) and pattern.search(value) is not None

    keep = scraped[(scraped["scraped_at"] >= end - pd.Timedelta(hours=24))
                   & (scraped["scraped_at"] < end)
                   & scraped["location"].fillna("").str.lower().str.contains("egypt")
                   & (scraped["job_title"].map(hit) | scraped["job_description"].map(hit))]
    got = reports.search_postings(spark, odd_dir).count()
    assert got == len(keep)
    assert isinstance(end.to_pydatetime(), dt.datetime)


def test_quarantine_bad_pages(spark, odd_dir):
    want = set()
    for source, name, empty_reason in (("listing", "listing_pages", "no_cards"),
                                       ("detail", "detail_pages", "no_title")):
        for _, p in table(odd_dir, name).iterrows():
            html = p["html"]
            if p["status"] >= 400:
                reason = "failed_status"
            elif html is None or not html.strip():
                reason = "empty_html"
            elif source == "listing" and scan_listing_page(html)["li_count"] == 0:
                reason = empty_reason
            elif source == "detail" and not scan_detail_page(html)["has_h1"]:
                reason = empty_reason
            else:
                continue
            want.add((source, int(p["page_id"]), reason))
    got = {(r["source"], r["page_id"], r["reason"])
           for r in reports.quarantine_bad_pages(spark, odd_dir).collect()}
    assert got == want


def detect(text, weights, langs):
    if text is None or len(text) < 3:
        return "unknown"
    low = text.lower()
    grams = [low[i:i + 3] for i in range(len(low) - 2)]
    scores = {lang: sum(weights[lang].get(g, -15.0) for g in grams) for lang in langs}
    best = max(scores.values())
    winners = [lang for lang, s in scores.items() if s == best]
    return winners[0] if len(winners) == 1 else "unknown"


def test_language_mix_by_day(spark, odd_dir):
    profiles = table(odd_dir, "language_profiles")
    langs = sorted(profiles["lang"].unique())
    weights = {lang: dict(zip(g["ngram"], g["log_weight"])) for lang, g in profiles.groupby("lang")}
    scraped = table(odd_dir, "scraped_postings")
    scraped["day"] = scraped["scraped_at"].dt.tz_convert("UTC").dt.date
    scraped["lang"] = [detect(t if isinstance(t, str) else None, weights, langs)
                       for t in scraped["job_description"]]
    want = scraped.groupby(["day", "lang"]).size().to_dict()
    got = {(r["day"], r["lang"]): r["rows"]
           for r in reports.language_mix_by_day(spark, odd_dir).collect()}
    mismatched = [k for k in set(want) | set(got) if want.get(k) != got.get(k)]
    assert not mismatched


WS = "".join(chr(c) for c in [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 0x85, 0xA0, 0x1680,
                                *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
                                0x3000])


def sentences_of(text):
    pieces = re.split(r"\n|(?<=[.!?])(?=[" + re.escape(WS) + "])", text)
    out = []
    for piece in pieces:
        piece = piece.strip(WS)
        if piece:
            words = re.split("[" + re.escape(WS) + "]+", piece.lower())
            tokens = [w.strip(".,;:!?()\"'") for w in words]
            out.append([t for t in tokens if t])
    return out


def gated_sentences(odd_dir):
    """(doc, tokens) of every gated sentence, worked out in plain Python."""
    lexicon = table(odd_dir, "word_lexicon")
    vectors = {r["token"]: np.array(r["vector"], dtype=float) for _, r in lexicon.iterrows()
               if r["vector"] is not None}
    seeds = [vectors[s] for s in
             ["proficient", "experience", "skills", "required", "knowledge", "expertise",
              "purpose", "ability", "qualifications", "role", "responsible", "duties",
              "looking", "seeking", "task", "candidate"] if s in vectors]

    def close(v):
        return any(v @ s / (np.linalg.norm(v) * np.linalg.norm(s)) >= 0.75 for s in seeds)

    triggers = {t for t, v in vectors.items() if close(v)}
    verbs = set(lexicon[lexicon["pos"] == "VERB"]["token"])
    for text in table(odd_dir, "scraped_postings")["job_description"].dropna().unique():
        doc = hashlib.md5(text.encode("utf-8")).hexdigest()
        for tokens in sentences_of(text):
            if set(tokens) & triggers or set(tokens[:2]) & verbs:
                yield doc, tokens


def test_skill_matching_chain(spark, odd_dir):
    phrases = table(odd_dir, "skill_phrases")[["skill_id", "phrase"]].drop_duplicates()
    by_phrase = {}
    for _, r in phrases.iterrows():
        by_phrase.setdefault(tuple(r["phrase"].split(" ")), set()).add(r["skill_id"])
    want = set()
    for doc, tokens in gated_sentences(odd_dir):
        for words, ids in by_phrase.items():
            n = len(words)
            if any(tuple(tokens[i:i + n]) == words for i in range(len(tokens) - n + 1)):
                want |= {(doc, i) for i in ids}
    got = {(r["doc"], r["skill_id"]) for r in reports.match_skills_full(spark, odd_dir).collect()}
    assert got == want


def python_clean(text, repairs, blank_lines):
    if not text:
        return text
    for bad, good in repairs:
        text = text.replace(bad, good)
    text = unicodedata.normalize("NFKC", text).replace("\u00a0", " ")
    text = re.sub(r"[ \t]+", " ", text)
    text = re.sub(blank_lines, "\n\n", text)
    return text.strip()


def test_html_to_text(spark, odd_dir):
    from jobsight.functions.html import html_text_lines
    from jobsight.functions.text import HTML_TEXT_REPAIRS, MOJIBAKE_REPAIRS
    want = {}
    for _, p in latest_pages(odd_dir).iterrows():
        scan = scan_detail_page(p["html"])
        raw = (scan["jsonld_description"] if scan["has_jsonld"] else scan["tier2_text"]
               if scan["tier2_text"] is not None else scan["tier3_text"]
               if scan["tier3_text"] is not None else scan["tier4_text"])
        first = python_clean(raw, MOJIBAKE_REPAIRS, r"\n\s*\n")
        text = python_clean(html_text_lines(first), HTML_TEXT_REPAIRS, r"\n\s*\n+")
        want[p["url"]] = text or ""
    got = {r["url"]: r["text"] for r in reports.html_to_text(spark, odd_dir).collect()}
    assert got == want


def test_partial_matches(spark, odd_dir):
    stop = {"a", "an", "and", "as", "at", "by", "for", "in", "of", "on", "or", "the", "to", "with"}
    phrases = table(odd_dir, "skill_phrases")[["skill_id", "phrase"]].drop_duplicates()
    entries = []
    for _, r in phrases.iterrows():
        words = r["phrase"].split(" ")
        if len(words) > 1:
            keys = set(words) - stop
            if keys:
                entries.append((r["skill_id"], keys))
    want = {}
    for doc, tokens in gated_sentences(odd_dir):
        present = set(tokens)
        for skill_id, keys in entries:
            hit = len(keys & present)
            if hit:
                key = (doc, skill_id)
                want[key] = max(want.get(key, 0.0), hit / len(keys))
    got = {(r["doc"], r["skill_id"]): r["score"]
           for r in reports.match_skills_partial(spark, odd_dir).collect()}
    assert set(got) == set(want)
    for key, score in want.items():
        assert got[key] == pytest.approx(score)


def test_union_of_full_and_partial_matches(spark, odd_dir):
    phrases = {(r.skill_id, r.phrase) for r in table(odd_dir, "skill_phrases").itertuples()}
    want = {}
    for doc, tokens in gated_sentences(odd_dir):
        for skill_id, phrase in phrases:
            words = set(phrase.split(" "))
            share = len(words & set(tokens)) / len(words)
            if share > 0.5:
                want[doc, skill_id] = max(want.get((doc, skill_id), 0), share)
    found = reports.union_skill_matches(spark, odd_dir).collect()
    full = {(r.doc, r.skill_id) for r in found if r.full}
    assert full == {(r.doc, r.skill_id) for r in reports.filter_noise_skills(spark, odd_dir).collect()}
    assert all(r.score == pytest.approx(1 if r.full else want[r.doc, r.skill_id]) for r in found)
    names = {r.skill_id: r.skill_name for r in table(odd_dir, "skill_phrases").itertuples()}
    plain = {key for key in want if len(names[key[1]].strip()) > 12}  # long names that no noise rule drops
    assert plain <= {(r.doc, r.skill_id) for r in found} | {
        k for k in plain if names[k[1]].strip().lower() in skills.SKILL_BLACKLIST}


def test_enrich_is_english_rows_with_their_lists(spark, odd_dir):
    from pyspark.sql import functions as F
    english = reports.english_postings(spark, odd_dir)
    lists = {r["doc"]: (r["hard_skills"], r["soft_skills"])
             for r in reports.skill_lists(spark, odd_dir).collect()}
    enriched = reports.enrich_postings(spark, odd_dir).withColumn(
        "doc", F.md5(F.col("job_description").cast("binary")))
    assert enriched.count() == english.count()
    for r in enriched.select("doc", "hard_skills", "soft_skills", "mapped_onet_title").collect():
        assert (r["hard_skills"], r["soft_skills"]) == lists[r["doc"]]
        assert r["mapped_onet_title"] is None
