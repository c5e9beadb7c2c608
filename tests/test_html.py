"""The one-pass page scanner on hand-made pages (all content made up for the tests)."""

from __future__ import annotations

from jobsight.functions.html import (
    html_text_lines, jsonld_description, scan_detail_page, scan_listing_page,
)

LONG = "word " * 30


def test_jsonld_skips_malformed_script_and_reads_array():
    page = ('<html><head><script type="application/ld+json">{"@type": "JobPosting", '
            '"description": </script><script type="application/ld+json">[{"@type": "Org"}, '
            '{"@type": "JobPosting", "description": "<p>Hello</p>"}]</script></head>'
            '<body><h1>T</h1></body></html>')
    scan = scan_detail_page(page)
    assert scan["has_jsonld"] is True
    assert scan["jsonld_description"] == "<p>Hello</p>"


def test_jsonld_non_object_ends_script_and_null_description_counts():
    assert jsonld_description(['[1, {"@type": "JobPosting", "description": "x"}]']) == (False, None)
    assert jsonld_description(['{"@type": "JobPosting", "description": null}']) == (True, None)
    assert jsonld_description(['{"@graph": [{"@type": "JobPosting", "description": "x"}]}']) \
        == (False, None)


def test_tiers_and_title_choice():
    page = ('<html><body><h1>First</h1><h1 class="a topcard__title">  Top <b>Card</b> </h1>'
            '<div class="show-more-less-html__markup--clamp"><p>One</p><br><p>Two</p></div>'
            '<script>var s = "</p>";</script></body></html>')
    scan = scan_detail_page(page)
    assert scan["title_topcard"] == "TopCard"
    assert scan["title_h1"] == "First"
    assert scan["tier2_text"] == "One\nTwo"


def test_tier3_needs_more_than_100_characters():
    exactly = "x" * 100
    page = (f'<div class="job-details">{exactly}</div>'
            f'<section class="description">{exactly}y</section><main>m</main>')
    scan = scan_detail_page(page)
    assert scan["tier3_text"] == exactly + "y"
    assert scan["tier4_text"] == "m"


def test_company_location_and_classifiers():
    page = ('<nav>Remote jobs</nav><a href="/company/acme?trk=1"> Acme <i>Egypt</i></a>'
            '<span class="topcard__flavor">Acme Ltd</span>'
            '<div class="topcard__flavor--bullet">Cairo, Egypt</div>'
            '<ul><li> Full Time </li><li>Hybrid</li></ul>')
    scan = scan_detail_page(page)
    assert scan["company_text"] == "AcmeEgypt"
    assert scan["company_href"] == "/company/acme?trk=1"
    assert scan["flavors"] == ["Acme Ltd", "Cairo, Egypt"]
    assert scan["employment_type"] == "Full Time"
    assert scan["flexibility"] == "Remote"


def test_employment_keyword_casing():
    assert scan_detail_page("<p>a full-time role</p>")["employment_type"] == "Full-Time"
    assert scan_detail_page("<p>fulltime</p>")["employment_type"] == "Fulltime"
    assert scan_detail_page("<p>contractor</p>")["employment_type"] is None


def test_listing_first_link_of_each_li():
    page = ('<ul><li><a>no href</a><a href="/jobs/view/1?refId=1">A</a></li>'
            '<li><span>none</span></li><li><a href>empty</a></li>'
            '<li><a href="https://jobs.example.com/jobs/view/2">B</a></li></ul>')
    scan = scan_listing_page(page)
    assert scan["li_count"] == 4
    assert scan["links"] == [{"pos": 1, "href": "/jobs/view/1?refId=1"},
                             {"pos": 3, "href": ""},
                             {"pos": 4, "href": "https://jobs.example.com/jobs/view/2"}]


def test_html_text_lines():
    assert html_text_lines("<ul><li> a &amp; b </li><li></li><li>c</li></ul>") == "a & b\nc"
    assert html_text_lines(None) == ""
    assert html_text_lines("") == ""


def test_half_an_emoji_does_not_stop_the_page():
    page = ('<script type="application/ld+json">{"@type": "JobPosting", "description": "a \\ud83d b"}</script>'
            '<h1>T</h1>')
    scan = scan_detail_page(page)
    assert scan["jsonld_description"] == "a \N{REPLACEMENT CHARACTER} b"
    assert scan["title_h1"] == "T"


def test_text_with_a_less_than_sign_is_one_node():
    scan = scan_detail_page("<h1>Pay < 5000</h1><main><p>experience < 5 years</p><!-- x -->more</main>")
    assert scan["title_h1"] == "Pay < 5000"
    assert scan["tier4_text"] == "experience < 5 years\nmore"
    assert html_text_lines("<p>a < b & c</p>") == "a < b & c"


def test_template_text_tells_about_the_job_but_is_not_shown():
    scan = scan_detail_page("<h1>T<template>remote, part time</template></h1><script>var x = 'hybrid'</script>")
    assert (scan["flexibility"], scan["employment_type"], scan["title_h1"]) == ("Remote", "Part Time", "T")
