"""One-pass HTML scanning helpers run inside Arrow-batched Spark tasks.

Spark has no HTML parser that copes with malformed markup (its XPath
functions reject an unclosed ``<br>``), so each page is scanned once with
the standard library's ``html.parser`` and every candidate field the
extractors need is returned together.  Choosing among candidates and text
cleaning stay in Spark column expressions.

Tree rules follow a lenient builder: void elements never open, an end tag
closes up to the nearest open element of that name and is ignored when
none is open, and script and style text is not page text.
"""

from __future__ import annotations

import json
import re
from html.parser import HTMLParser

VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link",
    "meta", "param", "source", "track", "wbr", "basefont", "bgsound", "frame",
    "menuitem", "spacer",
})
HIDDEN_TEXT = frozenset({"script", "style", "template"})
# Of these, what is no text at all; a template's text still tells about the job.
CODE = frozenset({"script", "style"})
# Half of a surrogate pair, which JSON escapes can spell but no text can hold.
_HALF_PAIR = re.compile("[\ud800-\udfff]")

# Employment keywords; '.?' stands for any one character or none.
EMPLOYMENT_PATTERN = re.compile(
    r"\b(full.?time|part.?time|contract|internship|temporary|freelance)\b", re.S)

# Class-token tests of the description tiers.
TIER2_CLASSES = ("show-more-less-html__markup", "description__text")
TIER3_CLASSES = ("description", "details")
TIER3_MIN_CHARS = 100


def _classes(attrs) -> list[str]:
    for name, value in attrs:
        if name == "class" and value:
            return value.split()
    return []


def _has_class(tokens: list[str], needles) -> bool:
    return any(n in t for t in tokens for n in needles)


class _Element:
    __slots__ = ("tag", "captures")

    def __init__(self, tag: str):
        self.tag = tag
        self.captures: list[list[str]] = []


class _Scanner(HTMLParser):
    """Shared element stack; subclasses decide what to capture."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[_Element] = []
        self.hidden = self.code = 0
        self._pieces: list[str] = []

    def handle_data(self, data):
        self._pieces.append(data)

    def end_text(self):
        """Hand on the text since the last tag as one node; the parser delivers it in pieces."""
        if self._pieces:
            data, self._pieces = "".join(self._pieces), []
            self.handle_text(data)

    def handle_comment(self, data):
        self.end_text()

    def close(self):
        super().close()
        self.end_text()

    def handle_starttag(self, tag, attrs):
        self.end_text()
        element = _Element(tag)
        self.on_start(tag, attrs, element)
        if tag in VOID_ELEMENTS:
            return
        self.hidden += tag in HIDDEN_TEXT
        self.code += tag in CODE
        self.stack.append(element)

    def handle_startendtag(self, tag, attrs):
        self.end_text()
        element = _Element(tag)
        self.on_start(tag, attrs, element)

    def handle_endtag(self, tag):
        self.end_text()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                for closed in self.stack[i:]:
                    self.hidden -= closed.tag in HIDDEN_TEXT
                    self.code -= closed.tag in CODE
                del self.stack[i:]
                return

    def handle_text(self, data):
        if not self.code:
            self.on_page_text(data)
        if self.hidden:
            self.on_hidden_data(data)
            return
        self.on_text(data)
        for element in self.stack:
            for capture in element.captures:
                capture.append(data)

    def on_start(self, tag, attrs, element):
        pass

    def on_page_text(self, data):
        pass

    def on_text(self, data):
        pass

    def on_hidden_data(self, data):
        pass


def sound(value):
    """``value`` with half surrogate pairs in its strings replaced, so that it can be stored."""
    if isinstance(value, str):
        return _HALF_PAIR.sub("\N{REPLACEMENT CHARACTER}", value)
    if isinstance(value, list):
        return [sound(v) for v in value]
    if isinstance(value, dict):
        return {k: sound(v) for k, v in value.items()}
    return value


def text_of(nodes: list[str] | None, sep: str) -> str | None:
    """Text nodes stripped, empty ones dropped, joined with ``sep``."""
    if nodes is None:
        return None
    return sep.join(s for s in (n.strip() for n in nodes) if s)


class DetailScanner(_Scanner):
    """Collects the candidates of a posting page in one pass."""

    def __init__(self):
        super().__init__()
        self.h1_first = None
        self.h1_topcard = None
        self.company_href = None
        self.company_nodes = None
        self.flavors: list[list[str]] = []
        self.scripts: list[list[str]] = []
        self.tier2 = None
        self.tier3: list[list[str]] = []
        self.main = None
        self.article = None
        self.page_text: list[str] = []
        self._script: list[str] | None = None

    def on_start(self, tag, attrs, element):
        classes = _classes(attrs) if tag in ("h1", "div", "span", "section") else []
        if tag == "h1":
            nodes = None
            if self.h1_first is None:
                nodes = self.h1_first = self._capture(element)
            if self.h1_topcard is None and _has_class(classes, ("topcard__title",)):
                self.h1_topcard = nodes if nodes is not None else self._capture(element)
        elif tag == "a" and self.company_nodes is None:
            href = dict(attrs).get("href")
            if href is not None and "/company/" in href:
                self.company_href = href
                self.company_nodes = self._capture(element)
        elif tag == "script":
            if (dict(attrs).get("type") or "") == "application/ld+json":
                self._script = []
                self.scripts.append(self._script)
            else:
                self._script = None
        elif tag in HIDDEN_TEXT:
            self._script = None
        elif tag == "main" and self.main is None:
            self.main = self._capture(element)
        elif tag == "article" and self.article is None:
            self.article = self._capture(element)
        if tag in ("span", "div") and _has_class(classes, ("topcard__flavor",)):
            self.flavors.append(self._capture(element))
        if tag == "div" and self.tier2 is None and _has_class(classes, TIER2_CLASSES):
            self.tier2 = self._capture(element)
        if tag in ("div", "section") and _has_class(classes, TIER3_CLASSES):
            self.tier3.append(self._capture(element))

    @staticmethod
    def _capture(element) -> list[str]:
        nodes: list[str] = []
        element.captures.append(nodes)
        return nodes

    def on_page_text(self, data):
        self.page_text.append(data)

    def handle_endtag(self, tag):
        super().handle_endtag(tag)
        if tag == "script":
            self._script = None

    def on_hidden_data(self, data):
        if self._script is not None:
            self._script.append(data)


def jsonld_description(scripts: list[str]) -> tuple[bool, str | None]:
    """(found, description) of the first JSON-LD JobPosting with a description.

    Scripts that are not valid JSON are skipped; in a top-level array the
    elements are tried in order and a non-object ends that script's search.
    """
    for raw in scripts:
        try:
            data = json.loads(raw)
        except (ValueError, TypeError, RecursionError):
            continue
        items = [data] if isinstance(data, dict) else data if isinstance(data, list) else []
        for item in items:
            if not isinstance(item, dict):
                break
            if item.get("@type") == "JobPosting" and "description" in item:
                value = item["description"]
                if value is None or isinstance(value, str):
                    return True, value
                return True, json.dumps(value, ensure_ascii=False)
    return False, None


def scan_detail_page(html: str | None) -> dict:
    """Every candidate field of one posting page (see ``DETAIL_SCAN_SCHEMA``)."""
    if html is None:
        return {"parsed": False}
    scanner = DetailScanner()
    try:
        scanner.feed(html)
        scanner.close()
    except (AssertionError, ValueError):
        pass
    found, description = jsonld_description(["".join(s) for s in scanner.scripts])
    tier3 = None
    for nodes in scanner.tier3:
        text = text_of(nodes, "\n")
        if len(text) > TIER3_MIN_CHARS:
            tier3 = text
            break
    tier4 = scanner.main if scanner.main is not None else scanner.article
    page = "".join(scanner.page_text).lower()
    employment = EMPLOYMENT_PATTERN.search(page)
    if "remote" in page:
        flexibility = "Remote"
    elif "hybrid" in page:
        flexibility = "Hybrid"
    elif "on-site" in page or "onsite" in page:
        flexibility = "On-site"
    else:
        flexibility = None
    return sound({
        "parsed": True,
        "has_h1": scanner.h1_first is not None,
        "title_topcard": text_of(scanner.h1_topcard, ""),
        "title_h1": text_of(scanner.h1_first, ""),
        "company_text": text_of(scanner.company_nodes, ""),
        "company_href": scanner.company_href,
        "flavors": [text_of(n, "") for n in scanner.flavors],
        "has_jsonld": found,
        "jsonld_description": description,
        "tier2_text": text_of(scanner.tier2, "\n"),
        "tier3_text": tier3,
        "tier4_text": text_of(tier4, "\n"),
        "employment_type": employment.group(1).title() if employment else None,
        "flexibility": flexibility,
    })


DETAIL_SCAN_FIELDS = [
    ("parsed", "boolean"), ("has_h1", "boolean"), ("title_topcard", "string"),
    ("title_h1", "string"), ("company_text", "string"), ("company_href", "string"),
    ("flavors", "array<string>"), ("has_jsonld", "boolean"), ("jsonld_description", "string"),
    ("tier2_text", "string"), ("tier3_text", "string"), ("tier4_text", "string"),
    ("employment_type", "string"), ("flexibility", "string"),
]
DETAIL_SCAN_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in DETAIL_SCAN_FIELDS)


class ListingScanner(_Scanner):
    """The first ``<a href>`` inside every ``<li>``, with the li's position."""

    def __init__(self):
        super().__init__()
        self.li_count = 0
        self.open_li: list[list] = []
        self.links: list[list] = []

    def on_start(self, tag, attrs, element):
        if tag == "li":
            self.li_count += 1
            entry = [self.li_count, None]
            self.links.append(entry)
            element.captures.append(entry)
        elif tag == "a":
            values = dict(attrs)
            href = (values["href"] or "") if "href" in values else None
            if href is not None:
                for open_element in self.stack:
                    if open_element.tag == "li":
                        entry = open_element.captures[0]
                        if entry[1] is None:
                            entry[1] = href

    def handle_data(self, data):
        pass


def scan_listing_page(html: str | None) -> dict:
    """li count and (pos, href) of every li holding a link."""
    if html is None:
        return {"li_count": 0, "links": []}
    scanner = ListingScanner()
    try:
        scanner.feed(html)
        scanner.close()
    except (AssertionError, ValueError):
        pass
    return sound({"li_count": scanner.li_count,
                  "links": [{"pos": pos, "href": href} for pos, href in scanner.links
                            if href is not None]})


LISTING_SCAN_SCHEMA = "li_count int, links array<struct<pos:int, href:string>>"


class _TextLines(_Scanner):
    def __init__(self):
        super().__init__()
        self.nodes: list[str] = []

    def on_text(self, data):
        self.nodes.append(data)


def html_text_lines(text: str | None) -> str:
    """Text nodes of an HTML fragment, stripped, empty dropped, one per line."""
    if not text:
        return ""
    scanner = _TextLines()
    try:
        scanner.feed(text)
        scanner.close()
    except (AssertionError, ValueError):
        pass
    return sound(text_of(scanner.nodes, "\n"))
