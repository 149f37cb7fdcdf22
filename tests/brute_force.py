"""Plain-Python restatements of the listing and mail rules, row by row.

They read the tables with DuckDB, walk each page with the standard
library's ``html.parser`` and each message with ``email``, and apply the
field rules with ordinary string methods, so the Spark jobs can be checked
against an implementation that shares none of their expressions.
"""

from __future__ import annotations

import base64
import binascii
import email
import re
from html.parser import HTMLParser

import duckdb

NB = "\xa0"
EXEMPT = "https://members.mlsportal.example/reportsPDF.asp"
PHOTO_BASE = "https://photos.mlsportal.example/M/Images"


class Node:
    """An element with its children: elements, text, and None for comments."""

    def __init__(self, tag="", attrs=(), parent=None):
        self.tag, self.attrs, self.parent, self.children = tag, dict(attrs), parent, []

    def all(self, *tags):
        for child in self.children:
            if isinstance(child, Node):
                if child.tag in tags:
                    yield child
                yield from child.all(*tags)

    def text(self):
        if self.tag in ("script", "style"):
            return ""
        return "".join(c.text() if isinstance(c, Node) else c or "" for c in self.children)


class _Tree(HTMLParser):
    """The page as a tree; cells and rows end where the next one begins."""

    def __init__(self, html):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node()
        self.feed(html.replace("\r\n", "\n").replace("\r", "\n"))
        self.close()

    def end(self, tags, within):
        node = self.at
        while node is not self.root and node.tag not in tags:
            if node.tag in within:
                return
            node = node.parent
        if node is not self.root:
            self.at = node.parent

    def handle_starttag(self, tag, attrs):
        if tag in ("td", "th", "tr"):
            self.end(("td", "th"), ("table",))
        if tag == "tr":
            self.end(("tr",), ("table",))
        node = Node(tag, attrs, self.at)
        self.at.children.append(node)
        if tag not in ("img", "br", "hr", "input", "meta", "link"):
            self.at = node

    def handle_endtag(self, tag):
        parts = ("td", "th", "tr", "tbody", "thead")
        self.end((tag,), () if tag in ("table", "body", "html") else ("table",) if tag in parts else ("table", "td", "th"))

    def handle_data(self, data):
        self.at.children.append(data)

    def handle_comment(self, data):
        self.at.children.append(None)


def page_listings(html: str):
    """The listings of a page as dicts; the first one of each number counts."""
    found = {}
    for span in _Tree(html).root.all("span"):
        if re.fullmatch("L[0-9]+", span.attrs.get("id") or ""):
            found.setdefault(int(span.attrs["id"][1:]), span)
    for number, span in found.items():
        tables = []
        for table in span.all("table"):
            first = [cell.children[0] if cell.children else None for cell in table.all("td")]
            div = next(table.all("div"), None)
            tables.append({"first_div_id": div and div.attrs.get("id"), "cells": [c if isinstance(c, str) else None for c in first]})
        box = next((td for td in span.all("td") if td.attrs.get("width") == "55%"), None)
        image = next(span.all("img"), None)
        yield {
            "listing_no": number, "text": span.text(), "tables": tables, "box_text": box and box.text(),
            "first_img_src": image and image.attrs.get("src"),
            "divs": [{"id": d.attrs["id"], "text": d.text()} for d in span.all("div") if d.attrs.get("id") is not None],
        }


def page_title(html):
    if html is None:
        return None
    body = re.sub(r"<!--.*?(?:-->|$)", "", html, flags=re.S)
    m = re.search(r"<title(?:\s[^>]*)?>(.*?)</title\s*>", body, flags=re.S | re.I)
    return " ".join(m.group(1).split()) if m else None


def report_pages(tables_dir):
    rows = duckdb.execute(
        f"SELECT DISTINCT page_id, url, captured_at, http_status, html FROM '{tables_dir}/portal_pages.parquet'"
    ).fetchall()
    return [r for r in rows if r[3] == 200 and r[4] is not None and page_title(r[4]) == "Customer Report"]


ROOM = [("monthly_maintenance", 19, 1), ("maintenance_includes", 19, 3), ("ground_floor", 20, 1),
        ("elementary_school", 20, 3), ("first_floor", 21, 1), ("jr_highschool", 21, 3),
        ("second_floor", 22, 1), ("high_school", 22, 3), ("third_floor", 23, 1), ("basement", 24, 1),
        ("assessments", 25, 1), ("municipal_assessment", 25, 3), ("easements", 25, 5),
        ("items_included", 26, 1), ("items_not_included", 26, 3)]
BUILDING = [("building_complex", 28, 1), ("unit_num", 28, 3), ("model_line", 28, 5),
            ("approx_unit_sqtf", 29, 1), ("underlying_mtg", 29, 3), ("yrs_remaining", 29, 5),
            ("number_of_shares", 30, 1), ("number_of_stories", 30, 3), ("stairs", 30, 5),
            ("building_assoc_charges", 31, 1), ("board_finance_requirements", 31, 3),
            ("management_company", 32, 1), ("management_phone", 32, 3)]
FEATURE = [("waterfront", 34, 1), ("garage", 34, 3), ("life_style", 35, 1), ("heating", 36, 1),
           ("cooling", 36, 3), ("fireplace", 37, 1), ("basement_features", 37, 3),
           ("building_amenities", 38, 1), ("maintenance_included", 38, 3),
           ("appliances_included", 39, 1), ("year_built", 40, 1), ("ownership", 40, 3),
           ("floor_plan", 41, 1), ("views", 41, 3), ("misc", 42, 1), ("pets", 42, 3),
           ("laundry", 43, 1), ("possession", 43, 3)]
BOX = [("last_price", "LP:"), ("ml_num", "ML#:"), ("address", "Addr:"), ("town", "Town:"),
       ("zipcode", "Zip:"), ("county", "County:"), ("county_locale", "County Locale#:"),
       ("areacode", "Area#:"), ("direct", "Direct:"), ("original_lp", "Orig LP:"),
       ("days_on_mkt", "DOM:")]


def _int(text):
    try:
        return int(text)
    except (TypeError, ValueError):
        return None


def photo_id(listing):
    return listing["tables"][1]["first_div_id"] if len(listing["tables"]) > 1 else None


def photo_count(listing):
    """The number that ends the text of the listing's count label."""
    labels = [d["text"] for d in listing["divs"] if photo_id(listing) is not None and d["id"] == f"CountDiv{photo_id(listing)}"]
    words = labels[0].replace(NB + "HD", "").split() if labels else []
    return _int(words[-1]) if words else None


def listing_record(listing, url):
    """The fields of one listing, typed, by the plain rules; those of its header tables are left to tests on written pages."""
    text = listing["text"].lower()
    offset = 1 if ("virtual" in text and "tour" in text and url != EXEMPT) else 0
    tables = listing["tables"]

    def table(t):
        return tables[t + offset] if t + offset < len(tables) else None

    def cell(t, c):
        tb = table(t)
        if tb is None or c >= len(tb["cells"]):
            return None
        return tb["cells"][c]

    rec = {}

    for spec, strip in ((ROOM, False), (BUILDING, True), (FEATURE, True)):
        for n, t, c in spec:
            v = cell(t, c)
            if v is not None:
                v = v.replace("$", "").replace(",", "")
                if n != "monthly_maintenance":
                    v = v.replace(NB, "empty")
                if strip:
                    v = v.strip()
            if n == "easements" and v is None:
                v = "empty"
            rec[n] = v

    lines = (listing["box_text"] or "").strip().replace("\t", "").split("\n")
    for n, label in BOX:
        # A value stands on the line below its label.
        below = (v for k, v in zip(lines, lines[1:]) if k.endswith(label) and (n == "original_lp" or not k.endswith("Orig LP:")))
        v = next(below, None)
        if v is not None:
            if n in ("last_price", "original_lp"):
                v = _int(v.replace("$", "").replace(",", ""))
            elif n == "days_on_mkt":
                v = _int(v)
            elif n == "county":
                v = v.title().strip()
            else:
                v = v.strip()
        rec[n] = v

    lid, count = photo_id(listing), photo_count(listing)
    if lid is not None and count is not None:
        rec["image_urls"] = [f"{PHOTO_BASE}/{lid}.{k}.JPG?v=1" for k in range(1, count + 1)]
    elif listing["first_img_src"] is not None:
        rec["image_urls"] = [listing["first_img_src"]]
    else:
        rec["image_urls"] = None
    return rec


def stored_values(rec, order):
    out = []
    for n in order:
        v = rec[n]
        if n == "image_urls":
            v = "||".join(v)
        out.append(str(v).replace("'", "").replace('"', ""))
    return out


# -- mail ----------------------------------------------------------------------
class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []
        self.skip = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1
        elif tag == "a" and not self.skip:
            self.hrefs.append(dict(attrs).get("href"))

    def handle_endtag(self, tag):
        if tag in ("script", "style") and self.skip:
            self.skip -= 1


def decode(raw):
    """(from, date, hrefs) of a raw export, or None when it does not decode."""
    if raw is None or not re.fullmatch(r"[A-Za-z0-9_-]*={0,2}", raw):
        return None
    body = raw.rstrip("=")
    if len(body) % 4 == 1:
        return None
    try:
        data = base64.urlsafe_b64decode(body + "=" * (-len(body) % 4))
    except binascii.Error:
        return None
    msg = email.message_from_bytes(data)
    html = None
    for part in msg.walk():
        if part.get_content_type() == "text/html" and not part.is_multipart():
            payload = part.get_payload(decode=True)
            html = payload.decode(part.get_content_charset() or "us-ascii", errors="replace")
            break
    hrefs = []
    if html is not None:
        p = _Anchors()
        p.feed(html.replace("\r\n", "\n"))
        p.close()
        hrefs = p.hrefs

    def header(name):
        # the header bytes as written: UTF-8, not RFC 2047 decoded
        for k, v in msg.raw_items():
            if k.lower() == name.lower():
                return v.encode("ascii", "surrogateescape").decode("utf-8", "replace")
        return None

    return header("From"), header("Date"), hrefs


def token_of(hrefs):
    for h in hrefs:
        if h is None or "?" not in h:
            continue
        query = h.split("?", 1)[1].split("#", 1)[0]
        for part in query.split("&"):
            if part.startswith("token="):
                return part[len("token="):]
    return None


def latest_messages(tables_dir):
    rows = duckdb.execute(
        f"SELECT mailbox, msg_id, received_at, exported_at, raw FROM '{tables_dir}/mail_messages.parquet'"
    ).fetchall()
    best = {}
    for r in rows:
        k = (r[0], r[1])
        if k not in best or r[3] > best[k][3]:
            best[k] = r
    return list(best.values())


def token_links(tables_dir, sender, base_url):
    msgs = latest_messages(tables_dir)
    by_box = {}
    for m in msgs:
        by_box.setdefault(m[0], []).append(m)
    out = []
    for box, items in by_box.items():
        items.sort(key=lambda m: m[1])
        items.sort(key=lambda m: m[2], reverse=True)
        for no, m in enumerate(items):
            d = decode(m[4])
            if d is None or d[0] != sender:
                continue
            token = token_of(d[2])
            out.append((box, m[1], no, d[1], token, None if token is None else base_url + token))
    return out


# -- pages ---------------------------------------------------------------------
class _Links(HTMLParser):
    """Anchors and elements of one class, in document order."""

    def __init__(self, extra_class=None):
        super().__init__(convert_charrefs=True)
        self.extra_class = extra_class
        self.items = []
        self.open_anchor = None
        self.skip = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1
            return
        a = dict(attrs)
        classes = (a.get("class") or "").split()
        if tag == "a":
            if self.open_anchor is not None:
                self.open_anchor = None
            item = {"tag": "a", "href": a.get("href"), "class": a.get("class"), "text": []}
            self.items.append(item)
            self.open_anchor = item
        elif self.extra_class in classes:
            self.items.append({"tag": tag, "href": a.get("href"), "class": a.get("class"), "text": []})

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag == "a":
            self.open_anchor = None

    def handle_endtag(self, tag):
        if tag in ("script", "style") and self.skip:
            self.skip -= 1
        elif tag == "a":
            self.open_anchor = None

    def handle_data(self, data):
        if self.open_anchor is not None and not self.skip:
            self.open_anchor["text"].append(data)


def page_links(html, extra_class=None):
    p = _Links(extra_class)
    p.feed(html.replace("\r\n", "\n").replace("\r", "\n"))
    p.close()
    for item in p.items:
        item["text"] = " ".join("".join(item["text"]).split())
    return p.items


def distinct_pages(tables_dir):
    return duckdb.execute(
        f"SELECT DISTINCT page_id, session_id, account, url, captured_at, arrived_at, http_status, html "
        f"FROM '{tables_dir}/portal_pages.parquet'"
    ).fetchall()


def report_link(items):
    chosen, source = None, None
    for it in items:
        if it["tag"] == "a" and it["text"] == "Printable Reports":
            chosen, source = it, "text"
            break
    if chosen is None:
        for it in items:
            if "icon-print-report" in (it["class"] or "").split():
                chosen, source = it, "icon"
                break
    if chosen is None:
        return None, None
    href = chosen["href"]
    if href is None or href.lower().startswith("javascript:"):
        return None, source
    return href, source


def span_count(html):
    body = re.sub(r"<!--.*?(?:-->|$)", "", html, flags=re.S)
    body = re.sub(r"<(script|style)\b[^>]*>.*?(?:</\1\s*>|$)", "", body, flags=re.S | re.I)
    ids = re.findall(r"""<(?i:span)\s(?:[^>]*?\s)?(?i:id)\s*=\s*["']?(L[0-9]+)(?=["'\s/>])""", body)
    return len(set(ids))
