"""Page extraction jobs against a plain-Python reading of the same pages."""

import json
import re
import urllib.parse
from html.parser import HTMLParser

import pandas as pd
import pytest
from matchform.sources import pages as PG

HEX = re.compile(r"\\x([0-9A-Fa-f]{2})")


def payload(html, var):
    if html is None:
        return None
    m = re.search(rf"var\s+{var}\s*=\s*JSON\.parse\('(.*?)'\);", html, re.S)
    if not m:
        return None
    return HEX.sub(lambda g: chr(int(g.group(1), 16)), m.group(1))


def num(v, kind):
    if v is None:
        return None
    try:
        return int(v) if kind == "int" else float(v)
    except (TypeError, ValueError):
        return None


def kind_of(t):
    name = t.typeName()
    return "int" if name in ("integer", "long") else ("float" if name == "double" else "str")


def load_pages(root):
    return pd.read_parquet(f"{root}/crawl_pages.parquet")


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_hex_decoding_changes_nothing_else(spark):
    # Made-up payload text with every escape case.
    text = r"a\x22b\x5Cu00e9\x27 + % é \n \\x41"
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(PG.decode_hex_escapes(df.t)).first()[0]
    assert got == HEX.sub(lambda g: chr(int(g.group(1), 16)), text)


def _ok(pages, kind):
    pat = PG.LEAGUE_URL if kind == "league" else PG.MATCH_URL
    return pages[(pages.status == 200) & pages.url.str.match(pat) & pages.html.notna()]


class _Lineup(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.side = None
        self.depth = 0
        self.rows = []
        self.field = None
        self.cur = None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        cls = a.get("class", "") or ""
        if tag == "div":
            if self.side:
                self.depth += 1
            elif "roster-home" in cls:
                self.side, self.depth = "h", 1
            elif "roster-away" in cls:
                self.side, self.depth = "a", 1
        elif tag == "label" and self.side and "player" in cls:
            self.cur = {"side": self.side, "id": int(a["data-id"]), "name": "", "pos": "", "time": ""}
        elif tag == "span" and self.cur is not None:
            self.field = {"player-name": "name", "player-position": "pos", "player-time": "time"}.get(cls)

    def handle_endtag(self, tag):
        if tag == "div" and self.side:
            self.depth -= 1
            if self.depth == 0:
                self.side = None
        elif tag == "label" and self.cur is not None:
            self.rows.append(self.cur)
            self.cur = None
        elif tag == "span":
            self.field = None

    def handle_data(self, data):
        if self.cur is not None and self.field:
            self.cur[self.field] += data
