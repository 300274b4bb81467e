"""Anchors of fetched web pages, extracted with JVM regular expressions.

Pages are scanned where they lie; there is no shuffle. HTML comments and
script elements are blanked first, then every ``<a ...>...</a>`` is taken in
document order. The ``href`` may be double-, single- or un-quoted; the text
is the anchor's text nodes, each stripped, joined with no separator.
Character references are decoded. An anchor that isn't closed ends at the
next one.
"""

from __future__ import annotations

import json
from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Comments and script elements hide anchors that a browser would not show. A mark stays, as they part text.
_HIDDEN = r"(?is)<!--.*?-->|<script\b[^>]*>.*?</script\s*>"
# What may stand in a tag: quoted values, which can hold ``>``, and the rest.
_IN_TAG = r"""(?:[^>"']|"[^"]*"|'[^']*')"""
# The start tag of an anchor, and the anchor up to its end tag, the next anchor or the end of the page.
_START = rf"(?is)^<a(?=[\s/>]){_IN_TAG}*+>"
_ANCHOR = rf"(?is)<a(?=[\s/>]){_IN_TAG}*+>.*?(?=</a\s*>|<a[\s/>]|\z)"
# The first href outside quoted values, in its three quotings or without a value.
_HREF = (
    rf"""(?is)^<a{_IN_TAG}*?(?:[\s/]|"[^"]*"|'[^']*')href(?=[\s=/>])"""
    r"""(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?"""
)
_MARK = "<!>"
# A tag's name starts with a letter; any other ``<`` is text.
_TAG = rf"</?[a-zA-Z]{_IN_TAG}*+>|<![^>]*>"
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Text split into character references and the runs between them.
_TOKENS = r"&#[xX][0-9a-fA-F]+;|&#[0-9]+;|&[a-zA-Z][a-zA-Z0-9]*;|[^&]+|&"


def _utf16(units: Column) -> Column:
    """Text of UTF-16 code units given as one hexadecimal string."""
    return F.decode(F.unhex(units), "UTF-16BE")


def _code_point_text(n: Column) -> Column:
    """The character of code point ``n``; NULL outside Unicode or for surrogates."""
    low = F.lpad(F.hex(n), 4, "0")
    m = n - F.lit(0x10000)
    pair = F.concat(
        F.lpad(F.hex(F.lit(0xD800) + F.floor(m / 1024)), 4, "0"),
        F.lpad(F.hex(F.lit(0xDC00) + F.pmod(m, F.lit(1024))), 4, "0"),
    )
    return (
        F.when((n < 1) | (n > 0x10FFFF) | n.between(0xD800, 0xDFFF), F.lit(None).cast("string"))
        .when(n <= 0xFFFF, _utf16(low))
        .otherwise(_utf16(pair))
    )


def _numeric_reference(t: Column) -> Column:
    hex_ref = t.rlike("^&#[xX]")
    digits = F.regexp_extract(t, r"^&#[xX]?0*([0-9a-fA-F]{1,8});$", 1)
    n = F.when(hex_ref, F.conv(digits, 16, 10)).otherwise(digits).try_cast("long")
    return F.when(t.rlike("^&#"), F.coalesce(_code_point_text(n), t)).otherwise(t)


def _named_reference(t: Column) -> Column:
    """The character of an HTML name such as ``&eacute;``; unknown names stay as they are."""
    names = {f"&{n};": chr(c) for n, c in name2codepoint.items()} | {"&apos;": "'"}
    known = F.from_json(F.lit(json.dumps(names)), "map<string,string>")
    return F.when(t.rlike("^&[a-zA-Z]"), F.coalesce(F.try_element_at(known, t), t)).otherwise(_numeric_reference(t))


def decode_entities(c: Column) -> Column:
    """Replace numeric (``&#233;``, ``&#xE9;``) and named (``&eacute;``) references, each once."""
    tokens = F.regexp_extract_all(c, F.lit(_TOKENS), 0)
    return F.when(c.contains("&"), F.array_join(F.transform(tokens, _named_reference), "")).otherwise(c)


def _href(anchor: Column) -> Column:
    dq, sq, bare = (F.regexp_extract(anchor, _HREF, k) for k in (1, 2, 3))
    raw = F.when(dq != "", dq).when(sq != "", sq).otherwise(bare)
    return F.when(anchor.rlike(_HREF), decode_entities(raw))


def _text(inner: Column) -> Column:
    nodes = F.split(inner, _TAG)
    stripped = F.transform(nodes, lambda t: F.regexp_replace(decode_entities(t), _EDGE_SPACE, ""))
    return F.array_join(stripped, "")


def extract_links(
    pages: DataFrame, page_id: str = "page_id", html: str = "html", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Every anchor with an ``href``: ``(page_id, pos, href, text, *keep)``.

    ``pos`` numbers the page's anchors that have an ``href``, from 0. Columns
    named in ``keep`` (a page's site, say) are carried along, so resolving
    links needs no join back to the pages.
    """
    visible = F.regexp_replace(F.col(html), _HIDDEN, _MARK)
    anchors = F.regexp_extract_all(visible, F.lit(_ANCHOR), 0)
    parsed = F.transform(
        anchors,
        lambda a: F.struct(
            _href(a).alias("href"), _text(F.regexp_replace(a, _START, "")).alias("text")
        ),
    )
    kept = F.filter(parsed, lambda x: x["href"].isNotNull())
    return pages.select(
        F.col(page_id).alias("page_id"), *keep, F.posexplode_outer(kept).alias("pos", "a")
    ).filter(F.col("a").isNotNull()).select(
        "page_id", F.col("pos").cast("int").alias("pos"), "a.href", "a.text", *keep
    )
