"""Text column expressions for crawled article pages (JVM regex, no Python UDFs).

Patterns avoid look-around so the same expressions run on Java regex and RE2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftline.functions.numeric import col_of

TITLE_OPEN = '<div class="article-head-title">'
BODY_OPEN = '<div id="article-view-content-div">'
TITLE_PATTERN = r'(?s)<div class="article-head-title">(.*?)</div>'
BODY_PATTERN = r'(?s)<div id="article-view-content-div">(.*?)</div>'
PARAGRAPH_PATTERN = r"(?s)<p(?:\s[^>]*)?>(.*?)</p>"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
#: White space of any script, such as the no-break space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(c) -> Column:
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def article_title(html, missing: str) -> Column:
    """Text of the first title block, trimmed; ``missing`` when the page has no title block."""
    h = col_of(html)
    return F.when(h.contains(TITLE_OPEN), strip_space(F.regexp_extract(h, TITLE_PATTERN, 1))).otherwise(F.lit(missing))


def article_body(html, missing: str) -> Column:
    """Paragraph texts of the first body block, each trimmed, joined by one space."""
    h = col_of(html)
    body = F.regexp_extract(h, BODY_PATTERN, 1)
    paragraphs = F.transform(F.regexp_extract_all(body, F.lit(PARAGRAPH_PATTERN), 1), lambda p: strip_space(p))
    return F.when(h.contains(BODY_OPEN), F.array_join(paragraphs, " ")).otherwise(F.lit(missing))


def byline_date(line) -> Column:
    """Article date from a list-page byline: first word of the third '|' field, else of the line."""
    ln = col_of(line)
    parts = F.split(ln, r"\|")
    field = F.when(F.size(parts) >= 3, F.element_at(parts, 3)).otherwise(ln)
    word = F.element_at(F.split(strip_space(field), r"\s+"), 1)
    return F.when(word.rlike(ISO_DATE_PATTERN), F.try_to_date(word, "yyyy-MM-dd"))


def prefix(c, n: int) -> Column:
    """First ``n`` characters (code points)."""
    return F.substring(col_of(c), 1, n)
