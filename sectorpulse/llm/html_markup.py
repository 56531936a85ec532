"""Tokenize HTML into tags and text in linear time, even when the markup is malformed.

Some crawled pages make the standard library parser raise an error or run for hours, and one such page can fail a job.
As in a browser, an unclosed tag, comment or script extends to the end of the page.
"""

import re
from collections.abc import Iterator
from html import unescape

START, END, TEXT = "start", "end", "text"

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([A-Za-z][^\s/>]*+) ( (?: [^>=]++ | =\s*+ (?:"[^"]*+"|'[^']*+')? )*+ ) >?
           | !-- (?: -?> | .*? (?:--!?>|\Z) )
           | !\[CDATA\[ .*? (?:]]>|\Z)
           | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_LONG_CHARREF_PATTERN = re.compile("&#([0-9]{9,})")

# End tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE | re.ASCII)
    for tag in ("script", "style", "textarea", "title")
}


def tokenize_html(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield tuples of token type, lowercase tag name or decoded text, and raw attributes (start tags only).

    Comments, declarations and the content of script, style, textarea and title elements are skipped.
    """
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            yield TEXT, _decode_entities(html[pos : match.start()]), ""
        slash, name, attributes = match.groups("")
        tag, pos = name.lower(), match.end()
        if slash:
            yield END, tag, ""
        elif tag:
            yield START, tag, attributes
            if attributes == "/" or attributes.endswith((" /", "\n/", '"/', "'/")):
                yield END, tag, ""
            elif tag in _RAW_TEXT_END_PATTERNS:
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
                pos = end_match.start() if end_match else len(html)
    if pos < len(html):
        yield TEXT, _decode_entities(html[pos:]), ""


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse attributes into a dict keyed by lowercase name, keeping the first value of any duplicate."""
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
    }


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate long numeric references to stay within Python's int parsing limit. Eight digits exceed any code point.
    return unescape(
        _LONG_CHARREF_PATTERN.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )
