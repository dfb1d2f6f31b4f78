"""Main-text extraction for one HTML page (stdlib parser, tolerant of broken markup).

Takes the ``<article>`` element, or the whole body where that has no text; drops script, style, navigation, header,
footer, aside, form and ad blocks; decodes entities; joins paragraph texts
with newlines.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

# Elements whose content is never article text.
SKIP_TAGS = {"title", "script", "style", "noscript", "nav", "header", "footer", "aside", "form",
             "iframe", "svg", "template", "button", "select"}
# Class or id fragments that mark ads and boilerplate blocks.
BOILERPLATE = re.compile(r"(^|[\s_-])(ad|ads|advert|advertisement|sponsor|sponsored|promo|banner|"
                         r"cookie|newsletter|subscribe|paywall|related|share|social|comments?)($|[\s_-])",
                         re.IGNORECASE)
BLOCK_TAGS = {"p", "div", "section", "article", "br", "li", "h1", "h2", "h3", "h4", "h5", "h6",
              "blockquote", "pre", "tr", "td", "main", "ul", "ol", "table", "figcaption"}
VOID_TAGS = {"br", "img", "hr", "meta", "link", "input", "source", "wbr", "area", "base", "col"}


class _TextCollector(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, bool]] = []
        self.skip_depth = 0
        self.article_depth = 0
        self.outer_skips: list[int] = []
        self.article_parts: list[str] = []
        self.page_parts: list[str] = []

    def _is_boiler(self, tag: str, attrs) -> bool:
        if tag in ("html", "body", "main", "article"):
            return False
        if tag in SKIP_TAGS:
            return True
        for name, value in attrs:
            if name in ("class", "id", "role") and value and BOILERPLATE.search(value):
                return True
            if name == "role" and value in ("navigation", "banner", "contentinfo", "complementary"):
                return True
            if name == "hidden" or (name == "aria-hidden" and value == "true"):
                return True
        return False

    def handle_starttag(self, tag, attrs):
        if tag in VOID_TAGS:
            if tag == "br":
                self._emit("\n")
            return
        boiler = self._is_boiler(tag, attrs)
        if tag == "p":
            self._close_open_paragraph()
        self.stack.append((tag, boiler))
        if boiler:
            self.skip_depth += 1
        if tag == "article":
            # Whatever its parents are called, an article is text.
            self.outer_skips.append(self.skip_depth)
            self.skip_depth = 0
            self.article_depth += 1
        if tag in BLOCK_TAGS:
            self._emit("\n")

    def _close_open_paragraph(self):
        if self.stack and self.stack[-1][0] == "p":
            self._pop_to(len(self.stack) - 1)

    def _pop_to(self, index: int):
        while len(self.stack) > index:
            tag, boiler = self.stack.pop()
            if boiler:
                self.skip_depth -= 1
            if tag == "article":
                self.skip_depth = self.outer_skips.pop()
                self.article_depth -= 1
            if tag in BLOCK_TAGS:
                self._emit("\n")

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                self._pop_to(i)
                return

    def handle_data(self, data):
        if self.skip_depth == 0:
            self._emit(data)

    def _emit(self, text: str):
        self.page_parts.append(text)
        if self.article_depth > 0:
            self.article_parts.append(text)


def _tidy(parts: list[str]) -> str:
    text = "".join(parts)
    lines = [re.sub(r"[ \t\r\f\v ]+", " ", ln).strip() for ln in text.split("\n")]
    return "\n".join(ln for ln in lines if ln)


def main_text(html: str | None) -> str | None:
    """Text of a page's article, else of its body; None when all of it is boilerplate (a paywall)."""
    if html is None or not html.strip():
        return None
    parser = _TextCollector()
    try:
        parser.feed(html)
        parser.close()
    except Exception:
        return None
    return _tidy(parser.article_parts) or _tidy(parser.page_parts) or None
