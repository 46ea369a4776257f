"""HTML extraction: the contiguous page region that scores best as main text.

A page becomes a row of tokens: the words of its visible text and its tags.
Words score positive and tags score by how many more pages have them outside
the article than inside.  Those weights are counted on pages whose authors
marked the article up, and are then used for every page.  One linear scan finds
the contiguous tokens with the largest sum, and their text is the result.
Tags inside a marked-up article cost nothing: whatever they divide is content.

Parts that are never main text (menus, headers and footers of the page,
sidebars, forms, scripts, adverts, notices, reader comments) count neither for
nor against the text around them, wherever they stand.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.sources.tables import read_table

# Comments, elements whose content isn't text, declarations, and tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE)

# Elements inside a line: they don't end a word or a block.
INLINE = set("a abbr b bdi bdo big cite code data dfn em font i ins kbd label mark q rp rt ruby s "
             "samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE = set("nav aside footer form menu dialog button select head".split())
HEADINGS = {f"h{i}" for i in range(1, 7)}
# Names that mark an element as one of those parts, when its class, id or role
# consists of them and of words that only say where it stands.
_PARTS = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|"
          r"footer|header|masthead|menu|nav\w*|newsletter|notice|popup|promo\w*|related|share|sharing|"
          r"sidebar|social|sponsor\w*|subscribe|toolbar|widget)")
_PLACES = (r"(?:\d+|area|bar|block|bottom|box|buttons?|container|form|global|inner|left|links?|list|main|page|"
           r"posts?|primary|right|secondary|section|site|top|wrapper)")
BOILERPLATE_NAME = re.compile(rf"(?:{_PLACES}[-_]+)*{_PARTS}(?:[-_]+(?:{_PARTS}|{_PLACES}))*", re.IGNORECASE)
NAMING = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)

# Pages whose markup the weights are counted on: at most this many, those with
# the smallest hash of their id.
TRAINING_PAGES = 2000
WORD_SCORE = 0.1
# Added to both shares of pages that a tag's score compares, so no score is below
# log(0.05 / 1.05), or about 30 words, however many pages are counted.
SHARE_OFFSET = 0.05
# An article with less of a page's words than this may be a teaser beside the main text.
ARTICLE_SHARE = 0.25

Token = tuple[str, str]  # ("word", text), ("break", ""), or (tag name, "")


def _is_boilerplate(name: str, attributes: str, inside_article: bool) -> bool:
    if name in BOILERPLATE or name == "header" and not inside_article:
        return True
    if name in HEADINGS or name in ("html", "body", "main", "article"):
        return False
    names = [n for m in NAMING.finditer(attributes) for n in m[1].strip("\"'").split()]
    # An article's own header holds its title.
    return any(BOILERPLATE_NAME.fullmatch(n) and not (inside_article and "header" in n.lower()) for n in names)


def content_holders(page: str, marks: list[re.Match[str]]) -> set[int]:
    """Which of the page's tags open an element around its largest article or, without one, most of its text."""
    text_before, total, at = [], 0, 0
    for m in marks:
        total += len(page[at:m.start()].strip())
        text_before.append(total)
        at = m.end()
    total += len(page[at:].strip())
    open_tags: list[tuple[str, int]] = []
    spans: list[tuple[int, int, str]] = []  # opening tag, closing tag, name

    def close(depth: int, end: int) -> None:
        spans.extend((i, end, name) for name, i in open_tags[depth:])
        del open_tags[depth:]

    for i, m in enumerate(marks):
        name = (m[3] or "").lower()
        if m[2]:
            depth = next((d for d in range(len(open_tags) - 1, -1, -1) if open_tags[d][0] == name), None)
            if depth is not None:
                close(depth, i)
        elif name and name not in VOID and not m[4].endswith("/"):
            open_tags.append((name, i))
    text_before.append(total)
    close(0, len(marks))
    articles = [(text_before[b] - text_before[a], -a, b) for a, b, name in spans if name == "article"]
    if articles:
        _, first, last = max(articles)
        return {a for a, b, _ in spans if a <= -first and b >= last}
    return {a for a, b, _ in spans if 2 * (text_before[b] - text_before[a]) > total}


def page_tokens(page: str | None) -> list[Token]:
    """The page's text pieces and tags in order, with a break for each boilerplate part.

    A boilerplate part ends with its own closing tag; an unclosed one ends
    where an element around it closes.  Whatever its name, an element around the
    article is none.
    """
    tokens: list[Token] = []
    page = page or ""
    marks = list(MARKUP.finditer(page))
    holders = content_holders(page, marks)
    at, open_tags, skip_from = 0, [], None

    def text(piece: str) -> None:
        if piece and skip_from is None:
            tokens.append(("word", html.unescape(piece)))

    for i, m in enumerate(marks):
        text(page[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if m[2]:  # closing tag
            if name in open_tags:
                depth = len(open_tags) - 1 - open_tags[::-1].index(name)
                del open_tags[depth:]
                if skip_from is not None and depth <= skip_from:
                    own_end, skip_from = depth == skip_from, None
                    if own_end:
                        continue
            if skip_from is None:
                tokens.append(("/" + name, ""))
            continue
        alone = name in VOID or m[4].endswith("/")
        if skip_from is None:
            if not alone and i not in holders and _is_boilerplate(name, m[4], "article" in open_tags):
                skip_from = len(open_tags)
                tokens.append(("break", ""))
            else:
                tokens.append((name, ""))
        if not alone:
            open_tags.append(name)
    text(page[at:])
    return tokens


def tag_counts(page: str | None) -> tuple[Counter, Counter]:
    """Tags inside and outside the page's marked-up article; nothing without one."""
    names = [name for name, _ in page_tokens(page) if name not in ("word", "break")]
    if "article" not in names or "/article" not in names:
        return Counter(), Counter()
    first, last = names.index("article"), len(names) - 1 - names[::-1].index("/article")
    return Counter(names[first + 1:last]), Counter(names[:first + 1] + names[last:])


def learn_tag_scores(pages: DataFrame, page: str = "html",
                     max_pages: int = TRAINING_PAGES) -> dict[str, float]:
    """Score of each tag: at most 0, the log ratio of the pages with it inside and outside articles.

    Both are shares of the marked-up pages, so more pages of the same kind give
    the same scores.  Rare tags are pulled towards 0.  Without marked-up pages
    there are no scores and tags count as neutral.
    """
    marked = pages.where(F.col(page).contains("<article")).select(
        "page_id", F.col(page).alias("_page"))
    # Only ids are sorted; there are at most max_pages of them, so they may be broadcast.
    ids = (marked.select("page_id").distinct()
           .orderBy(F.xxhash64("page_id"), "page_id").limit(max_pages))
    chosen = marked.join(F.broadcast(ids), "page_id", "left_semi")

    @F.pandas_udf("array<struct<tag: string, inside: bigint, outside: bigint>>")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: [
            {"tag": tag, "inside": int(tag in i), "outside": int(tag in o)}
            for i, o in [tag_counts(x)] for tag in sorted({*i, *o})])

    rows = (chosen.select(F.explode(count("_page")).alias("t")).groupBy("t.tag")
            .agg(F.sum("t.inside").alias("inside"), F.sum("t.outside").alias("outside")).collect())
    # Every counted page has the article's own tag outside.
    counted = max((r["outside"] for r in rows), default=0)
    return {r["tag"]: min(0.0, math.log((r["inside"] / counted + SHARE_OFFSET)
                                        / (r["outside"] / counted + SHARE_OFFSET))) for r in rows}


def token_scores(tokens: list[Token], tag_scores: dict[str, float]) -> list[float]:
    """Words by their number, tags by their score, or 0 inside an article.

    Where a marked-up article holds a good part of the page's words, those outside
    count against the region, so that no notice before it gets in, however long.
    """
    scores, articles, words = [], 0, [0, 0]
    outside = []
    for name, text in tokens:
        if name == "/article":
            articles = max(0, articles - 1)
        if name == "word":
            n = len(text.split())
            words[articles > 0] += n
            scores.append(WORD_SCORE * n)
            if not articles:
                outside.append(len(scores) - 1)
        else:
            scores.append(0.0 if articles else tag_scores.get(name, 0.0))
        if name == "article":
            articles += 1
    if ARTICLE_SHARE * sum(words) <= words[1]:
        for i in outside:
            scores[i] = -scores[i]
    return scores


def best_region(scores: list[float]) -> tuple[int, int]:
    """(start, end) of the contiguous scores with the largest positive sum, in one pass."""
    best, total = 0.0, 0.0
    start, region = 0, (0, 0)
    for i, score in enumerate(scores):
        if total <= 0:
            start, total = i, 0.0
        total += score
        if total > best:
            best, region = total, (start, i + 1)
    return region


def main_text(page: str | None, tag_scores: dict[str, float]) -> str:
    """The best region's text with white space collapsed; empty if the page has no words."""
    tokens = page_tokens(page)
    start, end = best_region(token_scores(tokens, tag_scores))
    pieces = [text if name == "word" else "" if name.lstrip("/") in INLINE else " "
              for name, text in tokens[start:end]]
    return " ".join("".join(pieces).split())


def extract_main_text(pages: DataFrame, tag_scores: dict[str, float], page: str = "html",
                      out: str = "text") -> DataFrame:
    """Input rows plus the main text of each whole page; a null page gives an empty text."""

    @F.pandas_udf("string")
    def extract(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: main_text(x, tag_scores)).astype(object)

    return pages.withColumn(out, extract(page))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, with tag scores counted on pages of the same table."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return (extract_main_text(pages, learn_tag_scores(pages))
            .select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")))
