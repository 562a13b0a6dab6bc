"""Main text of web pages, without the template that pages of a host share.

Pages of one host come from the same template, whose tokens (tags at their place
in the page, and fixed texts) occur equally often in the same pages.  Tokens are
therefore grouped by their occurrence vectors.  A vector is never built: it is
summed up in a hash that doesn't depend on the order of pages, so a host with a
third of all pages is counted by partial aggregates like any other.  Groups of
several tokens that most pages of the host share make up its template.  What
remains between them are slots, and the texts in slots are extracted, except
where the markup itself says that a part isn't the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.llm.storage import stored

#: Pages of a host, at least, and share of them in which a template token occurs.
LEAST_PAGES = 4
TEMPLATE_SHARE = 0.5

#: Elements whose text never belongs to the article.
_NEVER = set("""script style noscript template iframe object svg math canvas audio video head title nav aside
    form button select textarea input footer dialog menu""".split())
#: Words in class, id or role that mark such parts, whatever the element.
_MARKS = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies
    consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login paywall sidebar
    menu nav navbar navigation breadcrumb breadcrumbs pagination pager header masthead footer comment comments disqus
    respond replies share sharing social related recommended search toolbar widget complementary contentinfo""".split())
#: Words that may stand beside those in the name of such a part of an article.
_PLAIN = set("""area bar block box buttons container content form icons inner items links list post posts section widget
    wrap wrapper""".split())
#: Elements of an article whose ids name what they are about.
_TITLED = set("h1 h2 h3 h4 h5 h6 p".split())
_ARTICLE = {"article", "main"}
_BY_NAMES, _BY_ELEMENT = 1, 2
_BLOCKS = set("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr
    ul""".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}

#: Attributes as browsers read them: a quote only counts where a value begins.
_ATTRIBUTES = r"""(?:[\s/]++|(?:=[^\s/>=]*+|[^\s/>=]++)(?:\s*+=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+)?+)?+)*+"""
#: Whatever begins like a tag matches, up to the end of the page if need be, so no part is searched twice.
_TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)", re.S)
_NAMES = re.compile(r"""(?<![^\s"'/])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    """Text of one block, where it stands, whether the markup calls it part of an
    article, and whether that article stands in a wrapper named like a part that isn't."""

    path: str
    text: str
    article: bool
    wrapped: bool


def _names(attributes: str) -> dict[str, str]:
    """The element's class, id and role in lower case."""
    return {kind.lower(): "".join(values).lower() for kind, *values in _NAMES.findall(attributes)}


def _is_marked(element: str, names: dict[str, str], article: bool) -> bool:
    """Whether names say that an element is no part of the article.  Around an
    article one word is enough.  Inside, a whole name has to say so: a heading may
    be about comments, and a header holds the title."""
    if not article:
        return not _MARKS.isdisjoint(_WORD.findall(" ".join(names.values())))
    whole = " ".join(text for kind, text in names.items() if kind != "id" or element not in _TITLED).split()
    words = [set(_WORD.findall(name)) for name in whole]
    return any(w <= _MARKS | _PLAIN and w & _MARKS and not w & {"header", "masthead"} for w in words)


def read_page(page: str) -> tuple[list[Block], Counter]:
    """The blocks that markup doesn't exclude, and how often each place of the page's tags occurs.

    A wrapper's class, id or role may name a sidebar although the wrapper holds
    the whole page.  What it excludes therefore ends at a main element, and at an
    article if the page has no other: lists of related articles stay out.
    """
    blocks: list[Block] = []
    tags: Counter = Counter()
    # Open elements: name, path, whether excluded (by names only, or by an element),
    # whether inside an article, whether that is in an excluded wrapper.
    stack = [("", "", 0, False, False)]
    opened: Counter = Counter()
    plain = False
    words: list[str] = []
    at, end = 0, len(page)

    def flush() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            blocks.append(Block(stack[-1][1], text, *stack[-1][3:]))
        words.clear()

    while at < end:
        tag = _TAG.search(page, at)
        stop = tag.start() if tag else end
        if not stack[-1][2] and stop > at:
            words.append(page[at:stop])
        if not tag:
            break
        at = tag.end()
        closing, name, attributes = tag.groups()
        if name is None:
            continue
        name = name.lower()
        if name in _BLOCKS:
            flush()
        elif name in ("br", "td", "th"):
            words.append(" ")
        if closing:
            while opened[name]:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == name:
                    break
            continue
        _, above, excluded, article, wrapped = stack[-1]
        if name in ("p", "li") and stack[-1][0] == name:
            opened[stack.pop()[0]] -= 1
            _, above, excluded, article, wrapped = stack[-1]
        names = _names(attributes) if attributes else {}
        path = xxhash.xxh64_hexdigest("\0".join([above, name, *names.values()]).encode("utf-8", "replace"))
        tags[path] += 1
        if name in _VOID or attributes.endswith("/"):
            continue
        if name in _RAW:
            close = re.compile(f"</{name}", re.I).search(page, at)
            at = close.start() if close else end
        marked = bool(names) and _is_marked(name, names, article)
        if name == "main" and excluded == _BY_NAMES:
            excluded = 0
        elif name == "article" and excluded == _BY_NAMES:
            if not marked and not opened["article"]:
                excluded, wrapped = 0, True
        elif name not in _ARTICLE and name not in ("html", "body"):
            if name in _NEVER or (name == "header" and not article):
                excluded = _BY_ELEMENT
            elif marked:
                excluded = excluded or _BY_NAMES
        plain |= name == "article" and not excluded and not wrapped
        opened[name] += 1
        stack.append((name, path, excluded, article or (name in _ARTICLE and not excluded), wrapped))
    if not stack[-1][2]:
        flush()
    return [b for b in blocks if not (plain and b.wrapped)], tags


def _token(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\0".join(parts).encode("utf-8", "replace")) - (1 << 63)


def main_text(page: str, template: set[int]) -> str:
    """The page's article as lines, one for each block.

    The text is every block that isn't part of the host's template.  If the
    markup names an article, only blocks inside it count, and the template only
    ends at its edges: what all articles of a host have in their midst, such as
    the subheadings of recipes, belongs to them.
    """
    blocks, _ = read_page(page)
    own = [_token(b.path, b.text) not in template for b in blocks]
    if any(b.article for b in blocks):
        inside = [i for i, b in enumerate(blocks) if b.article]
        slots = [i for i in inside if own[i]]
        return "\n".join(blocks[i].text for i in inside if slots and slots[0] <= i <= slots[-1])
    return "\n".join(b.text for b, mine in zip(blocks, own) if mine)


def _tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, tokens, times = [], [], []
        for text in batch.column("html").to_pylist():
            blocks, tags = read_page(text)
            counts = Counter({_token(path): n for path, n in tags.items()})
            counts.update(_token(b.path, b.text) for b in blocks)
            contents.append(_token(*(b.text for b in blocks)))
            tokens.append(sorted(counts))
            times.append([counts[t] for t in tokens[-1]])
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), pa.array(contents, pa.int64()), pa.array(tokens, pa.list_(pa.int64())),
             pa.array(times, pa.list_(pa.int32()))], names=["host", "content", "tokens", "times"])


def host_templates(pages: DataFrame) -> DataFrame:
    """``host, template``: the tokens of each host's template.  ``pages`` has host and html.

    Pages of a host with the same text count once: an article that many
    addresses lead to is no template.
    """
    read = pages.select("host", "html").mapInArrow(_tokens, "host string, content long, tokens array<long>, times array<int>")
    distinct = read.groupBy("host", "content").agg(F.min(F.struct("tokens", "times")).alias("page"))
    # The null token stands for the page itself.
    counted = F.concat(F.arrays_zip("page.tokens", "page.times"), F.array(F.struct(
        F.lit(None).cast("long").alias("tokens"), F.lit(0).alias("times"))))
    seen = distinct.select("host", "content", F.explode(counted).alias("t")).select(
        "host", F.col("t.tokens").alias("token"), F.xxhash64("content", "t.times").alias("seen"))
    tokens = stored(seen.groupBy("host", "token").agg(
        F.count(F.lit(1)).alias("pages"), F.bit_xor("seen").alias("vector")).where(f"pages >= {LEAST_PAGES}"), "page-tokens")
    hosts = tokens.where("token IS NULL").select("host", F.col("pages").alias("all_pages"))
    common = tokens.where("token IS NOT NULL").join(hosts, "host").where(F.col("pages") >= TEMPLATE_SHARE * F.col("all_pages"))
    classes = common.groupBy("host", "vector").agg(F.collect_list("token").alias("tokens")).where(F.size("tokens") > 1)
    return classes.groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line feeds in page order.  A page that is
    null or has no article text gives an empty text.  Pages whose URL is null or
    names no host share no template.  Repeated rows are extracted as often as
    they occur; other columns play no part.
    """
    host = F.nullif(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    templates = stored(host_templates(pages.where("host IS NOT NULL")), "templates")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p.as_py(), set(t.as_py() or ())) for p, t in zip(batch.column("html"), batch.column("template"))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    kind = dict(pages.dtypes)["page_id"]
    return pages.join(templates, "host", "left").select("page_id", "url", "html", "template").mapInArrow(
        run, f"page_id {kind}, url string, text string, n_chars long")
