"""Main text of web pages, without the templates of their sites.

Every element's subtree (its tags, classes and text) is hashed, and Spark counts
on how many pages of a host each hash occurs.  Subtrees that recur on many pages
of their host belong to its template and are deleted, with all that names itself
as something else than the article: navigation, adverts, forms, comments and so
on.  Paragraphs, headings, lists and tables of an article are never taken for
template, since sites also repeat passages within their articles.

Reading a page takes time in proportion to its length, malformed ones included.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.llm.storage import checkpointed

#: A subtree is template from this many pages of its host on, and from this share of them.
LEAST_PAGES, LEAST_SHARE = 5, 0.1
#: Tasks that share the pages of a host.
SHARES = 64

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)(?:((?:[^>"']|"[^"]*"|'[^']*')*+)>|([^>]*)>)""", re.S | re.I
)
#: The same for the rest of a page in which a quote has no end.
UNQUOTED = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)([^>]*)()>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none""", re.I)

#: Elements whose content is no markup, and those that have none.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start and end a block of text.
BLOCKS = set(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: Open elements that a new element of some kind ends.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
LISTS = {"ul", "ol", "dl", "table"}
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre"}
#: Parts of an article that may stand in many articles of a site.
REPEATABLE = PROSE | LISTS | set("li dt dd caption thead tbody tfoot tr td th".split())

#: Elements that are no part of an article.
ASIDE = RAW | set("head nav footer aside form button select input label svg canvas object audio video template dialog menu".split())
#: Classes, ids and roles made of words that say so, and of words for places and parts of a page.
ASIDE_WORD = (
    r"(?:ads?|adsense|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|"
    r"newsletter|subscribe|signup|login|search|menu|nav|navbar|navigation|breadcrumbs?|sidebar|complementary|widgets?|related|"
    r"recommended|shar(?:e|ing)|social|comments?|commentlist|respond|replies|disqus|footer|contentinfo|header|masthead|"
    r"pagination|pager|toolbar|skip)"
)
PLACE_WORD = (
    r"(?:site|page|main|global|top|bottom|left|right|inner|outer|box|bar|block|slot|unit|area|list|links?|items?|icons?|buttons?|"
    r"wrap|wrapper|container|content|section|form|thread|posts?|articles?|stories|primary|secondary|mobile|desktop|\d+)"
)
ASIDE_NAMES = re.compile(rf"(?:{PLACE_WORD}[-_]+)*{ASIDE_WORD}(?:[-_]+(?:{ASIDE_WORD}|{PLACE_WORD}))*", re.I)


class Page:
    """A page's elements (parents before children) and its runs of text in order."""

    def __init__(self, source: str) -> None:
        self.tags, self.parents, self.aside, self.content = ["#page"], [0], [False], [[]]
        self.runs: list[tuple[int, str]] = []  # a run of no text separates blocks
        self.open = [0]
        self.blocks = [0]  # for each open element, the place of the innermost open block
        self.counts: Counter[str] = Counter()  # open elements by tag
        self.in_article = [False]
        at, length, last, markup = 0, len(source), source.rfind(">"), MARKUP
        while at < length:
            found = markup.search(source, at) if at <= last or source.find("<!--", at) >= 0 else None
            self.add_text(source[at : found.start() if found else length])
            if not found:
                break
            at = found.end()
            closing, tag, attributes, unquoted = found.groups()
            if tag is None:
                continue
            if attributes is None:
                attributes, markup = unquoted, UNQUOTED
            tag = tag.lower()
            if closing:
                self.close(tag)
                continue
            self.start(tag, attributes)
            if tag in RAW:
                end = re.compile(rf"</{tag}\s*>", re.I).search(source, at)
                at = end.end() if end else length
                self.close(tag)
            elif tag in VOID or attributes.endswith("/") and tag not in BLOCKS:
                self.close(tag)

    def add_text(self, text: str) -> None:
        if text:
            text = html.unescape(text)
            self.runs.append((self.open[-1], text))
            self.content[self.open[-1]].append(" ".join(text.split()))

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self.runs.append((0, ""))
            block = self.blocks[-1]
            while block:
                before = self.tags[self.open[block]]
                if before == "p" or tag in ENDED_BY.get(before, ()):
                    self.end(block)
                if before == "p" or before not in ENDED_BY or tag in ENDED_BY[before]:
                    break
                block = self.blocks[block - 1]
        elif tag == "br":
            self.runs.append((self.open[-1], " "))
        names = [name for found in NAMES.findall(attributes) for name in "".join(found).split()]
        within_article = self.in_article[self.open[-1]]
        aside = (
            tag in ASIDE
            or tag == "header" and not within_article
            or not (tag in ("html", "body", "main", "h1") or within_article and tag in PROSE)
            and any(ASIDE_NAMES.fullmatch(name) for name in names)
            or bool(attributes) and HIDDEN.search(attributes) is not None
        )
        self.parents.append(self.open[-1])
        self.tags.append(tag)
        self.aside.append(aside)
        self.content.append([tag, *names])
        self.in_article.append(within_article or tag == "article")
        self.counts[tag] += 1
        self.blocks.append(len(self.open) if tag in BLOCKS else self.blocks[-1])
        self.open.append(len(self.tags) - 1)

    def end(self, place: int) -> None:
        """Close the open element at ``place`` and all within it."""
        self.counts.subtract(self.tags[i] for i in self.open[place:])
        del self.open[place:], self.blocks[place:]

    def close(self, tag: str) -> None:
        if tag in BLOCKS:
            self.runs.append((0, ""))
        if self.counts[tag] > 0:
            place = len(self.open) - 1
            while self.tags[self.open[place]] != tag:
                place -= 1
            self.end(place)

    def hashes(self) -> dict[int, int]:
        """Hash of each subtree that may be template: block elements with text, but no page, article or its repeatable parts."""
        found = {}
        within = [False] * len(self.tags)
        for i in range(1, len(self.tags)):
            within[i] = within[self.parents[i]] or self.tags[i] in ("article", "main")
        full = [any(part.strip() for part in content[1:]) for content in self.content]
        for i in range(len(self.tags) - 1, 0, -1):
            tag = self.tags[i]
            digest = blake2b("\0".join(self.content[i]).encode("utf-8", "replace"), digest_size=8).digest()
            self.content[self.parents[i]].append(digest.hex())
            full[self.parents[i]] |= full[i]
            if tag in BLOCKS and tag not in ("html", "body", "article", "main") and full[i] and not (within[i] and tag in REPEATABLE):
                found[i] = int.from_bytes(digest, "big", signed=True)
        return found

    def text(self, template: set[int]) -> str:
        """Blocks of the article, or of the whole page if it marks none, each in one line."""
        gone = list(self.aside)
        if template:
            for i, digest in self.hashes().items():
                gone[i] |= digest in template
        marked = [False] * len(self.tags)
        for i in range(1, len(self.tags)):
            gone[i] |= gone[self.parents[i]]
            marked[i] = marked[self.parents[i]] or self.tags[i] == "article" and not gone[i]
        only_marked = any(marked)
        blocks: list[list[str]] = [[]]
        for element, text in self.runs:
            if not text:
                blocks.append([])
            elif not gone[element] and (marked[element] or not only_marked):
                blocks[-1].append(text)
        lines = (" ".join("".join(block).split()) for block in blocks)
        return "\n".join(line for line in lines if line)


def subtrees(source: Column) -> Column:
    """Distinct hashes of the subtrees of a page that may be template."""

    @F.arrow_udf("array<bigint>")
    def hashed(pages: pa.Array) -> pa.Array:
        return pa.array([sorted(set(Page(p).hashes().values())) if p else [] for p in pages.to_pylist()], pa.list_(pa.int64()))

    return hashed(source)


def without_template(source: Column, template: Column) -> Column:
    """Main text of a page, given the hashes of its host's template or null."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array, templates: pa.Array) -> pa.Array:
        pairs = zip(pages.to_pylist(), templates.to_pylist())
        return pa.array([Page(page).text(set(hashes or ())) if page else "" for page, hashes in pairs], pa.string())

    return texts(source, template)


def host_of(url: Column) -> Column:
    """Lower-case host of an address, null if it has none."""
    found = F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]+)", 1))
    return F.when(found != "", found)


def site_templates(pages: DataFrame, url: str, source: str) -> DataFrame:
    """(host, template): hashes of the subtrees that recur on many pages of a host.

    A page has a bounded number of subtrees, and a template subtree takes a
    share of a host's pages, so a host's list stays short.  Equal pages count once.
    """
    distinct = pages.select(host_of(F.col(url)).alias("host"), F.xxhash64(source).alias("page"), F.col(source).alias("source"))
    found = distinct.where("host is not null").select("host", "page", F.explode(F.array_append(subtrees(F.col("source")), F.lit(0))).alias("subtree"))
    counted = found.groupBy("host", "subtree", F.pmod("page", F.lit(64)).alias("share")).agg(F.count_distinct("page").alias("pages"))
    counted = checkpointed(counted.groupBy("host", "subtree").agg(F.sum("pages").alias("pages")).where(F.col("pages") >= LEAST_PAGES))
    hosts = counted.where("subtree = 0").select("host", F.col("pages").alias("all_pages"))
    often = counted.where("subtree <> 0").join(hosts, "host").where(F.col("pages") >= F.col("all_pages") * LEAST_SHARE)
    return often.groupBy("host").agg(F.collect_list("subtree").alias("template"))


def main_texts(pages: DataFrame, key: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """Per row: ``key``, ``url``, text and n_chars.

    Blocks of text stand in page order, one per line, with character references
    decoded and white space runs made one space.  Null and empty pages have
    empty text; pages without a host in their address lose no template.
    Repeated rows are treated alike.
    """
    # Each host's template goes to several tasks, which share its pages.
    templates = site_templates(pages, url, source).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    mine = (host_of(F.col(url)) == F.col("host")) & (F.pmod(F.xxhash64(url, key), F.lit(SHARES)) == F.col("share"))
    joined = pages.select(key, url, source).join(templates.select("host", "share", "template"), mine, "left")
    text = joined.select(key, url, without_template(F.col(source), F.col("template")).alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))
