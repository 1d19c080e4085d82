"""Main text of web pages by site style trees.

The pages of a host are laid over each other: elements with the same path of tags and classes
form one node of the host's style tree. A node whose text and inner structure hardly vary from
page to page (low entropy) belongs to the template; one that varies carries content. Tags such as
nav and footer always belong to the template. So does an element whose class or id speaks of a
template part, unless it holds the article. Low branches are removed from each page, inside articles
too, and the rest is its text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendkit.llm.storage import saved

LOW_IMPORTANCE = 0.3
LEAST_PAGES = 2  # a node on a single page varies from nothing; it is judged over all hosts, or kept
SINGLE = 1.0
BROADCAST_NODES = 4_000_000  # 8 bytes each; more are joined by a shuffle of the pages

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strong sub sup time tt u var wbr".split())
UNSEEN = frozenset("head script style noscript template svg iframe object".split())
TEMPLATE_TAGS = frozenset("nav footer aside button select menu dialog".split()) | UNSEEN
CONTENT_TAGS = frozenset(("article", "main"))
TEMPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer gdpr header masthead menu nav navbar navigation newsletter notice pagination popup promo related "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# Readers may write more than the article has; other named elements with most of the text hold it.
READERS = frozenset(("comment", "comments"))
# Starting one of these ends an open element of the second kind.
ENDS = {"li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "td": "td", "th": "th", "option": "option"}
ROLE_WORD = re.compile(r"[a-z]+")
LAYOUT = re.compile(r"\b(?:has|no|with|without)-[\w-]+")  # "has-sidebar" is said of what lies around a sidebar
NUMBER = re.compile(r"\d{2,}")  # as in "post-1234", which differs from page to page


def _hash(text: str) -> int:
    return int.from_bytes(xxhash.xxh64_digest(text.encode("utf-8", "replace")), "big", signed=True)


class PageNodes(HTMLParser):
    """Collects the text blocks of a page in ``blocks``: (style node, is template, text), in page order.

    A style node is a hash of the tags and names on the way to it. Unclosed elements end where HTML
    ends them or with their parent.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, tuple[dict, ...]]] = [("", 0, ())]
        self.open_tags: Counter[str] = Counter()
        self.found: list[tuple[int, tuple[dict, ...], str]] = []
        self.text: list[str] = []
        self.has_article = False
        self.feed(html)
        self.close()
        self._end_block()
        size = sum(len(text) for _, parts, text in self.found if not any(part["sure"] for part in parts))
        self.blocks = [(node, any(self._is_template(part, size) for part in parts), text)
                       for node, parts, text in self.found]

    def _is_template(self, part: dict, size: int) -> bool:
        """Whether an element with the tag or name of a template part is one; ``size`` is the page's text."""
        if part["sure"] or part["holds_article"]:
            return part["sure"]
        return self.has_article or part["readers"] or 2 * part["size"] <= size

    def parse_html_declaration(self, i):
        # Browsers skip "<![...>" as a comment; the standard library fails on unknown ones.
        if self.rawdata.startswith("<![", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            _, node, parts = next(o for o in reversed(self.open) if o[0] not in INLINE)
            for part in parts:
                part["size"] += len(text)
            self.found.append((node, parts, text))

    def _close(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        if not self.open_tags[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                if any(o[0] not in INLINE for o in self.open[i:]):
                    self._end_block()
                self.open_tags.subtract(o[0] for o in self.open[i:])
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self._end_block()
            self._close("p", frozenset(("td", "th", "li", "div", "section", "article")))
            if tag in ENDS:
                self._close(ENDS[tag], frozenset(("ul", "ol", "dl", "table", "select")))
                self._close(tag, frozenset(("ul", "ol", "dl", "table", "select")))
            if tag == "body":
                self._close("head")
        if tag in VOID:
            return
        _, node, parts = self.open[-1]
        self.open_tags[tag] += 1
        if tag in INLINE:
            self.open.append((tag, node, parts))
            return
        named = "" if tag in ("html", "body") else " ".join(
            v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        words = {tag, *ROLE_WORD.findall(LAYOUT.sub("", named))}
        if any(self.open_tags[t] for t in CONTENT_TAGS):
            words.discard("header")
        if tag in CONTENT_TAGS:
            self.has_article = True
            for part in parts:
                part["holds_article"] = True
        elif not (parts and parts[-1]["sure"]) and (
                tag in TEMPLATE_TAGS or tag == "form" or TEMPLATE_WORDS.intersection(words)):
            parts = (*parts, {"sure": tag in TEMPLATE_TAGS, "readers": bool(READERS & words), "holds_article": False, "size": 0})
        self.open.append((tag, _hash(f"{node}>{tag}.{NUMBER.sub('0', named)}"), parts))

    def handle_endtag(self, tag):
        self._close(tag)

    def handle_data(self, data):
        if self.open[-1][0] not in ("script", "style"):
            self.text.append(data)


def style_tree(pages: DataFrame) -> DataFrame:
    """Importance of every style node of every host: (host, node, importance), 0 to 1.

    It is the entropy of the node's text over the pages that have it, divided by the largest
    possible; the number of blocks of a page that share the node counts as presentation and has
    an entropy of its own, and the larger of both is taken. Pages of a host with equal text count
    once, so an article that is stored often does not look like a template.
    """
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(*(c.to_pylist() for c in batch.columns)):
                texts: dict[int, list[str]] = {}
                blocks = PageNodes(html or "").blocks
                for node, _, text in blocks:
                    texts.setdefault(node, []).append(text)
                page = _hash("\n".join(text for *_, text in blocks))
                rows += [(host, node, page, _hash("\n".join(t)), len(t)) for node, t in texts.items()]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), *[pa.int64()] * 4))],
                    names=["host", "node", "page", "content", "style"])

    seen = pages.select("host", "html").mapInArrow(nodes, "host string, node long, page long, content long, style long")
    kinds = saved(seen.distinct().groupBy("host", "node", "content", "style").agg(F.count("*").alias("n"))
             .withColumn("kind", F.explode(F.array(F.struct(F.lit("c").alias("of"), F.col("content").alias("value")),
                                                   F.struct(F.lit("s").alias("of"), F.col("style").alias("value")))))
             .groupBy("host", "node", "kind").agg(F.sum("n").alias("n")), "style-nodes")
    entropy = F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")

    def judged(kinds: DataFrame, *keys: str) -> DataFrame:
        return (kinds.groupBy(*keys, "kind.of").agg(F.sum("n").alias("pages"), entropy.alias("entropy"))
                .groupBy(*keys).agg(F.max("pages").alias("pages"), F.max("entropy").alias("entropy"))
                .select(*keys, F.when(F.col("pages") >= LEAST_PAGES, F.col("entropy") / F.log("pages")).alias("importance")))

    overall = judged(kinds.groupBy("node", "kind").agg(F.sum("n").alias("n")), "node").withColumnRenamed("importance", "overall")
    return (judged(kinds, "host", "node").join(overall, "node")
            .select("host", "node", F.coalesce("importance", "overall", F.lit(SINGLE)).alias("importance")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of every page.

    White space inside a block becomes one space, blocks are trimmed and joined by an empty line.
    Null or empty html gives an empty text. Pages with a null or odd url form one site. Other
    columns are ignored; repeated rows come back as often.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.col("html").cast("string").alias("html"), host.alias("host"))
    low = saved(style_tree(pages).where(F.col("importance") < LOW_IMPORTANCE).groupBy(F.col("host").alias("site"))
                .agg(F.sort_array(F.collect_set("node")).alias("low")), "style-trees")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, low in zip(*(c.to_pylist() for c in batch.columns[2:])):
                removed = frozenset(low or ())
                kept = [text for node, is_template, text in PageNodes(html or "").blocks
                        if not is_template and node not in removed]
                texts.append("\n\n".join(kept))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    if (low.agg(F.sum(F.size("low") + 10)).first()[0] or 0) <= BROADCAST_NODES:
        low = F.broadcast(low)
    joined = pages.join(low, F.col("host") == F.col("site"), "left")
    return (joined.select("page_id", "url", "html", "low").mapInArrow(extract, "page_id long, url string, text string")
            .withColumn("n_chars", F.char_length("text").cast("long")))
