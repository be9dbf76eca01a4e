"""Main text of web pages by maximum-scoring subsequence.

A page is a sequence of words and tags. Words score positive and tags negative, and words of
menus, adverts and the like score negative as well; one linear scan finds the contiguous
region of the highest total, which is the article. The weights come from labelled pages:
those whose own markup names the article tell how often words of each kind of element are
content. What those pages say of loose text beside an article does not hold for pages that name
none. Inside the region, elements that are never content are left out.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sources.tables import table_path

#: Pages, about, that weights are learned from.
FIT_PAGES = 20_000
#: Elements that name the article, and elements and class words that name what surrounds one.
CONTENT = {"article", "main"}
BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "title"}
BOILERPLATE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "menu",
                     "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "header", "footer", "sidebar", "cookie",
                     "cookies", "consent", "notice", "notices", "popup", "modal", "newsletter", "subscribe", "share",
                     "social", "related", "comment", "comments", "respond", "disqus", "pagination", "commentlist", "replies",
                     "reactions", "discussion", "widget", "widgets", "masthead", "colophon", "copyright", "toolbar", "topbar",
                     "signup", "sharing", "sharedaddy", "recommended", "gdpr", "contentinfo", "complementary"}
#: Of these, the ones that an article element itself may bear, such as a reader's comment.
NOT_THE_ARTICLE = {"ad", "advert", "sponsored", "promo", "related", "recommended", "comment", "comments"}
#: Elements whose articles are comments or teasers, unless the page has hardly any other text.
NOT_ITS_ARTICLES = {".comment", ".comments", ".commentlist", ".respond", ".disqus", ".replies", ".reactions", ".discussion",
                    ".related", ".recommended"}
#: Words beside which a name tells of the page's layout ("with-sidebar"), and whose header is the article's own.
LAYOUT_WORDS = {"has", "with", "no", "without"}
ARTICLE_WORDS = {"article", "entry", "post", "story"}
#: Words that, with one of the above, make up a whole name of boilerplate ("ad-slot", "related-posts").
PART_WORDS = set("""aside author bar block body bottom box button buttons card cards center col column component container
    content desktop div dfp entry footer form google gpt group head heading icon icons inline inner item items js label large
    layout left link links list main media mobile module outer page panel placeholder post posts article articles region reply
    right row section site slot small sticky story stories text the thread title top unit us view wp wrap wrapper zone""".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td tfoot
    th thead tr ul""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that an opening tag ends where their own closing tag was left out, and those that it doesn't look beyond.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
            "option": ({"option"}, set())}
#: Opening tags that end a paragraph, unless a table cell or button stands between.
AFTER_PARAGRAPHS = BLOCKS - {"body", "html", "center", "option", "td", "th", "tr", "tbody", "tfoot", "thead", "summary", "figcaption"}
for _tag in AFTER_PARAGRAPHS:
    _ended, _bounds = ENDED_BY.get(_tag, (set(), set()))
    ENDED_BY[_tag] = {"p", *_ended}, {"td", "th", "table", "button", *_bounds}

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|iframe|svg|math|object)\b.*?(?:</\1\s*>|\Z)"""
                    r"""|<[!?][^>]*(?:>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*?)(?:>|\Z)""", re.S | re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SECTION = re.compile(r"""\bclass\s*=\s*(?:"[^"]*(?<![\w-])|'[^']*(?<![\w-])|)section(?![\w-])""", re.I)
#: Score of a tag, besides what its element's kind takes off.
TAG_COST = 0.02
#: Share of its score that a word of a boilerplate element keeps: it is left out anyhow, so a
#: notice between two paragraphs should not part them.
DROPPED_WORD = 0.1
#: Words of one such text that count, so that a long one parts no paragraphs either.
DROPPED_WORDS = 5


def _kind(tag: str, attributes: str, inside: bool = False) -> str | None:
    """What an element says about its words; None if they are of the surrounding kind.

    Inside an article, and on an article itself, only a whole name tells of boilerplate, as
    "related-work" or "share-price" may be its subject. Ids of headings and sections are often
    made from their titles: there, headings' say nothing and sections' only if they name adverts
    or comments.
    """
    if tag not in ("body", "html", "main"):
        for found in _NAMES.finditer(attributes):
            attribute, *values = found.groups()
            is_id, telling = attribute.lower() == "id", NOT_THE_ARTICLE if tag == "article" else BOILERPLATE_WORDS
            if inside and is_id and tag in HEADINGS:
                continue
            names = "".join(filter(None, values)).split()
            if inside and is_id and (tag == "section" or _SECTION.search(attributes)):
                telling = NOT_THE_ARTICLE
            for name in names:
                words = [w.lower() for w in _WORD.findall(name)]
                if LAYOUT_WORDS.intersection(words):
                    continue
                if (inside or tag == "article") and any(
                        len(w) > 1 and w not in BOILERPLATE_WORDS and w not in PART_WORDS for w in words):
                    continue
                for word in words:
                    if word in telling and not (word == "header" and ARTICLE_WORDS.intersection(words)):
                        return f".{word}"
    return tag if tag in CONTENT or tag in BOILERPLATE_TAGS else None


def _is_boilerplate(kind: str) -> bool:
    return kind[0] == "." or kind in BOILERPLATE_TAGS


def _wrapping_form(html: str) -> int:
    """Where the form starts that wraps most of a page's text; -1 if none does or an article stands beside it."""
    words = at = forms = 0
    form: tuple[int, int] | None = None  # (start, words before it)
    largest, articles = (0, -1), []
    for token in _TOKEN.finditer(html):
        words += len(html[at:token.start()].split())
        at, tag = token.end(), (token[3] or "").lower()
        if tag == "body" and not token[2] and not form:
            words = 0
        elif tag == "form" and not token[2] and not form:
            form, forms = (token.start(), words), forms + 1
        elif tag == "form" and token[2] and form:
            largest, form = max(largest, (words - form[1], form[0])), None
        elif tag == "article" and not token[2]:
            articles.append(-1 if form else forms)
        elif tag == "article" and articles and articles.pop() == forms and not form:
            return -1
    words += len(html[at:].split())
    if form:
        largest = max(largest, (words - form[1], form[0]))
    return largest[1] if 2 * largest[0] > words else -1


#: Kind of the element that holds an article, whether that is inside another article, and the former's position.
Holder = tuple[str, bool, int]


def parse(html: str | None) -> Iterator[tuple[str, str, str, bool, Holder | None]]:
    """Yield (text before the next tag, that tag, kind of the text's element, whether inside an article, holder).

    Only an article inside a boilerplate element has a holder. Links outside all named elements are of a
    kind of their own.
    """
    html, at = html or "", 0
    wrapper = _wrapping_form(html) if "<form" in html.lower() else -1
    open_tags: list[tuple[str, str, bool, Holder | None]] = [("", "page", False, None)]
    places: dict[str, list[int]] = defaultdict(list)  # of the open elements of each name
    linked = False

    def close(place: int) -> None:
        while len(open_tags) > place:
            places[open_tags.pop()[0]].pop()

    for token in _TOKEN.finditer(html):
        tag = (token[3] or "").lower()
        _, kind, inside, holder = open_tags[-1]
        yield html[at:token.start()], tag, "link" if linked and kind == "page" else kind, inside, holder
        at = token.end()
        if tag == "a":
            linked = not token[2]
        if tag in VOID or not tag:
            continue
        if not token[2]:
            if tag in ENDED_BY:
                names, bounds = ENDED_BY[tag]
                bound = max((places[t][-1] for t in bounds if places[t]), default=0)
                ended = [places[t][-1] for t in names if places[t] and places[t][-1] > bound]
                if ended:
                    close(min(ended))
            _, kind, inside, holder = open_tags[-1]
            own = _kind(tag, token[4], inside) if token[4] or tag in CONTENT or tag in BOILERPLATE_TAGS else None
            if own in ("header", ".header") and inside or own == "header" and any(
                    w in token[4].lower() for w in ARTICLE_WORDS):  # an article's own heading
                own = None
            if token.start() == wrapper:
                own = None
            if own == "article" and _is_boilerplate(kind):
                holder = kind, inside, at
            elif own == "main":
                holder = None
            if own and (own in CONTENT or own in NOT_ITS_ARTICLES or not _is_boilerplate(kind)):
                kind, inside = own, inside or own in CONTENT
            if own or tag in BLOCKS:
                places[tag].append(len(open_tags))
                open_tags.append((tag, kind, inside, holder))
        elif places[tag]:
            close(places[tag][-1])
    yield html[at:], "", *open_tags[-1][1:]


def _prior(kind: str) -> tuple[float, float]:
    """Words in content and elsewhere that an element's kind counts for before any page was seen."""
    return (0.0, 20.0) if _is_boilerplate(kind) or kind == "link" else (15.0, 5.0)


def _read(html: str | None) -> list[tuple[str, str, str, bool, int]]:
    """(text, next tag, kind, whether inside an article, number of words) of a page's parts, judged by the whole page.

    Articles inside a boilerplate element count if one is longer than all text outside such, as
    after a menu that was never closed. Loose text of a page that has an article is "beside" it.
    """
    found = [(*piece, len(piece[0].split())) for piece in parse(html)]
    sizes: dict[Holder | None, int] = defaultdict(int)
    for _, _, kind, _, holder, words in found:
        if words and not _is_boilerplate(kind):
            sizes[holder] += words
    free = sizes.pop(None, 0)
    longer = [h for h, n in sizes.items() if n > free * (10 if h[0] in NOT_ITS_ARTICLES else 1)]
    opened = max(longer, key=sizes.__getitem__)[0] if longer else None
    parts = []
    for text, tag, kind, inside, holder, words in found:
        if holder and holder[0] != opened:
            kind, inside, _ = holder
        parts.append((text, tag, kind, inside, words))
    if any(inside and words and not _is_boilerplate(kind) for _, _, kind, inside, words in parts):
        parts = [(text, tag, "beside" if kind == "page" else kind, inside, words) for text, tag, kind, inside, words in parts]
    return parts


def learn_weights(pages: DataFrame, html_col: str = "html", fit_pages: int = FIT_PAGES) -> dict[str, float]:
    """Score of a word by the kind of its element, from -1 (never content) to 1.

    Learns from pages with an article element; of more than ``fit_pages`` pages about that
    many are read, chosen by a hash. There are only as many kinds as this module names.
    """
    rows = pages.select(F.col(html_col).cast("string").alias("html")).dropna()
    share = min(1.0, fit_pages / max(1, rows.count()))
    sample = rows.filter(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < int(share * 1_000_000))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, bool], int] = defaultdict(int)
        for batch in batches:
            for html in batch.column(0):
                found = [(kind, inside and not _is_boilerplate(kind), words) for _, _, kind, inside, words in _read(html.as_py())]
                if any(content and words for _, content, words in found):
                    for kind, content, n in found:
                        sums[kind, content] += n
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in sums], pa.string()), pa.array([c for _, c in sums], pa.bool_()),
                                          pa.array(sums.values(), pa.int64())], ["kind", "content", "n"])

    seen: dict[str, list[float]] = defaultdict(lambda: [0.0, 0.0])
    for r in sample.mapInArrow(run, "kind string, content boolean, n bigint").groupBy("kind", "content").agg(F.sum("n").alias("n")).collect():
        seen[r.kind][not r.content] += r.n
    weights = {}
    for kind in {*seen, *CONTENT, *BOILERPLATE_TAGS, *(f".{w}" for w in BOILERPLATE_WORDS), "page", "link", "beside"}:
        inside, outside = (a + b for a, b in zip(seen[kind], _prior(kind)))
        weights[kind] = (inside - outside) / (inside + outside)
    return weights


def extract(html: str | None, weights: dict[str, float]) -> str:
    """The main text of a page: its blocks in order, one a line; empty if there is none."""
    pieces = []  # (text, whether a block ends after it, whether it may be kept)
    total = highest = 0.0
    start, best = 0, (0, 0)
    for text, tag, kind, inside, words in _read(html):
        weight = weights[kind]
        dropped = _is_boilerplate(kind)
        pieces.append((text, tag in BLOCKS, tag == "br", not dropped))
        if total <= 0:
            total, start = 0.0, len(pieces) - 1
        if words:
            total += weight * (words if not dropped else 0.0 if inside else DROPPED_WORD * min(words, DROPPED_WORDS))
            if total > highest:
                highest, best = total, (start, len(pieces))
        if not inside:
            total -= TAG_COST + DROPPED_WORD * max(0.0, -weight)
        elif total > TAG_COST:
            total -= TAG_COST / 100
    start, end = best
    while 0 < start and highest and not pieces[start - 1][1]:  # whole blocks, with the links at their ends
        start -= 1
    while 0 < end < len(pieces) and not pieces[end - 1][1]:
        end += 1
    blocks, block = [], []
    for text, ends, gap, kept in pieces[start:end]:
        if kept:
            block.append(text)
        if gap:
            block.append(" ")
        if ends:
            blocks.append("".join(block))
            block = []
    blocks.append("".join(block))
    return "\n".join(filter(None, (" ".join(unescape(b).split()) for b in blocks)))


def extract_main_text(pages: DataFrame, weights: dict[str, float], html_col: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the main text in place of the html; a null or empty page has an empty one."""
    keep = [i for i, c in enumerate(pages.columns) if c != html_col]
    at = pages.columns.index(html_col)
    plain = pages.toDF(*[f"c{i}" for i in range(len(pages.columns))])  # own names: the caller's may clash

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([extract(h.as_py(), weights) for h in batch.column(at)], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in keep], texts], [*[f"c{i}" for i in keep], "main_text"])

    fields = [f"{n} {t}" for i, (n, t) in enumerate(plain.dtypes) if i in keep]
    return plain.mapInArrow(run, ", ".join([*fields, "main_text string"])).toDF(*[pages.columns[i] for i in keep], out)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url", "html")
    return extract_main_text(pages, learn_weights(pages)).withColumn("n_chars", F.char_length("text").cast("bigint"))
