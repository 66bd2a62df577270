"""Main text of web pages, by classifying flat blocks of text.

A page is cut at its block-level tags.  Each block is described by its words and links, those of the blocks before and
after it, and the kind of element it lies in, and a decision tree tells article text from the rest.  The tree is trained on
a small table of labelled blocks, which callers may replace by their own.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import map_columns

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|title|noscript|template|textarea|svg|iframe|select|button)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<own>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>
    |<[!?][^>]*>""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Tags that leave a block as it is; all others end it.
_INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
# Elements that can hold blocks, whose nesting is followed.
_CONTAINERS = set("article aside blockquote body details div dl figure footer form header main nav ol section table ul".split())
_ARTICLE = {"article", "main"}
_ASIDE = {"aside", "footer", "form", "nav"}
_PROSE = set("h1 h2 h3 h4 h5 h6 p li blockquote pre dt dd td th figcaption".split())
_NAMED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Names that tell what an element has or lacks, not what it is, such as has-sidebar.
_STATES = re.compile(r"(?<![a-z])(?:has|with|without|no|show|hide)[-_]+[a-z]+")
# Words in class, id and role attributes of elements that surround an article.
_ASIDE_WORDS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disclaimer footer menu modal nav navbar navigation newsletter notice popup promo promoted related replies "
    "respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

# Made-up pages as labelled blocks: whether each is article text, and its markup.
LABELLED_PAGES = [
    [
        (0, "<nav><ul><li><a href=x>Home</a>"), (0, "<li><a href=x>World news</a>"), (0, "<li><a href=x>Sport</a></ul></nav>"),
        (0, "<div class=ad>Order two pairs of walking shoes today and get the third one for free.</div>"),
        (1, "<article><h1>Ferry returns to the northern islands</h1>"),
        (1, "<p>After a winter of repairs the old ferry left the harbour on Monday with forty passengers and a cargo of seed potatoes.</p>"),
        (1, "<p>All cheered.</p>"), (1, "<p>Timetables are on <a href=x>the harbour office's page</a>.</p></article>"),
        (0, "<footer>Copyright of the island paper; no part of these pages may be printed or sold without the written consent of its owners.</footer>"),
    ],
    [
        (0, "<header><div>The Valley Courier</div>"), (0, "<div>Weather: light rain in the evening, ten degrees</div></header>"),
        (0, "<div class='cookie-notice'>We store cookies to remember your settings and to count our visitors.</div>"),
        (1, "<main><h2>Bridge closed</h2>"), (1, "<p>Rain.</p>"),
        (1, "<p>The stone bridge stays closed until engineers have looked at the second pillar, the council said after its meeting.</p>"),
        (0, "<form><p>Get our letter every week, free of charge and without any obligation, and hear before all others about our trips and talks.</p></form>"),
        (1, "<p>Walkers can use the path by the mill.</p></main>"),
        (0, "<aside><p>Most read: how the baker of the upper village won the county prize for rye bread for the fifth time in a row, and what his neighbours think.</p></aside>"),
        (0, "<section id=comments><p>I crossed that bridge every day for thirty years and never once saw anyone look after it, so I can't say that the news surprises me much.</p></section>"),
    ],
    [
        (0, "<div><a href=x>Start</a> <a href=x>Archive</a> <a href=x>About</a></div>"), (0, "<div>Page 3 of 12</div>"),
        (1, "<div>Nobody had expected the orchard to bear fruit in its first year, least of all the two sisters who planted it.</div>"),
        (1, "<div>By August they were selling plums from a cart, and by September they had run out of baskets and of neighbours to ask.</div>"),
        (0, "<div><a href=x>Older entries from the garden diary of the two sisters</a></div>"), (0, "<div>Imprint</div>"),
    ],
    [
        (0, "<div>The Quarry Gazette</div>"), (0, "<ul><li><a href=x>Start</a>"), (0, "<li><a href=x>Letters</a></ul>"),
        (1, "<div class=post><h1>Bees in the old quarry</h1>"), (1, "<p>They came in May.</p>"),
        (1, "<p>Since then the keeper has counted eleven hives on the south wall, and the twelfth is being built from old crates.</p>"),
        (1, "<h2>What they need</h2>"), (1, "<ul><li>Clean water</li>"), (1, "<li>Sun</li>"),
        (1, "<li>Flowers from March to October</li></ul>"), (1, "<p>Ask <a href=x>the keeper</a> for seeds.</p></div>"),
        (0, "<p><a href=x>Next letter</a></p>"), (0, "<div id=footer><p>Printed in the village.</p></div>"),
    ],
    [
        (0, "<div><a href=x>Home</a> <a href=x>Recipes</a></div>"), (1, "<h2>Barley soup</h2>"), (1, "<h3>Take</h3>"),
        (1, "<ol><li>Two cups of barley</li>"), (1, "<li>One onion</li></ol>"), (1, "<p>Boil for an hour.</p>"), (1, "<p>Serve hot.</p>"),
        (0, "<ul><li><a href=x>Bean soup</a></li>"), (0, "<li><a href=x>All soups</a></li></ul>"), (0, "<div>Version 2</div>"),
    ],
    [
        (0, "<nav><a href=x>Home</a> <a href=x>Maps</a></nav>"), (1, "<article><h1>Where the old railway ran</h1>"),
        (1, "<p><a href=x>The survey of the embankment can be read in full</a></p>"), (1, "<p><a href=x>Map</a></p>"),
        (1, "<h2>Sources</h2>"), (1, "<ul><li><a href=x>Survey of 1911</a></li>"), (1, "<li><a href=x>Letters of the first engineer</a></li>"),
        (1, "<li><a href=x>Parish map</a></li></ul></article>"), (0, "<footer><a href=x>Imprint</a></footer>"),
    ],
]


@dataclass
class Block:
    text: str
    words: int
    linked: int
    in_article: bool
    in_aside: bool
    in_prose: bool  # in a heading, paragraph, list item or table cell


def text_blocks(html: str) -> list[Block]:
    """The page's texts in order, cut at block-level tags; scripts, styles, comments and empty blocks are left out.

    Elements named like an article's surroundings set their texts aside.  Those around the page's article itself don't count:
    of all articles, the ones with the fewest such elements around them are taken to be the page's own.
    """
    blocks, parts, linked, open_links, last = [], [], 0, 0, ""
    # Per open element: tag, in an article, set aside by a tag, elements around that are named so, and the nearest of homes.
    stack: list[tuple[str, bool, bool, int, int]] = [("", False, False, 0, -1)]
    open_tags = Counter()
    homes: list[tuple[str, int]] = []  # articles: tag and number of such elements around
    around: list[tuple[int, int]] = []  # the same two figures of each block

    def close() -> None:
        nonlocal linked
        words = unescape("".join(parts)).split()
        if words:
            blocks.append(Block(" ".join(words), len(words), min(linked, len(words)), *stack[-1][1:3], last in _PROSE))
            around.append(stack[-1][3:])
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            if open_links:
                linked += len(text.split())

    at = 0
    for found in _MARKUP.finditer(html):
        add(html[at : found.start()])
        at = found.end()
        if not found["tag"]:
            continue
        tag, end = found["tag"].lower(), bool(found["end"])
        if tag in _INLINE:
            if tag == "a":
                open_links = 0 if end else 1
            elif tag == "br":
                parts.append(" ")
            continue
        close()
        open_links = 0
        last = "" if end else tag
        if tag not in _CONTAINERS:
            continue
        if not end:
            _, article, aside, wrappers, home = stack[-1]
            names = _STATES.sub(" ", " ".join("".join(m) for m in _NAMED.findall(found["own"])).lower())
            named = not _ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", names))
            aside = aside or tag in _ASIDE or (tag == "header" and not article)
            if tag in _ARTICLE:
                if not aside and not named:
                    homes.append((tag, wrappers))
                    home = len(homes) - 1
            elif named and tag != "body":
                wrappers += 1
            stack.append((tag, article or tag in _ARTICLE, aside, wrappers, home))
            open_tags[tag] += 1
        elif open_tags[tag]:
            closed = ""
            while closed != tag:
                closed = stack.pop()[0]
                open_tags[closed] -= 1
    add(html[at:])
    close()
    fewest = {tag: min(n for name, n in homes if name == tag) for tag, _ in homes}
    for block, (wrappers, home) in zip(blocks, around):
        tag, outside = homes[home] if home >= 0 else ("", 0)
        block.in_aside |= wrappers > (outside if outside == fewest.get(tag) else 0)
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """Words and link density of each block and its neighbours, and the elements it lies in."""
    own = np.array([(b.words, b.linked / b.words) for b in blocks]).reshape(-1, 2)
    padded = np.pad(own, ((1, 1), (0, 0)))
    places = np.array([(b.in_article, b.in_aside, b.in_prose) for b in blocks], float).reshape(-1, 3)
    return np.concatenate([places, own, padded[:-2], padded[2:]], 1)


def train_tree(features: np.ndarray, labels: np.ndarray, depth: int = 5):
    """A decision tree by least Gini impurity: a share of positive rows, or (feature, limit, below, above)."""
    share = float(labels.mean())
    if depth == 0 or share in (0.0, 1.0):
        return share
    best = None
    for feature in range(features.shape[1]):
        values = np.unique(features[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            below = features[:, feature] < limit
            cost = sum(side.sum() * labels[side].mean() * (1 - labels[side].mean()) for side in (below, ~below))
            if best is None or cost < best[0] - 1e-12:
                best = cost, feature, float(limit), below
    if best is None:
        return share
    _, feature, limit, below = best
    return feature, limit, train_tree(features[below], labels[below], depth - 1), train_tree(features[~below], labels[~below], depth - 1)


def _share(tree, row: list[float]) -> float:
    while isinstance(tree, tuple):
        feature, limit, below, above = tree
        tree = below if row[feature] < limit else above
    return tree


def tree_from_pages(pages: list[list[tuple[int, str]]]):
    """Train on pages given as (is article text, markup) per block."""
    features, labels = [], []
    for page in pages:
        blocks = text_blocks("".join(markup for _, markup in page))
        if len(blocks) != len(page):
            raise ValueError("every labelled piece of markup must hold exactly one block of text")
        features.append(block_features(blocks))
        labels += [label for label, _ in page]
    return train_tree(np.concatenate(features), np.array(labels, float))


def main_text(html: str, tree) -> str:
    """The article's blocks in page order with an empty line between them; empty if there are none."""
    blocks = text_blocks(html)
    rows = block_features(blocks).tolist()
    return "\n\n".join(b.text for b, row in zip(blocks, rows) if _share(tree, row) >= 0.5)


def extract_main_text(
    pages: DataFrame, labelled: list[list[tuple[int, str]]] | None = None, *, id_col: str = "page_id", url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """(id, url, text) per page.  Null and empty pages, and pages without an article, have an empty text; repeated rows stay."""
    tree = tree_from_pages(labelled or LABELLED_PAGES)

    def work(ids, urls, pages):
        return {"id": ids, "url": urls, "text": [main_text(p or "", tree) for p in pages]}

    columns = F.col(id_col).cast("long"), F.col(url_col).cast("string"), F.col(html_col).cast("string")
    return map_columns(pages.select(*columns), work, "id long, url string, text string")
