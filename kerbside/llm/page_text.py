"""Main text of web pages by wrapper induction.

Pages of one host share a template.  A few pages of each host are parsed into
trees and aligned; what stays the same at matching places is template, what
varies is content.  The wrapper of a host is the set of its constant parts.  It
is then applied to every page of the host.  Parts that name their own role
(menus, footers, forms, adverts, comments and so on) are left out on every
page, also on hosts with too few pages to compare.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm import words
from kerbside.llm.html_trees import BLOCKS, Node, align, parse
from kerbside.llm.storage import stored
from kerbside.session import bounded_broadcast

#: Elements that never hold main text.
OUT = set("head script style noscript template nav footer aside form button select textarea input iframe svg math canvas object audio video dialog menu map datalist".split())
#: Words in class, id or role that mark other parts.
ROLES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "notices alert popup modal overlay newsletter subscribe subscription signup login nav navbar navigation menu menubar "
    "breadcrumb breadcrumbs pagination pager sidebar aside complementary footer contentinfo comment comments reply replies "
    "respond disqus share sharing social related recommended widget toolbar search skip".split()
)
#: Words that may stand beside a role in a name without changing it, as in site-footer; others do, as in has-sidebar or search-results.
BESIDE = set(
    "site page main top bottom left right header primary secondary global mobile list area bar box block container wrapper wrap "
    "section inner outer links buttons button form icons post posts article articles text message thread js".split()
)
#: Parts that are headers of the page, unless they stand in the article.
TOP = {"header", "masthead", "topbar"}
PAGES = 12
LEAST = 3
LONGEST = 1_000


def is_role(node: Node, inside: bool, most: set[int] = frozenset()) -> bool:
    """Whether an element names itself as something other than main text.

    ``most`` has the ids of the elements with most of the page's text; their
    class, id and role don't count.
    """
    if node.tag in OUT or (node.tag in TOP and not inside):
        return True
    if not node.text or node.tag in ("html", "body", "article", "main") or id(node) in most:
        return False
    roles = ROLES if inside else ROLES | TOP
    for name in re.sub(r"([a-z])([A-Z])", r"\1-\2", node.text).lower().split():
        names = set(re.findall(r"[a-z]+", name))
        if names & roles and names <= roles | BESIDE:
            return True
    return False


def with_most_text(root: Node) -> set[int]:
    """Ids of the elements that hold more than half of the page's text, without menus, scripts and the like."""
    order, todo = [], [root]
    while todo:
        node = todo.pop()
        order.append(node)
        todo += [c for c in node.children if c.tag not in OUT]
    size: dict[int, int] = {}
    for node in reversed(order):
        size[id(node)] = sum(size.get(id(c), 0) for c in node.children) if node.tag else len("".join(node.text.split()))
    return {k for k, n in size.items() if 2 * n > size[id(root)]}


def plain(node: Node) -> str:
    """All text below a node, with single spaces."""
    parts, todo = [], [node]
    while todo:
        x = todo.pop()
        if isinstance(x, str):
            parts.append(x)
        elif not x.tag:
            parts.append(x.text)
        else:
            space = " " if x.tag in BLOCKS else ""
            todo += [space, *reversed(x.children), space]
    return " ".join("".join(parts).split())


def part_id(path: str, text: str) -> int:
    """Identity of a part of a template: where it stands and what it says."""
    return xxhash.xxh3_64_intdigest(f"{path}\n{text}") - (1 << 63)


def below(path: str, node: Node) -> str:
    """Path of a child; it stops growing at ``LONGEST``, so very deep pages stay cheap."""
    return f"{path}/{node.tag}" if len(path) < LONGEST else path


def longest_text(root: Node) -> str:
    """The longest text of a page outside scripts, menus and the like: pages that share it hold the same article."""
    best, todo = "", [root]
    while todo:
        node = todo.pop()
        if not node.tag:
            best = max(best, node.text.strip(), key=len)
        todo += reversed([c for c in node.children if c.tag not in OUT])
    return best


def induce(pages: list[str]) -> list[int]:
    """Parts that are the same on most of the pages, or none if fewer than three hold different articles.

    Empty pages and further pages with the same article say nothing about the
    template.  The page of middle length is compared with each other one.
    """
    trees = {text: t for t in map(parse, pages) if (text := longest_text(t))}
    if len(trees) < LEAST:
        return []
    others = sorted(trees.values(), key=lambda t: len(plain(t)))
    first = others.pop(len(others) // 2)
    same = Counter()
    for other in others:
        same.update({id(a) for a, b in align(first, other) if a.tag in BLOCKS and plain(a) == plain(b)})
    constant, todo = [], [(first, "/#root")]
    while todo:
        node, path = todo.pop()
        if same[id(node)] >= max(LEAST - 1, len(others) // 2 + 1) and len(path) < LONGEST and (text := plain(node)):
            constant.append(part_id(path, text))
        todo += [(c, below(path, c)) for c in node.children if c.tag]
    return constant


def main_text(page: str | None, template: set[int]) -> str:
    """Text of a page's articles, or of its body if it marks none, without template and other roles."""
    root = parse(page)
    most = with_most_text(root)
    roots, todo = {"main": [], "article": []}, [(root, "/#root", False)]
    while todo:
        node, path, role = todo.pop()
        role = role or is_role(node, False, most)
        if node.tag == "main" or (node.tag == "article" and not role):  # below a role, articles are often comments or teasers
            roots[node.tag].append((node, path))
        elif node.tag not in OUT:
            todo += [(c, below(path, c), role) for c in reversed(node.children) if c.tag]
    inside = bool(roots["main"] or roots["article"])
    tops = roots["main"] + roots["article"] if inside else [(root, "/#root")]
    parts: list[str] = []
    todo = [(n, p) for n, p in reversed(tops)]
    while todo:
        node, path = todo.pop()
        if isinstance(node, str):
            parts.append(node)
        elif not node.tag:
            parts.append(node.text)
        elif not is_role(node, inside, most) and not (
            template and node.tag in BLOCKS and len(path) < LONGEST and part_id(path, plain(node)) in template
        ):
            space = " " if node.tag in BLOCKS else ""
            todo += [(space, ""), *((c, below(path, c)) for c in reversed(node.children)), (space, "")]
    return " ".join("".join(parts).split())


def _induce(frame: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"host": frame["host"].iloc[:1], "template": [np.array(induce(list(frame["html"])), np.int64)]})


def _extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    known: dict[str | None, set[int]] = {}
    for part in words.slices(frames, column="html"):
        texts = []
        for host, page, template in zip(part["host"], part["html"], part["template"]):
            if host not in known:
                if len(known) > 1_000:
                    known.clear()
                known[host] = set(template if template is not None else ())
            texts.append(main_text(page, known[host]))
        yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"], "text": texts})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded, white space becomes one space, and blocks
    are joined by one space in page order.  NULL, empty and contentless pages
    give an empty text.  A host's wrapper comes from its ``PAGES`` different
    pages with the smallest hashes; it needs three articles.  Pages without a host in
    their ``url`` are extracted by roles alone.
    """
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))
    ranked = rows.filter("host IS NOT NULL AND html IS NOT NULL").withColumn("rank", F.xxhash64("html"))
    chosen = (
        ranked.groupBy("host", "rank")
        .agg(F.min(F.struct("page_id", "url")).alias("one"))  # of copies, one is read
        .withColumn("nth", F.row_number().over(Window.partitionBy("host").orderBy("rank")))
        .filter(F.col("nth") <= PAGES)
        .select("host", "rank", F.col("one.page_id").alias("_id"), F.col("one.url").alias("_url"))
    )
    same = (
        (ranked["host"] == F.col("c.host")) & (ranked["rank"] == F.col("c.rank")) & (ranked["url"] == F.col("_url"))
        & ranked["page_id"].eqNullSafe(F.col("_id"))
    )
    samples = (
        ranked.join(bounded_broadcast(stored(chosen), 500_000).alias("c"), same)
        .select(ranked["host"], ranked["rank"], "html")
        .dropDuplicates(["host", "rank"])
    )
    wrappers = stored(samples.groupBy("host").applyInPandas(_induce, "host string, template array<long>"))
    rows = words.exact_ids(rows.join(bounded_broadcast(wrappers, 2_000), on="host", how="left"), "page_id")
    return words.exact_ids(rows.mapInPandas(_extract, "page_id string, url string, text string"), "page_id", "long")
