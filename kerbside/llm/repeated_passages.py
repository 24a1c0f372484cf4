"""Removal of long passages that stand in an earlier document too.

Suffixes with the same first ``window`` words would hang below one node of a
suffix tree of all documents.  Only these groups are needed, not the tree's
inner nodes or longest repeats, so they are found without building the tree, in
pieces that fit a task:

1. Every window of ``window`` words has an anchor: the leftmost of its k-word
   phrases with the smallest hash, lengthened to more than half the window on
   the side where the window is longer.  Equal windows have equal anchors at
   the same place.  Counting the documents of each anchor leaves only the parts
   of the texts that can repeat; common short lines don't.
2. The suffixes that start there are dealt out by anchor phrase, neighbours
   together as one segment, and the anchors are packed into groups of bounded
   size.  In each group, suffixes are ranked by prefixes of doubling length;
   those of equal rank at depth ``window`` start with the same words.
3. An anchor with more segments than a task should hold gets the longest
   prefix instead: its suffixes are dealt out by all ``window`` words, so each
   group is a single node and needs only its smallest document, which is
   combined inside the tasks before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm import words
from kerbside.llm.storage import stored

PHRASE = 8
GROUP_SEGMENTS = 20_000  # the most of one anchor; groups of several anchors aim at a tenth
PLACES = 1 << 24
NO_ID = np.iinfo(np.int64).max


def anchors(codes: np.ndarray, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash of each run of windows that share one, and the run's first and last window start.

    A window that starts at most ``before`` words ahead of its phrase holds
    the ``window - before`` words from the phrase on; any other one holds the
    phrase and the ``before + 1`` words ahead of it.
    """
    if len(codes) > PLACES:  # overlapping blocks, so that a place always fits its bits
        step = PLACES - window + 1
        parts = [(i, anchors(codes[i : i + PLACES], window, phrase)) for i in range(0, len(codes) - window + 1, step)]
        return tuple(np.concatenate([p[k] + (i if k else np.uint64(0)) for i, p in parts]) for k in range(3))
    grams = words.rolling(codes, phrase)
    # The upper bits of the hash, then the place: the minimum is the leftmost of the smallest.
    low = (grams & ~np.uint64(PLACES - 1)) | np.arange(len(grams), dtype=np.uint64)
    width, size = window - phrase + 1, 1
    while size * 2 <= width:
        low, size = np.minimum(low[:-size], low[size:]), size * 2
    if size < width:
        low = np.minimum(low[: size - width], low[width - size :])
    place = (low & np.uint64(PLACES - 1)).astype(np.int64)
    before = (window - phrase) // 2
    ahead = place - np.arange(len(place)) > before
    first = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (ahead[1:] != ahead[:-1])))
    place, ahead = place[first], ahead[first]
    found = np.empty(len(first), np.uint64)
    found[~ahead] = words.rolling(codes, window - before)[place[~ahead]]
    found[ahead] = words.rolling(codes, before + 1 + phrase)[place[ahead] - before - 1]
    return found, first, np.append(first[1:], len(low)) - 1


def _each_text(frames: Iterator[pd.DataFrame], least: int) -> Iterator[tuple[int, pd.DataFrame, np.ndarray]]:
    """Row number, frame and word codes of each text of at least so many words."""
    codes = words.WordCodes()
    for part in words.slices(frames):
        every, counts = words.encode(part["text"], codes)
        ends = np.cumsum(counts)
        for i in np.flatnonzero(counts >= least):
            yield i, part, every[ends[i] - counts[i] : ends[i]]


def _batched(rows: Iterator[tuple], columns: list[str], size: int = 2_000) -> Iterator[pd.DataFrame]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pd.DataFrame(held, columns=columns)
            held = []
    if held:
        yield pd.DataFrame(held, columns=columns)


def _order_id(doc_id) -> int:
    return NO_ID if pd.isna(doc_id) else int(doc_id)


def _anchor_lists(window: int, phrase: int):
    def run(frames):
        rows = (
            (part["row_id"].iat[i], _order_id(part["doc_id"].iat[i]), anchors(codes, window, phrase)[0].view(np.int64))
            for i, part, codes in _each_text(frames, window)
        )
        yield from _batched(rows, ["row_id", "order_id", "anchors"])

    return run


def _listed_runs(frames, window: int, phrase: int):
    """Runs of windows whose anchor the row lists: row number, order, word codes, anchor, first and last start."""
    for i, part, codes in _each_text(frames, window):
        found, first, last = anchors(codes, window, phrase)
        known = np.isin(found, np.asarray(part["anchors"].iat[i], np.int64).view(np.uint64))
        for anchor, a, b in zip(found[known].view(np.int64), first[known], last[known]):
            yield part["row_id"].iat[i], _order_id(part["doc_id"].iat[i]), codes, int(anchor), int(a), int(b)


def _segments(window: int, phrase: int):
    """The words under each run."""

    def run(frames):
        rows = ((r, o, anchor, a, codes[a : b + window].tobytes()) for r, o, codes, anchor, a, b in _listed_runs(frames, window, phrase))
        yield from _batched(rows, ["row_id", "order_id", "anchor", "start", "codes"])

    return run


def _whole_windows(window: int, phrase: int):
    """Each run's windows by the hash of all their words."""

    def run(frames):
        rows = (
            (r, o, a, words.rolling(codes[a : b + window], window).view(np.int64))
            for r, o, codes, _, a, b in _listed_runs(frames, window, phrase)
        )
        yield from _batched(rows, ["row_id", "order_id", "start", "nodes"])

    return run


def prefix_ranks(codes: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Rank of the suffixes at ``starts`` by their first ``depth`` codes; equal ranks hang below one tree node."""
    rank = np.unique(codes, return_inverse=True)[1].astype(np.int64)
    size = 1
    while size * 2 <= depth:
        n = len(rank) - size
        rank = np.unique(rank[:n] * (rank.max() + 1) + rank[size:], return_inverse=True)[1].astype(np.int64)
        size *= 2
    return np.unique(rank[starts] * (rank.max() + 1) + rank[starts + depth - size], return_inverse=True)[1]


def _subtree(window: int):
    """Suffixes of a group that also start in a smaller document, as word spans of each row."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        segments = [np.frombuffer(x, np.uint64) for x in frame["codes"]]
        sizes = np.array([len(x) for x in segments])
        at = np.cumsum(sizes) - sizes
        per = sizes - window + 1
        owner = np.repeat(np.arange(len(per)), per)
        nth = np.arange(per.sum()) - np.repeat(np.cumsum(per) - per, per)
        node = prefix_ranks(np.concatenate(segments), at[owner] + nth, window)
        order_id = frame["order_id"].to_numpy()
        smallest = np.full(node.max() + 1, NO_ID)
        np.minimum.at(smallest, node, order_id[owner])
        later = order_id[owner] > smallest[node]
        return pd.DataFrame(
            {"row_id": frame["row_id"].to_numpy()[owner[later]], "start": frame["start"].to_numpy()[owner[later]] + nth[later]}
        ).pipe(_runs)

    return run


def _runs(starts: pd.DataFrame) -> pd.DataFrame:
    """Consecutive window starts of a row as (row_id, first, last)."""
    s = starts.drop_duplicates().sort_values(["row_id", "start"])
    new = (s["row_id"] != s["row_id"].shift()) | (s["start"] != s["start"].shift() + 1)
    g = s.groupby(new.cumsum().to_numpy())
    return pd.DataFrame({"row_id": g["row_id"].first(), "first": g["start"].min(), "last": g["start"].max()}).astype(np.int64)


def repeated_spans(docs: DataFrame, window: int = 50, group_segments: int = GROUP_SEGMENTS, phrase: int = PHRASE) -> DataFrame:
    """Runs of windows that also start in a document with a smaller ``doc_id``.

    ``docs`` has ``row_id``, ``doc_id`` and ``text``.  Returns ``row_id``,
    ``first`` and ``last``: windows starting at words ``first`` to ``last``
    repeat, so words ``first`` to ``last + window - 1`` do.
    """
    listed = stored(
        docs.mapInPandas(_anchor_lists(window, phrase), "row_id long, order_id long, anchors array<long>").select(
            "row_id", "order_id", F.explode("anchors").alias("anchor")
        )
    )
    shared = stored(
        listed.groupBy("anchor")
        .agg(F.min("order_id").alias("a"), F.max("order_id").alias("b"), F.count("*").alias("rows"))
        .filter("a < b")
        .select("anchor", "rows")
    )

    def texts(of: DataFrame) -> DataFrame:
        """The texts that hold one of the anchors, with a list of those they hold."""
        lists = listed.join(of.select("anchor"), on="anchor").groupBy("row_id").agg(F.collect_set("anchor").alias("anchors"))
        return docs.join(lists, on="row_id")

    light, heavy = shared.filter(F.col("rows") <= group_segments), shared.filter(F.col("rows") > group_segments)
    groups = -(-10 * (light.agg(F.sum("rows")).first()[0] or 1) // group_segments)
    from_trees = (
        texts(light)
        .mapInPandas(_segments(window, phrase), "row_id long, order_id long, anchor long, start long, codes binary")
        .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("group"))
        .applyInPandas(_subtree(window), "row_id long, first long, last long")
    )
    nodes = (
        texts(heavy)
        .mapInPandas(_whole_windows(window, phrase), "row_id long, order_id long, start long, nodes array<long>")
        .select("row_id", "order_id", "start", F.posexplode("nodes").alias("nth", "node"))
    )
    smallest = nodes.groupBy("node").agg(F.min("order_id").alias("smallest"))
    from_nodes = (
        nodes.join(smallest, on="node")
        .filter("order_id > smallest")
        .select("row_id", (F.col("start") + F.col("nth")).alias("first"), (F.col("start") + F.col("nth")).alias("last"))
    )
    return from_trees.union(from_nodes)


def _cut(window: int):
    def rows(frames):
        for frame in frames:
            for row_id, doc_id, text, first, last in frame[["row_id", "doc_id", "text", "first", "last"]].itertuples(index=False):
                own = words.split(text)
                if first is not None and len(first):
                    edge = np.zeros(len(own) + 1, np.int64)
                    np.add.at(edge, np.asarray(first, np.int64), 1)
                    np.add.at(edge, np.asarray(last, np.int64) + window, -1)
                    keep = np.cumsum(edge)[:-1] == 0
                    kept = [w for w, k in zip(own, keep) if k]
                else:
                    kept = own
                yield doc_id, len(own), len(own) - len(kept), b" ".join(kept).decode()

    def run(frames):
        yield from _batched(rows(words.slices(frames)), ["doc_id", "n_words", "n_removed", "kept_text"], 500)

    return run


def remove_repeated_passages(docs: DataFrame, window: int = 50, group_segments: int = GROUP_SEGMENTS) -> DataFrame:
    """Each document without the passages of ``window`` or more words that an earlier document has.

    A word goes if it lies in a run of ``window`` consecutive words that also
    starts somewhere in a document with a smaller ``doc_id``; runs are judged
    on the input, not on what is left.  Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept_text`` (the other words, joined by one space), one
    row per input row.

    NULL and empty texts have no words.  Rows with equal ``doc_id`` don't
    remove each other's words, and rows without ``doc_id`` come last.
    """
    # All joins below shuffle the same three columns by row_id, so Spark moves the texts once.
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row_id"), F.col("doc_id").cast("string"), "text")
    spans = (
        repeated_spans(rows, window, group_segments)
        .groupBy("row_id")
        .agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))
    )
    cut = rows.join(spans, on="row_id", how="left").mapInPandas(
        _cut(window), "doc_id string, n_words long, n_removed long, kept_text string"
    )
    return words.exact_ids(cut, dtype="long")
