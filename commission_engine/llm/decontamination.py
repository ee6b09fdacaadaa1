"""Benchmark passages in documents, found under edits.

A benchmark item counts as leaked into a document if some passage of the
document turns into the item by changing, adding or leaving out at most a fifth
of the item's words (upper and lower case count as equal). The search
takes three steps for every window of a document that is as long as an item:

1. *Counting.* ``k`` edits break at most ``2k`` of an item's neighbouring word
   pairs. Windows with fewer known pairs than that leaves can't match and are
   passed over; this loses nothing.
2. *Embedding and sampling.* A random walk (CGK embedding) reads a window word
   by word, where a random bit for each word and step says whether to move on
   or to write the word again. Windows a few edits apart then agree at most
   steps of the walk, so comparing a few sampled steps finds them. The walk and
   the sample are repeated until simulated leaks at the allowed number of edits
   are found at the target rate.
3. *Checking.* The exact edit distance between the item and the passage decides.

Items of fewer than five words allow no edit and are looked up as they are. Each letter
of a script without spaces, such as Chinese, counts as a word.

For long items only one window in every few is embedded; the simulated leaks are shifted
by as much, so the number of walks makes up for it.

Items travel to the tasks in blocks of bounded size, and every document meets
every block; documents are never shuffled.

Odd input: null and empty texts match nothing; repeated items are each reported; an
empty table on either side gives no matches. Other columns of either table stay out
of the result. If the walks can't reach the target recall, a warning gives the share
that they do reach.
"""

from __future__ import annotations

import functools
import warnings

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commission_engine.llm.mixing import UNSPACED
from commission_engine.llm.texts import WordTable, blocks, mix, run_hashes

SHORT_WORDS = 5       # shorter items are looked up word for word
WORDS_A_SHIFT = 100   # of items so many times as long, every second, third, ... window is embedded
SAMPLED_STEPS = 2
MOST_WALKS = 512
_FLUSH = 40_000  # windows embedded at once
_MATCHES = pa.list_(pa.struct([("item", pa.int64()), ("edits", pa.int32()), ("start", pa.int32())]))


def allowed_edits(words: int, similarity: float) -> int:
    return int(words * (1 - similarity) + 1e-9)


def spaced(text: str) -> Column:
    """The text in lower case, with spaces around letters of scripts that have none."""
    return F.regexp_replace(F.lower(text), f"([{UNSPACED}])", " $1 ")


def passage_distance(item: list, passage: list) -> tuple[int, int]:
    """Fewest word edits that turn some run of ``passage`` into ``item``, and where that run ends.

    All cells of a column of the edit table are kept as bits of two integers:
    where the distance goes up and where it goes down from one row to the next.
    """
    top, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    where: dict = {}
    for i, word in enumerate(item):
        where[word] = where.get(word, 0) | 1 << i
    up, down = full, 0
    distance = best = len(item)
    end = 0
    for at, word in enumerate(passage, 1):
        equal = where.get(word, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        rises, falls = (down | ~(across | up)) & full, up & across
        distance += bool(rises & top) - bool(falls & top)
        if distance < best:
            best, end = distance, at
        rises, falls = rises << 1, falls << 1  # a passage may start anywhere at no cost
        up, down = (falls | ~((equal | down) | rises)) & full, rises & (equal | down)
    return best, end


class ItemIndex:
    """A block of benchmark items, ready to be looked up from document windows."""

    def __init__(self, ids: list, texts: list, similarity: float, recall: float, min_words: int, seed: int = 7):
        words = WordTable(pa.array(texts, pa.large_string()).fill_null(""))
        runs = [words.hashes[a:b] for a, b in zip(words.first, words.first[1:])]
        self.short = _short_items(ids, runs, min_words)
        use = [i for i, r in enumerate(runs) if len(r) >= max(min_words, SHORT_WORDS)]
        self.ids, runs = [ids[i] for i in use], [runs[i] for i in use]
        self.lengths = np.array([len(r) for r in runs], dtype=np.int64)
        self.edits = [allowed_edits(n, similarity) for n in self.lengths]
        self.vocabulary = np.unique(np.concatenate(runs)) if runs else np.zeros(0, np.uint64)
        self.items = [np.searchsorted(self.vocabulary, r) + 1 for r in runs]  # code 0: any other word
        pairs = [_pairs(r) for r in runs]
        self.pairs = np.unique(np.concatenate(pairs)) if runs else np.zeros(0, np.uint64)
        self.in_a_row = np.array(sorted({x for p in pairs for x in p[1:][p[1:] == p[:-1]].tolist()}), dtype=np.uint64)
        self.hint = np.zeros(1 << 20, dtype=bool)
        self.hint[self.pairs >> np.uint64(44)] = True
        self.seed = seed
        self.classes = self._classes()
        self.walks = self._needed_walks(recall)
        self.tables = [self._table(members, low) for low, _, _, members in self.classes]

    def _classes(self) -> list[tuple[int, int, int, list[int]]]:
        """Items of like length: least and greatest length, known pairs needed, members."""
        out, order = [], np.argsort(self.lengths, kind="stable")
        while len(order):
            low = int(self.lengths[order[0]])
            cut = int(np.searchsorted(self.lengths[order], low * 1.25, "right"))
            members = order[:cut].tolist()
            need = min(max(1, int(self.lengths[i]) - 1 - 2 * self.edits[i]) for i in members)
            out.append((low, int(self.lengths[members[-1]]), need, members))
            order = order[cut:]
        return out

    def _steps(self, low: int, walks: int) -> np.ndarray:
        """The sampled steps of each walk, within the shortest item of a class."""
        rng = np.random.default_rng([self.seed, low])
        return np.sort(rng.integers(0, max(1, int(1.5 * low)), size=(MOST_WALKS, SAMPLED_STEPS)), axis=1)[:walks]

    def embed(self, windows: np.ndarray, low: int, walks: int) -> np.ndarray:
        """(walks, windows) keys: the words that each walk writes at its sampled steps.

        ``windows`` holds word codes, one window a row, with -1 after its end.
        """
        steps = self._steps(low, walks)
        seeds = mix(np.arange(1, walks + 1, dtype=np.uint64) * np.uint64(self.seed))[:, None]
        at = np.zeros((walks, len(windows)), dtype=np.int64)
        keys = np.zeros((walks, len(windows)), dtype=np.int64)
        row, width = np.arange(len(windows))[None, :], windows.shape[1]
        for step in range(int(steps.max()) + 1):
            word = windows[row, np.minimum(at, width - 1)]
            word = np.where(at < width, word, -1)
            for k in range(SAMPLED_STEPS):
                hit = np.flatnonzero(steps[:, k] == step)
                keys[hit] = keys[hit] * 1_000_003 + word[hit] + 2
            moves = mix((word + 2).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ (seeds + np.uint64(step)))
            at += (moves >> np.uint64(63)).astype(np.int64)
        return keys

    def _needed_walks(self, recall: float) -> int:
        """Walks after which the target share of simulated leaks, edited as far as allowed, is found."""
        if not self.classes:
            return 1
        rng, found = np.random.default_rng(self.seed), []
        for low, high, _, members in self.classes:
            chosen = rng.choice(members, size=40)
            # A window may begin up to a shift before the passage.
            leaks = [[0] * int(rng.integers(_shift(low))) + _edit(self.items[i], self.edits[i], rng) for i in chosen]
            a = self.embed(_padded([self.items[i] for i in chosen], high), low, MOST_WALKS)
            b = self.embed(_padded(leaks, high), low, MOST_WALKS)
            same = a == b
            found.append(np.where(same.any(axis=0), same.argmax(axis=0) + 1, MOST_WALKS + 1))
        walks = np.concatenate(found)
        if (walks <= MOST_WALKS).mean() < recall:
            warnings.warn(f"{MOST_WALKS} walks find {(walks <= MOST_WALKS).mean():.3f} of simulated leaks, not {recall}")
        return min(max(int(np.quantile(walks, recall, method="higher")), 8), MOST_WALKS)

    def _table(self, members: list[int], low: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of all walks over a class's items, sorted, with the items they belong to."""
        windows = _padded([self.items[i] for i in members], max(int(self.lengths[i]) for i in members))
        keys = _tagged(self.embed(windows, low, self.walks)).ravel()
        owner = np.tile(np.array(members), self.walks)
        order = np.argsort(keys, kind="stable")
        return keys[order], owner[order]

    def matches(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        """For each text the leaked items: (id, edits, word at which the passage begins)."""
        out: list[dict] = []
        waiting: dict[int, list] = {c: [] for c in range(len(self.classes))}
        for block in blocks(texts):
            base, words = len(out), WordTable(block)
            out += [{} for _ in range(len(block))]
            self._find_short(words, out, base)
            if len(words) < 2 or not self.classes:
                continue
            known = self._known_pairs(words)
            if not known.any():
                continue
            before = np.concatenate([[0], np.cumsum(known)])
            row_end = np.repeat(words.first[1:], np.diff(words.first))
            place = np.arange(len(words))
            row_start = np.repeat(words.first[:-1], np.diff(words.first))
            for c, (low, high, need, _) in enumerate(self.classes):
                shift = _shift(low)
                last = np.minimum(place + high, row_end)
                enough = before[last - 1] - before[place] > max(0, need - shift)
                starts = np.flatnonzero(enough if shift == 1 else enough & ((place - row_start) % shift == 0))
                for at in range(0, len(starts), _FLUSH):
                    some = starts[at:at + _FLUSH]
                    waiting[c].append(self._windows(words, some, row_end, high, base))
                    if sum(len(w[0]) for w in waiting[c]) >= _FLUSH:
                        self._search(c, waiting[c], out)
                        waiting[c] = []
        for c, rest in waiting.items():
            if rest:
                self._search(c, rest, out)
        return [[(self.ids[i] if i < len(self.ids) else self.short[i - len(self.ids)][0], edits, start)
                 for i, (edits, start) in sorted(found.items())] for found in out]

    def _find_short(self, words: WordTable, out: list[dict], base: int) -> None:
        """Note the first place of each short item in each text."""
        for length in sorted({n for _, n, _ in self.short}):
            items = [(h, i) for i, (_, n, h) in enumerate(self.short, len(self.ids)) if n == length]
            starts, hashes = words.windows(length)
            hit = np.flatnonzero(np.isin(hashes, np.array([h for h, _ in items], dtype=np.uint64)))
            rows = np.searchsorted(words.first, starts[hit], "right") - 1
            # Only the first of equal runs in a text counts, so a common item costs one entry.
            first = np.unique(np.stack([rows.astype(np.uint64), hashes[hit]]), axis=1, return_index=True)[1] if len(hit) else []
            for k in first:
                start, row = int(starts[hit[k]]), int(rows[k])
                for h, i in items:
                    if h == hashes[hit[k]]:
                        out[base + row][i] = (0, start - int(words.first[row]))

    def _known_pairs(self, words: WordTable) -> np.ndarray:
        """For each word, whether it and the next one stand side by side in an item.

        Of equal pairs in a row (the same word over and over) an item can hold just one,
        unless it repeats a word in the same way.
        """
        pairs = _pairs(words.hashes)
        again = np.concatenate([[False], pairs[1:] == pairs[:-1]])
        if len(self.in_a_row):
            again &= ~np.isin(pairs, self.in_a_row)
        maybe = np.flatnonzero(self.hint[pairs >> np.uint64(44)] & ~again)
        spot = np.minimum(np.searchsorted(self.pairs, pairs[maybe]), len(self.pairs) - 1)
        known = np.zeros(len(words), dtype=bool)
        known[maybe[self.pairs[spot] == pairs[maybe]]] = True
        ends = words.first[1:] - 1
        known[ends[ends >= 0]] = False  # the next word is in another text
        return known

    def _windows(self, words, starts, row_end, high, base):
        """Codes of the windows with a margin on both sides for the exact check."""
        margin = max(self.edits) if self.edits else 0
        place = starts[:, None] + np.arange(-margin, high + margin)[None, :]
        row_start = np.repeat(words.first[:-1], np.diff(words.first))[starts]
        inside = (place >= row_start[:, None]) & (place < row_end[starts][:, None])
        hashes = words.hashes[np.clip(place, 0, len(words) - 1)]
        spot = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        codes = np.where(self.vocabulary[spot] == hashes, spot + 1, 0)
        rows = np.searchsorted(words.first, starts, "right") - 1
        return np.where(inside, codes, -1).astype(np.int32), rows + base, starts - row_start

    def _search(self, c: int, waiting: list, out: list[dict]) -> None:
        low, high, _, _ = self.classes[c]
        codes, rows, starts = (np.concatenate(x) for x in zip(*waiting))
        margin = (codes.shape[1] - high) // 2
        keys, owner = self.tables[c]
        found = set()
        for at in range(0, len(codes), 4000):
            mine = _tagged(self.embed(codes[at:at + 4000, margin:margin + high].astype(np.int64), low, self.walks))
            first = np.searchsorted(keys, mine)
            hit = keys[np.minimum(first, len(keys) - 1)] == mine
            walk, window = np.nonzero(hit)
            for spot, key, w in set(zip(first[walk, window].tolist(), mine[walk, window].tolist(), window.tolist())):
                while spot < len(keys) and keys[spot] == key:
                    found.add((int(rows[at + w]), int(owner[spot]), at + w))
                    spot += 1
        # Windows that overlap are one passage, which is checked once.
        passages: dict[tuple[int, int], list] = {}
        for row, item, w in sorted(found):
            start, runs = int(starts[w]), passages.setdefault((row, item), [])
            if runs and start - runs[-1][1] < high:
                runs[-1][2] += codes[w, codes.shape[1] - (start - runs[-1][1]):].tolist()
                runs[-1][1] = start
            else:
                runs.append([start, start, codes[w].tolist()])
        for (row, item), runs in passages.items():
            for start, _, passage in runs:
                edits, end = passage_distance(self.items[item].tolist(), passage)
                if edits <= self.edits[item]:
                    leak = (edits, max(0, start - margin + end - int(self.lengths[item])))
                    out[row][item] = min(out[row].get(item, leak), leak)


def _short_items(ids: list, runs: list, min_words: int) -> list[tuple[int, int, np.uint64]]:
    """Id, number of words and hash of the words of each item too short for edits."""
    return [(i, len(r), run_hashes(r, len(r))[0]) for i, r in zip(ids, runs) if max(min_words, 1) <= len(r) < SHORT_WORDS]


def _shift(low: int) -> int:
    return max(1, low // WORDS_A_SHIFT)


def _pairs(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes[:-1] * np.uint64(3) + hashes[1:])


def _tagged(keys: np.ndarray) -> np.ndarray:
    """Keys that differ between walks."""
    return keys * MOST_WALKS + np.arange(len(keys))[:, None]


def _padded(runs: list, width: int) -> np.ndarray:
    out = np.full((len(runs), width), -1, dtype=np.int64)
    for row, run in zip(out, runs):
        row[:min(len(run), width)] = run[:width]
    return out


def _edit(item: np.ndarray, edits: int, rng: np.random.Generator) -> list:
    """The item with ``edits`` random words changed, left out or added."""
    words = item.tolist()
    for _ in range(edits):
        at, kind = int(rng.integers(len(words))), int(rng.integers(3))
        words[at:at + (kind != 1)] = [] if kind == 2 and len(words) > 1 else [0]
    return words


def _indexes(benchmark: DataFrame, similarity: float, recall: float, min_words: int, block_chars: int):
    """One index for each block of about ``block_chars`` characters of items."""
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), spaced("text").alias("text")).where("text is not null")
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("n")).first()["n"]
    count = max(1, -(-chars // block_chars))
    for k in range(count):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == k).orderBy("id", "text").collect()
        if rows:
            yield ItemIndex([r.id for r in rows], [r.text for r in rows], similarity, recall, min_words)


def _finder(index: ItemIndex):
    @F.arrow_udf("array<struct<item:long,edits:int,start:int>>")
    def leaked(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("item", "edits", "start"), m)) for m in found]
                         for found in index.matches(texts)], _MATCHES)

    return leaked.asNondeterministic()  # keeps the optimiser from searching twice


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, recall: float = 0.99,
               min_words: int = 1, block_chars: int = 4_000_000) -> DataFrame:
    """``(doc_id, item_id, edits, start)`` for every benchmark item found in a document.

    ``start`` counts words from the beginning of the document and is near the
    passage's first word. Items of fewer than ``min_words`` words are left out.
    """
    empty = docs.select(F.col("doc_id"), F.lit(0).cast("long").alias("item_id"),
                        F.lit(0).alias("edits"), F.lit(0).alias("start")).where(F.lit(False))
    parts = [docs.select("doc_id", F.explode(_finder(index)(spaced("text"))).alias("m"))
             .select("doc_id", F.col("m.item").alias("item_id"), "m.edits", "m.start")
             for index in _indexes(benchmark, similarity, recall, min_words, block_chars)]
    return functools.reduce(DataFrame.unionByName, parts, empty) if len(parts) != 1 else parts[0]


def drop_leaked(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, recall: float = 0.99,
                min_words: int = 3, block_chars: int = 4_000_000) -> DataFrame:
    """Documents that hold no benchmark item; columns and texts stay as they are.

    One or two words occur in many texts by chance, so such items are no reason to drop one.
    """
    packed = docs.select(F.struct("*").alias("doc"), spaced("text").alias("text"))  # no column name can clash
    for index in _indexes(benchmark, similarity, recall, min_words, block_chars):
        packed = packed.withColumn("leaks", _finder(index)("text")).where(F.size("leaks") == 0).drop("leaks")
    return packed.select("doc.*")
