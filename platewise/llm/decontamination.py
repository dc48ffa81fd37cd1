"""Benchmark passages in documents, also where their names and numbers were changed.

Texts are brought to template form: numbers, units and names become typed
placeholders.  Windows of the benchmark's templates are joined by hash with
those of the documents.  Where enough of an item's windows lie together in a
document, they are aligned with it and their slots compared: each value of the
item must stand for one value of the document throughout, so that a
re-parameterised question is caught and a text of the same form that fills its
slots at random is not.  Other places where a repetitive item has the same
template don't count against an alignment.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.sift import make_sift, passes
from platewise.llm.store import bound_batches, store
from platewise.llm.words import mix

WINDOW = 5
# Words of the shortest item; shorter than a window, an item is compared whole and word for word.
SHORTEST = 2
PERCENT = 80
# Distinct words kept per task before their table starts anew: about 30 MB.
MAX_WORDS = 150_000

UNITS = set(
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer "
    "kilometers kilometre kilometres mg g kg t lb lbs oz gram grams kilogram kilograms ton tons tonne tonnes pound "
    "pounds ounce ounces ml cl l liter liters litre litres gallon gallons s sec second seconds min minute minutes h "
    "hr hour hours day days week weeks month months year years percent dollar dollars euro euros cent cents usd eur "
    "gbp mph kmh degree degrees celsius fahrenheit watt watts volt volts".split())
NUMBER = re.compile(r"[-+(\"'$€£#]*\d[\d.,:/]*(%|[a-zA-Z°]{1,3})?\W*")
CORE = re.compile(r"\w+(?:\W+\w+)*")
ENDING = re.compile(r"[.!?:;]\W*\Z")
# A slot keeps its value, a capital may be a name, an end closes a sentence, bare marks are passed over.
WORD, SLOT, CAPITAL, ENDS, MARKS = 0, 1, 2, 4, 8
PLACEHOLDER = {"number": 11, "unit": 12, "name": 13}


class Templates(dict):
    """Words by number, with what each is in a template."""

    def __init__(self) -> None:
        super().__init__()
        self.kind, self.code, self.value = array("b"), array("Q"), array("Q")
        self._kept = tuple(np.zeros(1024, kind) for kind in (np.int64, np.uint64, np.uint64))
        self._filled = 0

    def __missing__(self, token: str) -> int:
        core = CORE.search(token)
        plain = core[0].lower() if core else token
        value = xxhash.xxh3_64_intdigest(plain)
        kind, code = WORD, value
        if NUMBER.fullmatch(token):
            kind, code = SLOT, PLACEHOLDER["number"]
        elif plain in UNITS:
            kind, code = SLOT, PLACEHOLDER["unit"]
        elif core and core[0][0].isupper() and not core[0].isupper():
            kind = CAPITAL
        elif not core:
            kind = MARKS
        if ENDING.search(token):
            kind |= ENDS
        number = self[token] = len(self)
        self.kind.append(kind)
        self.code.append(code)
        self.value.append(value)
        return number

    def read(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Template codes of the text's words, their own hashes, and which are slots."""
        if len(self) > MAX_WORDS:
            self.clear()
            self.__init__()
        lines = [line.split() for line in text.split("\n")]
        words = [word for line in lines for word in line]
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        line = np.repeat(np.arange(len(lines)), [len(x) for x in lines])
        kinds, codes, values = self._tables()
        used = (kinds[numbers] & MARKS) == 0
        numbers, line = numbers[used], line[used]
        kind, code, value = kinds[numbers], codes[numbers], values[numbers]
        # A capital at the beginning of a sentence or line makes no name.
        first = np.ones(len(numbers), bool)
        first[1:] = ((kind[:-1] & ENDS) > 0) | (line[1:] != line[:-1])
        named = ((kind & CAPITAL) > 0) & ~first
        return np.where(named, np.uint64(PLACEHOLDER["name"]), code), value, named | ((kind & SLOT) > 0)

    def _tables(self) -> tuple[np.ndarray, ...]:
        """The lists as arrays; only what is new is copied over."""
        size = len(self.kind)
        if len(self._kept[0]) < size:
            self._kept = tuple(np.concatenate([table, np.zeros(size, table.dtype)]) for table in self._kept)
        if self._filled < size:
            for table, new in zip(self._kept, (self.kind, self.code, self.value)):
                table[self._filled:size] = np.array(new[self._filled:], table.dtype)
            self._filled = size
        return self._kept


def windows(codes: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """A hash for each run of ``size`` codes."""
    count = max(0, len(codes) - size + 1)
    runs = codes[:count].copy()
    for k in range(1, size):
        runs = mix(runs) + codes[k:k + count]
    return mix(runs)


def _found(templates: Templates, texts: pd.Series, sift: np.ndarray | None = None, short: Sequence[int] = ()) -> pd.Series:
    """The windows of each text, those in ``sift`` alone if given: hash, place, and the values of its slots.

    Runs of ``short`` sizes are taken too, by their very words and thus without
    slots.  Without ``sift`` these are texts that have no more words.
    """
    rows = []
    for text in texts:
        codes, values, slots = templates.read(text or "")
        sizes = short if sift is not None else [len(codes)] if SHORTEST <= len(codes) < WINDOW else []
        brief = [{"window": int(run), "place": place, "slots": [0] * WINDOW, "size": size}
                 for size in sizes for place, run in _passing(windows(values, size), sift)]
        runs = windows(codes)
        places = (np.arange(len(runs)) if sift is None
                  else np.flatnonzero(passes(sift, runs)))
        signed, filled = runs.view(np.int64), np.where(slots, values, 0).astype(np.uint64).view(np.int64)
        rows.append(brief + [{"window": int(signed[i]), "place": int(i), "slots": filled[i:i + WINDOW].tolist(), "size": WINDOW}
                             for i in places.tolist()] or None)
    return pd.Series(rows, dtype=object)


def _passing(runs: np.ndarray, sift: np.ndarray | None) -> Iterator[tuple[int, int]]:
    places = np.arange(len(runs)) if sift is None else np.flatnonzero(passes(sift, runs))
    return zip(places.tolist(), runs.view(np.int64)[places].tolist())


FOUND = "array<struct<window:long,place:long,slots:array<long>,size:int>>"


def benchmark_windows(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """item_id, item_windows, item_worded, window, item_place and item_slots of each item.

    The first two counts are of all windows and of those with a word beside slots.
    """
    read = F.pandas_udf(lambda texts: _found(Templates(), texts), FOUND)
    found = items.select(F.col(item_id).alias("item_id"), read(F.col(text).cast("string")).alias("found"))
    worded = F.filter("found", lambda window: F.array_contains(window["slots"], F.lit(0).cast("long")))
    return found.select("item_id", F.size("found").cast("long").alias("item_windows"),
                        F.size(worded).cast("long").alias("item_worded"), F.inline("found")).select(
        "item_id", "item_windows", "item_worded", "window", "size", F.col("place").alias("item_place"),
        F.col("slots").alias("item_slots"))


def _steady(hits: list[list[int]], values: dict[int, int]) -> dict[int, int] | None:
    """What the hits' slots add to ``values``, or None if a value of the item gets a second one."""
    added: dict[int, int] = {}
    for hit in hits:
        for own, other in zip(hit[2:2 + WINDOW], hit[2 + WINDOW:]):
            if own and values.get(own, other) != other or own and added.setdefault(own, other) != other:
                return None
    return added


def aligned_windows(hits: list[list[int]], worded: int) -> int:
    """How many of an item's windows the best steady alignment with a stretch of text finds.

    A hit is item_place, place, the item's slots and the text's.  Hits at one
    distance between the places belong together.  An alignment begins with
    those of one distance and takes in others, the largest first, where words
    were put in or left out; they add only windows still missing, and only if
    their slots agree with the rest.  ``worded`` is how many windows of the item
    hold a word.  Slots alone are found in any list, so windows without a word
    count if they have the item's own values or half of the worded ones are found.
    """
    lines = defaultdict(list)
    for hit in hits:
        lines[hit[1] - hit[0]].append(hit)
    best, reachable = 0, len({hit[0] for hit in hits})
    for begin in sorted(lines, key=lambda line: -len(lines[line])):
        values = _steady(lines[begin], {})
        if values is None:
            continue
        found = {hit[0]: hit for hit in lines[begin]}
        if len(found) < reachable:
            for line in sorted(lines, key=lambda line: (-len(lines[line]), abs(line - begin))):
                new = [hit for hit in lines[line] if hit[0] not in found]
                agreed = _steady(new, values) if new else None
                if agreed is not None:
                    values |= agreed
                    found |= {hit[0]: hit for hit in new}
        with_word = sum(0 in hit[2:2 + WINDOW] for hit in found.values())
        same = sum(0 not in hit[2:2 + WINDOW] and hit[2:2 + WINDOW] == hit[2 + WINDOW:] for hit in found.values())
        best = max(best, len(found) if 0 < worded <= 2 * with_word else with_word + same)
        if best == reachable:
            break
    return best


def _hits(rows: DataFrame, bench: DataFrame) -> DataFrame:
    """The windows of documents (``rows``) with those of the benchmark that may count for them.

    Windows of slots alone have one template, which every list of numbers is full
    of.  They are therefore not all paired: they must have the item's own values,
    or lie where a window with a word puts them.
    """
    has_word = F.array_contains("item_slots", F.lit(0).cast("long"))
    worded, bare = bench.where(has_word), bench.where(~has_word)
    by_word = rows.join(worded, ["window", "size"])
    same = rows.join(bare.withColumn("slots", F.col("item_slots")), ["window", "size", "slots"])
    lines = by_word.select("text_key", "item_id", (F.col("place") - F.col("item_place")).alias("line")).distinct()
    led = lines.join(bare, "item_id").withColumn("place", F.col("item_place") + F.col("line")).join(
        rows, ["text_key", "place", "window", "size"])
    return by_word.unionByName(same).unionByName(led.drop("line").where(F.col("slots") != F.col("item_slots")))


def find_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of documents and the benchmark items that they contain.

    An item is contained where 80 % of its template's windows of five words lie
    within a stretch of twice its length and its slots are filled consistently.
    Items of two to four words are contained where the same words follow each
    other; a single word, and null or empty texts, are contained nowhere.
    Returns text_key (a hash of the document's text), doc_id, item_id, windows
    (how many were found) and item_windows; a pair once, however often the row
    repeats.
    """
    bound_batches(docs.sparkSession)
    bench = store(benchmark_windows(items, item_id, item_text), "benchmark-windows")
    short = [row["size"] for row in bench.where(F.col("size") < WINDOW).select("size").distinct().collect()]
    shared = SparkSession.active().sparkContext.broadcast(make_sift(bench.select("window")))

    @F.pandas_udf(FOUND)
    def sifted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        templates = Templates()
        for texts in batches:
            yield _found(templates, texts, shared.value, short)

    read = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_key"),
                       sifted(F.col(text).cast("string")).alias("found"))
    hits = _hits(store(read.select("doc_id", "text_key", F.inline("found")).distinct(), "sifted-windows"), bench)
    # Stretches of twice the item's length, one beginning every length: any
    # occurrence lies whole in one of them.
    stretch = F.floor(F.col("place") / (F.col("item_windows") + WINDOW))
    spread = hits.withColumn("stretch", F.explode(F.array(stretch - 1, stretch)))
    key = ["text_key", "doc_id", "item_id", "item_windows", "stretch"]
    enough = F.count_distinct("item_place") * 100 >= PERCENT * F.col("item_windows")
    near = store(spread.groupBy(key).agg(enough.alias("enough")).where("enough").drop("enough"), "near-items")

    @F.arrow_udf("long")
    def aligned(found: pa.Array, worded: pa.Array) -> pa.Array:
        return pa.array([aligned_windows(hits.as_py(), n) for hits, n in zip(found, worded.to_pylist())], pa.int64())

    hit = F.concat(F.array("item_place", "place"), "item_slots", "slots")
    return (spread.join(near, key).groupBy(*key, "item_worded").agg(F.collect_set(hit).alias("found"))
            .withColumn("windows", aligned("found", "item_worded"))
            .where(F.col("windows") * 100 >= PERCENT * F.col("item_windows"))
            .groupBy("text_key", "doc_id", "item_id", "item_windows").agg(F.max("windows").alias("windows")))


def drop_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item, columns unchanged."""
    keyed = docs.select(F.struct("*").alias("document"), F.lit(0).alias("id"), F.col(text).alias("text"))
    leaks = store(find_leaks(keyed, items, "id", "text", item_id, item_text).select("text_key").distinct(), "leaks")
    return (docs.select(F.struct("*").alias("document"))
            .join(leaks, F.xxhash64(F.col("document")[text]) == F.col("text_key"), "left_anti").select("document.*"))
