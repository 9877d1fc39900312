"""Benchmark questions in a corpus, also with other numbers, names or units.

Texts are reduced to templates: numbers, the units after them and capitalised
words become typed placeholders.  A second, folded template is lower-cased first and
keeps names as words; it finds copies in other letter case.  Windows of ``WIDTH`` template words are hashed and joined
with those of the benchmark.  A first pass over the corpus finds the documents that
share a window; only these are then compared in full.  Items too short for a window
are looked for by their exact words.  In scripts without spaces each character is a word.

A match of templates alone may be chance.  The values behind the placeholders tell:
in a copied or re-parameterised question each value of the benchmark is replaced
by the same value throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.config import work_dir

WIDTH = 6
#: Words of a question that must be found in a document, or all of a shorter one.
LEAST_WORDS = 13
#: Items of fewer words are part of ordinary sentences; they count where they are a document's whole text.
LEAST_PHRASE = 3
#: Window hashes of the benchmark that may be broadcast (16 bytes each); beyond them Spark shuffles both sides.
BROADCAST_WINDOWS = 1_000_000

PUNCTUATION = "!\"#$&'()*+-/:;<=>?@[\\]^_`{|}~.,%\t\r\n"
UNITS = r"(?<=[0-9] )(?:mm|cm|m|km|mg|g|kg|t|ml|cl|l|s|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?|miles?|feet|inch(?:es)?|pounds?|dollars?|euros?|cents?|percent|degrees?|meters?|kilometers?|grams?|kilograms?|liters?|watts?|volts?)\b"
NUMBER, NAME = r"[0-9]\S*", r"\p{Lu}\S*"
#: Characters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}])"


def _plain(text: Column) -> Column:
    ascii_only = F.octet_length(text) == F.char_length(text)
    text = F.when(ascii_only, text).otherwise(F.regexp_replace(text, UNSPACED, " $1 "))
    return F.translate(text, PUNCTUATION, " " * len(PUNCTUATION))


def _template(text: Column, value: str = "", folded: bool = False) -> Column:
    """The words of a text's template; with ``:$0`` as ``value``, each placeholder is followed by what it stands for."""
    text = F.lower(text) if folded else text
    for pattern, placeholder in ((UNITS, "#u"), (NUMBER, "#n"), (NAME, "#p"))[: 2 if folded else 3]:
        text = F.regexp_replace(text, pattern, placeholder + value)
    return _words(text)


def _words(text: Column) -> Column:
    return F.split(F.trim(F.lower(text)), " +")


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda x: F.xxhash64(x))


def _window(words: str, at: Column, width: int = WIDTH) -> Column:
    """The hash of a window from place ``at`` (from 0) on; ``words`` names a column of word hashes."""
    return F.xxhash64(*[F.get(words, at + i) for i in range(width)])


def _folded_window(words: str, exact: str, at: Column) -> Column:
    """A window of the folded template, or of the exact words where placeholders are more than half of it."""
    placeholders = [F.get(words, at + i).isin(F.xxhash64(F.lit("#n")), F.xxhash64(F.lit("#u"))).cast("int") for i in range(WIDTH)]
    return F.when(sum(placeholders[1:], placeholders[0]) > WIDTH // 2, _window(exact, at)).otherwise(_window(words, at))


def _windows(texts: DataFrame, key: str) -> DataFrame:
    """Every window of some texts: its template, hash and place, and its words with the values behind placeholders."""
    plain = _plain(F.col("text"))
    kinds = [F.struct(F.lit(x).alias("folded"), _template(plain, ":$0", x).alias("valued")) for x in (False, True)]
    texts = texts.select(key, F.explode(F.array(*kinds)).alias("kind")).select(key, "kind.*").where(F.size("valued") >= WIDTH)
    texts = texts.withColumn("words", F.transform("valued", lambda x: F.substring_index(x, ":", 1)))
    texts = texts.withColumn("exact", F.transform("valued", lambda x: F.regexp_replace(x, "#[nu]:", "")))
    texts = texts.select(key, "folded", "valued", _hashes(F.col("words")).alias("words"), _hashes(F.col("exact")).alias("exact"))
    at = F.col("at")
    hashed = F.when(F.col("folded"), _folded_window("words", "exact", at)).otherwise(_window("words", at))
    places = texts.withColumn("at", F.explode(F.sequence(F.lit(0), F.size("valued") - WIDTH)))
    return places.select(key, "folded", "at", hashed.alias("hash"), F.slice("valued", at + 1, WIDTH).alias("valued"))


def _short_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """Documents that hold an item of fewer than ``WIDTH`` words, by its exact words; None if there is no such item."""
    numbered = lambda texts, key: texts.select(key, _words(_plain(F.col("text"))).alias("words")).where("words[0] != ''")
    items = numbered(benchmark, "item_id").where(F.size("words") < WIDTH)
    items = items.select("item_id", F.size("words").alias("length"), _hashes(F.col("words")).alias("words"))
    lengths = sorted(x.length for x in items.select("length").distinct().collect())
    if not lengths:
        return None
    whole = lambda at: F.coalesce(*[F.when(F.col("length") == n, _window("words", at, n)) for n in lengths])
    items = items.select("item_id", "length", whole(F.lit(0)).alias("hash")).distinct()
    docs = numbered(docs, "doc_id").select("doc_id", _hashes(F.col("words")).alias("words"))
    docs = docs.withColumn("at", F.explode(F.sequence(F.lit(0), F.size("words") - 1)))
    docs = docs.withColumn("length", F.explode(F.array(*map(F.lit, lengths)))).where("at + length <= size(words)")
    docs = docs.where((F.col("length") >= LEAST_PHRASE) | (F.col("length") == F.size("words")))
    found = docs.select("doc_id", "length", whole(F.col("at")).alias("hash")).join(items, ["length", "hash"])
    length = F.col("length").cast("long")
    return found.select("doc_id", "item_id", length.alias("n_words"), length.alias("item_words"), F.lit(True).alias("verbatim")).distinct()


def _covered(places: Column) -> Column:
    """The number of words under the windows at some lists of places."""
    return F.size(F.array_distinct(F.flatten(F.transform(F.flatten(places), lambda i: F.sequence(i, i + WIDTH - 1))))).cast("long")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it holds.

    ``doc_id``, ``item_id``, ``n_words`` of the item found in the document,
    ``item_words``, and ``verbatim``: whether all values are the benchmark's own.
    An item counts as found from ``LEAST_WORDS`` words on, or whole if it is
    shorter; with other names, up to its last window that is not mostly placeholders.
    Items of fewer than ``WIDTH`` words are found by their exact words, in any letter
    case; those of fewer than ``LEAST_PHRASE`` only as a document's whole text.  Rows
    with a NULL id or text have no leaks; repeated rows change nothing.
    """
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    benchmark = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    items = _windows(benchmark, "item_id")
    items = items.where(F.col("folded") | (F.size(F.filter("valued", lambda x: x.startswith("#"))) <= WIDTH // 2))
    items = items.select("item_id", "folded", "hash", F.col("at").alias("item_at"), F.col("valued").alias("item_valued"))
    hashes = items.select("hash").distinct()
    hashes = F.broadcast(hashes) if hashes.count() <= BROADCAST_WINDOWS else hashes

    plain, at = F.col("plain"), F.col("at")
    texts = docs.select("doc_id", F.explode(F.array(_plain(F.col("text")))).alias("plain"))  # a step of its own, made once for all templates
    templates = {"words": _template(plain), "folded": _template(plain, folded=True), "exact": _words(plain)}
    words = texts.select("doc_id", *[_hashes(x).alias(name) for name, x in templates.items()])
    # Without an outer explode, the optimizer filters by the templates first and so makes them twice.
    places = F.when(F.size("words") >= WIDTH, F.sequence(F.lit(0), F.size("words") - WIDTH))
    places = words.withColumn("at", F.explode_outer(places))
    hashed = places.select("doc_id", F.explode(F.array(_window("words", at), _folded_window("folded", "exact", at))).alias("hash"))
    store = work_dir(docs.sparkSession, "decontamination")
    hashed.join(hashes, "hash", "left_semi").select("doc_id").distinct().write.parquet(store)
    suspects = docs.sparkSession.read.schema(docs.select("doc_id").schema).parquet(store)  # its size decides how it is joined

    found = _windows(docs.join(suspects, "doc_id").distinct(), "doc_id").join(items, ["hash", "folded"])
    slots = F.filter(F.arrays_zip("item_valued", "valued"), lambda x: x["valued"].startswith("#"))
    pairs = F.explode_outer(slots).alias("pair")
    runs = found.select("doc_id", "item_id", "folded", (F.col("at") - F.col("item_at")).alias("shift"), "item_at", pairs)
    runs = runs.groupBy("doc_id", "item_id", "folded", "shift").agg(
        F.collect_set("item_at").alias("places"),
        F.count_distinct("pair").alias("pairs"),
        F.count_distinct("pair.item_valued").alias("theirs"),
        F.count_distinct("pair.valued").alias("own"),
        F.coalesce(F.bool_and(F.col("pair.item_valued") == F.col("pair.valued")), F.lit(True)).alias("verbatim"),
    )
    # One value in five may break the rule, for slips within a copy.
    steady = runs.where("5 * (2 * pairs - theirs - own) <= 2 * pairs")
    last = F.when(~F.col("folded"), F.col("item_at"))
    totals = items.groupBy("item_id").agg((F.max("item_at") + WIDTH).alias("item_words"), (F.max(last) + WIDTH).alias("template_words"))
    leaks = steady.groupBy("doc_id", "item_id").agg(
        _covered(F.collect_list("places")).alias("n_words"),
        _covered(F.collect_list(F.when(~F.col("folded"), F.col("places")))).alias("n_template"),
        F.bool_and("verbatim").alias("verbatim"),
    )
    enough = (F.col("n_words") >= F.least(F.lit(LEAST_WORDS), "item_words")) | (F.col("n_template") >= F.least(F.lit(LEAST_WORDS), "template_words"))
    leaks = leaks.join(totals, "item_id").where(enough)
    leaks = leaks.select("doc_id", "item_id", "n_words", F.col("item_words").cast("long"), "verbatim")
    short = _short_leaks(docs, benchmark)
    return leaks if short is None else leaks.union(short)


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows with a NULL id or text stay."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
