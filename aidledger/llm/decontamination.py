"""Find benchmark questions in documents, also when their values were changed.

Texts become templates: numbers, units after a number, and names (capitalised
words other than those that often open a sentence) turn into typed placeholders.
A second template leaves names as they are and ignores letter case, for copies in
capitals, title case or small letters.  Windows of template words are hashed and
joined with those of the benchmark.  Where windows of one item line up in a
document, give or take a few words put in or left out, and cover enough of the
item, the names and units behind the placeholders are compared: a
re-parameterised copy gives each of them one new value throughout, a chance
resemblance does not.  Numbers may change one by one, as equal numbers can mean
different things.

Everything here is DataFrame operations; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidledger.llm.common import stored

# Placeholders are written with a letter that no text in use has, so they count as words.
NUMBER, UNIT, NAME = "ʘn", "ʘu", "ʘp"
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml cl l s ms min h hr hrs hour hours minute minutes second seconds day days week weeks "
    "month months year years meter meters metre metres kilometer kilometers kilometre kilometres gram grams kilogram kilograms "
    "liter liters litre litres mile miles inch inches foot feet pound pounds dollar dollars euro euros cent cents percent degrees"
)
# Words that open sentences in English, French, German and Spanish and are no names.
OPENERS = (
    "A An The This That These Those There Here It Its He His She Her They Their We Our You Your I My One Each Every All Some Both "
    "If When While After Before Since Until Because Although And But Or So Then Now Also Only In On At By For From To With Of Out Under Over "
    "How What Which Who Whose Where Why Is Are Was Were Do Does Did Can Could Will Would Should Has Have Had Let Find Given Suppose "
    "Le La Les Un Une Des Du De Il Elle Ils Elles On Ce Cette Ces Si Quand Comme Pour Dans En Et Mais Ou Que Qui Quel Quelle Combien "
    "Der Die Das Ein Eine Er Sie Es Wir Ihr Wenn Als Nach Vor Mit Von Zu Im Am Und Aber Oder Wie Was Wer Wo Wann Warum Jeder Jede "
    "El Los Las Una Unos Ella Ellos Cuando Con Por Para Del Al Y Pero O Como Cada Cuánto Cuántos Cuántas Qué Quién Cuál Dónde"
)
# Each word of a name is marked with this letter.
MARK = "ʘ"
NAME_WORD = rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{'|'.join(OPENERS.split())})(?!\p{{L}}))\p{{L}}++"
# Possessive groups: a repeated group that may give back recurses once per repeat.
NUMBER_PATTERN = r"\p{N}+(?:[.,:/]\p{N}+)*+"
# Benchmarks up to this many windows are broadcast; larger ones are joined by shuffle.
BROADCAST_WINDOWS = 1_000_000


def templates(text: Column, names: bool) -> tuple[Column, Column]:
    """Words of a text as written (lower case), and the same words with placeholders.

    With `names`, these get placeholders too, and a name of several words counts
    as one word in both lists, its parts marked and joined.  Without, letter case
    makes no difference.
    """
    units = "|".join(UNITS.split())
    # Digits stand apart, and placeholders are words too, so both lists cut alike.
    apart = F.regexp_replace(F.coalesce(text, F.lit("")), f"({NUMBER_PATTERN})", " $1 ")
    if names:
        typed = F.regexp_replace(apart, f"{NAME_WORD}(?:[ -]{NAME_WORD})*+", NAME)
        apart = F.regexp_replace(F.regexp_replace(apart, NAME_WORD, f"{MARK}$0"), rf"({MARK}\p{{L}}+)[ -](?={MARK})", "$1_")
    else:
        # In capitals, ß is written SS.
        typed = F.replace(F.lower(apart), F.lit("ß"), F.lit("ss"))
    typed = F.regexp_replace(F.regexp_replace(typed, NUMBER_PATTERN, NUMBER), rf"(?<={NUMBER} {{1,2}})(?:{units})\b", UNIT)
    plain = F.regexp_replace(apart, rf"(?<=\p{{N}})[.,:/](?=\p{{N}})", "_")
    cut = r"[^\p{L}\p{N}_]+"
    return F.array_remove(F.split(F.lower(plain), cut), ""), F.array_remove(F.split(F.lower(typed), cut), "")


def by_template(texts: DataFrame, *columns: str | Column) -> DataFrame:
    """Two rows for each text, by its template with and without names: `names`, the given columns, `plain` and `template`."""
    rows = []
    for names in (True, False):
        plain, template = templates(F.col("text"), names)
        rows.append(texts.withColumn("names", F.lit(names)).select("names", *columns, plain.alias("plain"), template.alias("template")))
    return rows[0].unionAll(rows[1])


def hashed_windows(texts: DataFrame, width: int) -> DataFrame:
    """One row for every run of `width` words of a text, with its place (from 0) and hash.

    Windows of templates with and without names (column `names`) differ in hash.
    The hash is made after the places are laid out, from single words: so it is
    compiled code, where a function over arrays would be interpreted.
    """
    last = F.size("words") - width
    placed = texts.withColumn("place", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))))
    return placed.withColumn("hash", F.xxhash64("names", *[F.get("words", F.col("place") + i) for i in range(width)]))


def benchmark_windows(items: DataFrame, width: int) -> DataFrame:
    """Windows of the benchmark of which at least a third of the words are not placeholders, and their number per item."""
    windows = hashed_windows(items.select("item", "names", F.col("item_template").alias("words")), width)
    fixed = F.size(F.filter(F.slice("words", F.col("place") + 1, width), lambda w: ~w.isin(NUMBER, UNIT, NAME)))
    known = windows.where(fixed * 3 >= width).select("item", F.col("place").alias("at"), "hash")
    return known.withColumn("windows", F.count("*").over(Window.partitionBy("item")))


def line_up(met: DataFrame, width: int) -> DataFrame:
    """Chains of met windows: one row per document text, item and stretch of the document.

    A word put in or left out moves all later windows by one, so windows whose
    shifts (place in the document less place in the item) follow each other
    within `width` words belong together.  Column `shifts` has the shift of each
    word of the item, null for words in no met window; where windows disagree,
    the shift that more of them share counts.
    """
    keys = ["doc_id", "text_hash", "item", "windows"]
    by_shift = Window.partitionBy(*keys).orderBy("shift")
    return (
        met.groupBy(*keys, (F.col("place") - F.col("at")).alias("shift"))
        .agg(F.collect_set("at").alias("at"))
        .withColumn("gap", (F.col("shift") - F.lag("shift").over(by_shift) > width).cast("int"))
        .withColumn("chain", F.coalesce(F.sum("gap").over(by_shift), F.lit(0)))
        .groupBy(*keys, "chain")
        .agg(F.collect_list(F.struct(F.size("at").alias("n"), "shift", "at")).alias("runs"))
        .withColumn("last", F.array_max(F.flatten("runs.at")) + width - 1)
        .withColumn("shifts", F.transform(F.sequence(F.lit(0), "last"), lambda i: shift_of("runs", i, width)))
        .drop("runs", "chain", "last")
    )


def shift_of(runs: str, word: Column, width: int) -> Column:
    """The shift of one word of an item: that of the largest run with a window over the word."""
    over = F.filter(runs, lambda r: F.exists(r["at"], lambda a: (a <= word) & (a > word - width)))
    return F.array_max(over)["shift"]


def word_place(words: str, at: Column) -> Column:
    """Place of a template word among the single words of its text, where a name of several words counts as several."""
    before = F.concat_ws(" ", F.slice(words, 1, at))
    return at + F.size(F.split(before, f"_{MARK}")) - 1


def consistent(pairs: str) -> Column:
    """Whether names are replaced one to one, and each unit by one other (in singular or plural, as its number demands)."""
    names = F.filter(pairs, lambda p: p["type"] == NAME)
    units = F.filter(pairs, lambda p: p["type"] == UNIT)
    units = F.array_distinct(F.transform(units, lambda p: F.struct(singular(p["old"]).alias("old"), singular(p["new"]).alias("new"))))
    one_new = [F.size(F.array_distinct(x["old"])) == F.size(x) for x in (names, units)]
    return one_new[0] & one_new[1] & (F.size(F.array_distinct(names["new"])) == F.size(names))


def singular(unit: Column) -> Column:
    """A unit without its plural ending; feet become foot."""
    return F.regexp_replace(F.regexp_replace(unit, "^feet$", "foot"), "(?<=..)(?:(?<=ch)es|s)$", "")


def find_leaks(documents: DataFrame, benchmark: DataFrame, width: int = 8, share: float = 0.5) -> DataFrame:
    """Benchmark items that documents contain: one row per document text and item.

    An item counts as contained if its windows of `width` template words that
    line up in the document cover as many words as a run of `share` of all its
    windows, and its names and units are replaced consistently.
    Words put in or left out between them do no harm.  Columns: doc_id,
    text_hash, item_id, first_word and last_word (place in the document, counted
    from 0), share (of the item's words, as covered), and changed_values (how
    many values differ from the item's).  Null and empty texts contain nothing,
    and items of fewer than `width` words are not searched for, as so little
    text is no evidence.  Repeated rows of a document or an item give one row.
    """
    wanted = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    items = stored(by_template(wanted, "item_id", F.xxhash64("item_id", "text", "names").alias("item")), "benchmark-items")
    items = items.withColumnsRenamed({"plain": "item_plain", "template": "item_template"})
    known = stored(benchmark_windows(items, width), "benchmark-windows")
    if known.count() <= BROADCAST_WINDOWS:
        known = F.broadcast(known)
    words = by_template(documents, "doc_id", F.xxhash64("text").alias("text_hash")).withColumnRenamed("template", "words")
    hashes = hashed_windows(words, width).select("doc_id", "text_hash", "place", "hash")
    covered = F.size(F.filter("shifts", lambda s: s.isNotNull()))
    lined_up = line_up(hashes.join(known, "hash"), width).withColumn("covered", covered)
    candidates = stored(lined_up.where(F.col("covered") >= share * F.col("windows") + width - 1), "benchmark-candidates")
    sources = documents.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"), "text")
    met = candidates.select("doc_id", "text_hash").distinct()
    own = sources.join(met, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_hash")), "left_semi").distinct()
    texts = by_template(own, "id", "key").select("id", "key", F.col("names").alias("doc_names"), F.col("plain").alias("doc_plain"))
    places = F.filter(F.transform("shifts", lambda s, i: i + s), lambda p: p.isNotNull())
    slots = F.filter(
        F.transform("shifts", lambda s, i: F.struct(i.alias("at"), (i + s).alias("place"))),
        lambda x: x["place"].isNotNull() & F.get("item_template", x["at"]).isin(NUMBER, UNIT, NAME),
    )
    pairs = F.array_distinct(
        F.transform(
            slots,
            lambda x: F.struct(
                F.get("item_template", x["at"]).alias("type"),
                F.get("item_plain", x["at"]).alias("old"),
                F.get("doc_plain", x["place"]).alias("new"),
            ),
        )
    )
    found = F.col("covered") / F.size("item_template")
    changed = F.size(F.filter("pairs", lambda p: p["old"] != p["new"]))
    return (
        candidates.join(items, "item")
        .join(texts, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_hash")) & (F.col("names") == F.col("doc_names")))
        .withColumn("pairs", pairs)
        .withColumn("judged", F.max("names").over(Window.partitionBy("doc_id", "text_hash", "item_id")))
        # Where names line up, their consistency decides, unless all words of the item are there.
        .where(consistent("pairs") & (F.col("names") | ~F.col("judged") | (found == 1)))
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(
            F.min(word_place("doc_plain", F.array_min(places))).alias("first_word"),
            F.max(word_place("doc_plain", F.array_max(places) + 1) - 1).alias("last_word"),
            F.max(found).alias("share"),
            # Of the copy that covers most of the item.
            F.min(F.struct(-found, changed.alias("changed")))["changed"].alias("changed_values"),
        )
    )


def remove_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item."""
    leaks = stored(find_leaks(documents, benchmark).select(F.col("doc_id").alias("leaked_id"), F.col("text_hash").alias("leaked_hash")).distinct(), "leaks")
    same = documents["doc_id"].eqNullSafe(F.col("leaked_id")) & (F.xxhash64(documents["text"]) == F.col("leaked_hash"))
    return documents.join(leaks, same, "left_anti")
