"""Benchmark questions in a corpus, also when their numbers, names or units were changed.

Texts become templates: a number, a name or the unit after a number turns into a placeholder of
its type. "1,250" is one number, and capitalised words in a row are one name. Windows of five
template words are matched between texts and questions. For each place where they line up, a word
of the question stands for one word of the text throughout, the one that most windows agree on.
Windows that hold another word for it do not count; all others do. Different words of the
question may stand for the same word, as new numbers can happen to be equal.

Every text is read twice, as written and in lower case. The second reading knows no names and
finds copies in any letter case. Windows of placeholders alone fit any list of numbers or names,
so they match only by their words, and count only for questions that have no other windows.

All of it is DataFrame expressions. A text or question of fewer words is one window; those
without words match nothing. Rows with equal texts are judged once. Null texts and empty tables
hold no leak; columns other than those named here are not read.

The search over all texts hashes each word once and combines the hashes of five words. It may let
too many texts through, never too few; the exact comparison reads only those.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WINDOW_WORDS = 5
#: Share of a question's windows that a text must hold.
LEAK_SHARE = 0.8
#: Up to so many different question windows are sent to every executor (8 bytes each);
#: beyond that Spark joins by a shuffle.
BROADCAST_WINDOWS = 2_000_000

UNITS = (
    "cm", "mm", "km", "kg", "mg", "ml", "lb", "ft", "mph", "kmh", "meters", "metres", "miles", "feet", "inches", "grams", "kilograms",
    "pounds", "liters", "litres", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "dollars", "euros", "cents", "percent", "degrees",
)


#: A number with its separators, a name of one or more words or initials, or another word.
#: Quantifiers are possessive, so that long runs need no stack.
_NAME_WORD = r"\p{Lu}[\p{L}\p{N}]*+"
WORDS = (
    r"[0-9][\p{L}\p{N}]*+(?:[.,][0-9][\p{L}\p{N}]*+)*+"
    rf"|{_NAME_WORD}(?:(?:[\s'’-]++|(?<=(?<![\p{{L}}\p{{N}}])\p{{Lu}})\.\s*+){_NAME_WORD})*+"
    r"|[\p{L}\p{N}]++"
)


def _readings(texts: DataFrame) -> DataFrame:
    """Two rows a text, as written and ``lowered``, with ``words``. The latter has
    "ss" for "ß", which upper case writes as "SS". Each array is a column of its own before a lambda
    reads it by position, so that it is made once a row."""
    kept = [c for c in texts.columns if c != "text"]
    readings = texts.select(*kept, F.posexplode(F.array("text", F.replace(F.lower("text"), F.lit("ß"), F.lit("ss")))).alias("lowered", "read"))
    return readings.select(*kept, "lowered", F.regexp_extract_all("read", F.lit(WORDS), F.lit(0)).alias("words")).where(F.size("words") > 0)


def _slots(placeholders: Sequence[object], other: Callable[[Column], Column]) -> Column:
    """Each of ``words`` as the placeholder of a number, name or unit, or as ``other`` gives it."""
    number, name, unit = map(F.lit, placeholders)

    def slot(word: Column, at: Column) -> Column:
        # digits sort before all letters; the reading in lower case has no names
        is_name = (F.col("lowered") == 0) & (F.lower(word) != word)
        is_unit = word.isin(*UNITS) & (F.get("words", at - 1) < ":")
        return F.when(word < ":", number).when(is_name, name).when(is_unit, unit).otherwise(other(word))

    return F.transform("words", slot)


def _templates(texts: DataFrame) -> DataFrame:
    """Readings with their ``template``; its placeholders sort before all letters, as digits do."""
    return _readings(texts).withColumn("template", _slots(("#number", "#name", "#unit"), lambda word: word))


def _search_keys(texts: DataFrame) -> DataFrame:
    """A row for each place of each reading: a hash (``key``) of the five template words from there on.

    The last hashes are exploded as they are made: for a column of them Spark would first filter
    on its size, and work out all the steps below once more for that.
    """

    def paired(one: str, two: str, ahead: int) -> Column:
        return F.zip_with(one, F.slice(two, F.lit(ahead + 1), F.size(two)), lambda a, b: F.xxhash64(a, b))

    hashed = _readings(texts).withColumn("one", _slots((1, 2, 3), lambda word: F.xxhash64(word)))
    kept = [c for c in texts.columns if c != "text"]
    return (hashed.withColumn("two", paired("one", "one", 1)).withColumn("four", paired("two", "two", 2))
            .select(*kept, "lowered", F.posexplode(paired("four", "one", 4)).alias("place", "key")))


def _starts() -> Column:
    return F.sequence(F.lit(1), F.greatest(F.size("template") - (WINDOW_WORDS - 1), F.lit(1)))


def _has_wording(start: Column) -> Column:
    return F.array_max(F.slice("template", start, WINDOW_WORDS)) >= ":"


def _said(start: Column) -> Column:
    return F.transform(F.slice("words", start, WINDOW_WORDS), F.lower)


def _window_hash(start: Column) -> Column:
    return F.xxhash64("lowered", F.when(_has_wording(start), F.slice("template", start, WINDOW_WORDS)).otherwise(_said(start)))


def _aligned(texts: DataFrame) -> DataFrame:
    """A row for each window of each reading: its hash, start, words and whether it has wording."""
    window = F.transform(
        _starts(),
        lambda at: F.struct(at.alias("at"), _window_hash(at).alias("window"), _said(at).alias("said"), _has_wording(at).alias("worded")),
    )
    kept = [c for c in texts.columns if c != "text"]
    return _templates(texts).select(*kept, "lowered", F.explode(window).alias("w")).select(*kept, "lowered", "w.*")


def _telling(questions: DataFrame) -> DataFrame:
    """The windows that count for each question: those with wording, or all if none has any."""
    any_worded = F.max("worded").over(Window.partitionBy("item_id", "lowered"))
    return questions.withColumn("any_worded", any_worded).where(F.col("worded") == F.col("any_worded")).drop("worded", "any_worded")


def with_text_key(docs: DataFrame) -> DataFrame:
    """Adds ``text_key``, equal for rows of equal text."""
    return docs.withColumn("text_key", F.struct(F.xxhash64("text"), F.length("text")))


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Texts that hold a question: (text_key, item_id, share), one row for each pair.

    ``benchmark`` has item_id and text. ``share`` is the part of the question's windows found.
    """
    questions = _telling(_aligned(benchmark.select("item_id", "text").dropna().distinct())).checkpoint()
    asked = _search_keys(benchmark.select("item_id", "text").dropna().distinct()).withColumn("at", F.col("place") + 1)
    wanted = asked.join(questions, ["item_id", "lowered", "at"], "left_semi").select("key").distinct()
    if wanted.count() <= BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)
    texts = with_text_key(docs.select("text").dropna())
    suspects = _search_keys(texts).select("text_key", "key").join(wanted, "key", "left_semi").select("text_key").distinct()
    suspected = _aligned(texts.join(suspects, "text_key", "left_semi").dropDuplicates(["text_key"])).drop("lowered", "worded")

    lined_up = suspected.join(questions.withColumnsRenamed({"at": "asked_at", "said": "asked"}), "window")
    place = ["text_key", "item_id", "lowered", "shift"]
    pairs = lined_up.select("text_key", "item_id", "lowered", (F.col("at") - F.col("asked_at")).alias("shift"), "asked_at", F.explode(F.arrays_zip("asked", "said")).alias("pair"))
    # text_key and item_id decide the partition, so the groupings below need no further shuffle
    spread = pairs.repartition("text_key", "item_id")
    windows = F.collect_set("asked_at").alias("windows")
    meanings = spread.groupBy(*place, F.col("pair.asked").alias("asked"), F.col("pair.said").alias("said")).agg(windows)
    ranked = F.sort_array(F.collect_list(F.struct(F.size("windows").alias("n"), "said", "windows")), asc=False)
    words = meanings.groupBy(*place, "asked").agg(ranked.alias("ranked")).select(
        *place, F.flatten("ranked.windows").alias("found"), F.flatten(F.slice("ranked.windows", 2, F.size("ranked"))).alias("astray")
    )
    places = words.groupBy(*place).agg(
        F.array_except(F.flatten(F.collect_list("found")), F.flatten(F.collect_list("astray"))).alias("found")
    )
    sizes = questions.groupBy("item_id", "lowered").agg(F.countDistinct("at").alias("windows"))
    held = places.groupBy("text_key", "item_id", "lowered").agg(F.size(F.array_distinct(F.flatten(F.collect_set("found")))).alias("held"))
    share = F.max(F.col("held") / F.col("windows"))
    return held.join(sizes, ["item_id", "lowered"]).groupBy("text_key", "item_id").agg(share.alias("share")).where(F.col("share") >= LEAK_SHARE)


def leaked_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark question, with the question and the share of it found."""
    return with_text_key(docs.select("doc_id", "text")).join(leaks(docs, benchmark), "text_key").select("doc_id", "item_id", "share")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark question, unchanged."""
    found = leaks(docs, benchmark).select("text_key").distinct()
    keyed = with_text_key(docs.select(F.struct("*").alias("row"), "text"))
    return keyed.join(found, "text_key", "left_anti").select("row.*")


def run_leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a question of the benchmark table."""
    return leaked_documents(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")))
