"""Quality rules: how far a text's letters and common words stray from its language."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters between words, as the classes of Java's patterns write them.
SPACE = r"[\x20\x09-\x0D]"

# Shares of non-space characters in ordinary prose: lower-case ASCII letters,
# capitals, digits, punctuation, symbols, letters outside ASCII.
CHARACTER_SHARES = {
    "en": (0.940, 0.022, 0.006, 0.030, 0.001, 0.001),
    "de": (0.895, 0.030, 0.006, 0.030, 0.001, 0.038),
    "fr": (0.860, 0.020, 0.006, 0.034, 0.001, 0.079),
    "es": (0.880, 0.020, 0.006, 0.032, 0.001, 0.061),
}

# The most common words of each language, with their share of all words in thousandths.
COMMON_WORDS = {
    "en": {"the": 57, "of": 32, "and": 24, "to": 21, "a": 17, "in": 15, "is": 10, "that": 10, "it": 9, "for": 8},
    "de": {"der": 45, "die": 33, "und": 24, "in": 18, "den": 13, "von": 12, "zu": 11, "das": 10, "mit": 9, "sich": 7},
    "fr": {"de": 52, "la": 31, "le": 22, "et": 19, "les": 16, "des": 13, "en": 11, "un": 10, "du": 9, "une": 8},
    "es": {"de": 55, "la": 33, "que": 25, "el": 21, "en": 19, "y": 17, "los": 12, "se": 9, "del": 9, "las": 8},
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _divergence(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms over the same bins."""
    def part(a: Column, mean: Column) -> Column:
        return F.when(a > 0, a * F.log2(a / mean)).otherwise(0.0)

    terms = F.zip_with(shares, F.array(*map(F.lit, reference)),
                       lambda p, q: part(p, (p + q) / 2) + part(q, (p + q) / 2))
    total = F.aggregate(terms, F.lit(0.0), lambda total, x: total + x) / 2
    return F.sqrt(F.when(total < 0, 0.0).otherwise(total))


def _repeated_words(df: DataFrame, width: int) -> DataFrame:
    """Add ``n_repeat_words``: words inside runs of ``width`` words that occur more than once.

    Runs are compared by a 64-bit hash, built by doubling from word hashes.
    """
    hashes = F.transform("words", lambda word: F.xxhash64(word))
    df = df.withColumn("runs", F.when(F.size("words") > width, hashes))
    span = 1
    while span < width:
        if 2 * span == width:  # without a repeated half there is no repeated run
            df = df.withColumn("runs", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.col("runs")))
        step = min(span, width - span)
        left = F.slice("runs", 1, F.size("runs") - step)
        df = df.withColumn("runs", F.zip_with(left, F.slice("runs", step + 1, F.size("runs") - step),
                                              lambda a, b: F.xxhash64(a, b)))
        span += step
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    # Only texts with a repeated run are sorted: equal runs then stand side by side.
    df = df.withColumn("runs", F.when(repeats, F.sort_array(F.transform("runs", lambda run, at: F.struct(run.alias("run"), at.alias("at"))))))
    runs = F.col("runs")
    equal = F.filter(runs, lambda x, i: F.coalesce(F.get(runs, i - 1)["run"] == x["run"], F.lit(False))
                     | F.coalesce(F.get(runs, i + 1)["run"] == x["run"], F.lit(False)))
    df = df.withColumn("runs", F.sort_array(F.transform(equal, lambda x: x["at"])))
    covered = F.zip_with("runs", F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))),
                         lambda at, after: F.least(F.lit(width), F.coalesce(after - at, F.lit(width))))
    total = F.aggregate(covered, F.lit(0), lambda total, x: total + x)
    return df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("runs")


def judge_texts(docs: DataFrame, text_col: str = "text", max_character_distance: float = 0.22,
                max_word_distance: float = 0.29, min_characters: int = 300, min_words: int = 150) -> DataFrame:
    """Measure every whole text and say whether it reads like prose.

    Returns the column ``row`` (the document as it was), ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (lines that repeat an earlier one), ``n_repeat_words`` (words inside
    repeated runs of 8 words), ``base_failed`` (fewer than 20 words, or over
    30 % of words repeated), ``character_distance`` and ``word_distance``
    (Jensen-Shannon distance of the text's character classes and common words
    from the closest language), and ``kept``.

    Texts of fewer than ``min_characters`` or ``min_words`` are not held
    against the matching histogram, as a few words fill it too thinly; their
    distance is NULL.  So is that of texts with mostly letters outside ASCII,
    as all references are of languages in Latin script (English, German,
    French, Spanish).  Long texts in other languages of that script stray from
    all of them; raise ``max_word_distance`` to keep such texts.  A NULL or empty text has no words and fails.  Each row
    is judged alone, so repeated rows get the same verdict and an empty table
    gives none.  Only built-in functions run; nothing is shuffled.
    """
    df = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"),
                     F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    df = df.withColumn("words", F.array_remove(F.split("text", SPACE + "+"), ""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    df = df.withColumn("lines", F.when(F.instr("text", "\n") > 0, lines))
    df = df.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_dup_lines": F.coalesce(F.size("lines") - F.size(F.array_distinct("lines")), F.lit(0)).cast("long"),
        # Most characters are small letters; the other classes are counted in what is left.
        "rest": F.regexp_replace("text", r"[a-z\x20\x09-\x0D]+", ""),
    })
    df = df.withColumns({
        "n_symbols": F.regexp_count("rest", F.lit("[#*$%&|<>]")).cast("long"),
        "capitals": F.regexp_count("rest", F.lit("[A-Z]")),
        "digits": F.regexp_count("rest", F.lit("[0-9]")),
        "others": F.regexp_count("rest", F.lit(r"[^\x00-\x7F]")),
        "rest": F.length("rest"),
    })
    every_word = sorted({word for words in COMMON_WORDS.values() for word in words})
    spellings = sorted({form for word in every_word for form in (word, word.capitalize(), word.upper())})
    df = df.withColumn("common", F.filter("words", lambda word: word.isin(spellings)))
    df = df.withColumn("common", F.transform("common", lambda word: F.lower(word)))
    df = _repeated_words(df.drop("lines"), 8)

    size = F.greatest(F.col("word_chars"), F.lit(1))
    counted = [F.col("capitals"), F.col("digits"),
               F.col("rest") - F.col("capitals") - F.col("digits") - F.col("n_symbols") - F.col("others"),
               F.col("n_symbols"), F.col("others")]
    letters = F.col("word_chars") - F.col("rest")
    df = df.withColumn("character_shares", F.array(*[count / size for count in (letters, *counted)]))
    found = F.transform(F.array(*map(F.lit, every_word)),
                        lambda word: (F.size("common") - F.size(F.array_remove("common", word))) / F.greatest("n_words", F.lit(1)))
    rest = 1 - F.size("common") / F.greatest("n_words", F.lit(1))
    latin = 2 * F.col("others") < size
    df = df.withColumn("word_shares", F.when((F.col("n_words") >= min_words) & latin, F.concat(found, F.array(rest))))

    def word_reference(language: str) -> list[float]:
        shares = [COMMON_WORDS[language].get(word, 0) / 1000 for word in every_word]
        return [*shares, 1 - sum(shares)]

    df = df.withColumns({
        "character_distance": F.when((F.col("word_chars") >= min_characters) & latin, F.least(
            *[_divergence(F.col("character_shares"), list(shares)) for shares in CHARACTER_SHARES.values()])),
        "word_distance": F.least(*[_divergence(F.col("word_shares"), word_reference(name)) for name in COMMON_WORDS]),
        "base_failed": (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
    })
    strays = (F.coalesce(F.col("character_distance") > max_character_distance, F.lit(False))
              | F.coalesce(F.col("word_distance") > max_word_distance, F.lit(False)))
    # Always true, but tied to the task: a filter on the verdict then stays above the
    # measures, where it would otherwise take a copy of each for every use of it.
    here = F.spark_partition_id() >= 0
    return df.select("row", *MEASURES, "base_failed", "character_distance", "word_distance",
                     (~F.col("base_failed") & ~strays & here).alias("kept"))
