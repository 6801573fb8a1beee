"""Spelling variants: words that differ by one inserted, deleted or replaced character.

Every word, closed by a terminator, is turned round through all its rotations.
In the rotation that begins right after an edited character, that character
comes last. So all words that differ only in it share the rotation up to its
last character, and the word without it has exactly that shared part as one of
its own rotations. Sorted by this part, variants stand together, and each small
group tells its members how many variants they have and which is the most used.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlens.llm.storage import stored

#: Closes a word; no word may hold it.
TERMINATOR = "\0"


def document_words(docs: DataFrame, shortest: int = 1, text_column: str = "text") -> DataFrame:
    """Each run of at least ``shortest`` Latin letters, as column ``word`` beside the other columns.

    Letters are A-Z, which are lower-cased, a-z and U+00C0 to U+00FF as they
    are. Null texts have no words. An input column ``word`` is replaced.
    """
    runs = F.regexp_extract_all(text_column, F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{shortest},}}"), F.lit(0))
    others = [c for c in docs.columns if c.lower() not in (text_column.lower(), "word")]
    found = docs.select(*others, F.explode(runs).alias("word"))
    return found.withColumn("word", F.translate("word", ascii_uppercase, ascii_lowercase))


def _parts(word: Column) -> Column:
    """What each rotation of ``word`` shares with variants: (part, edited, counts).

    ``edited`` parts lack their rotation's last character. Removing any one of
    several equal neighbours gives the same word, so only the first ``counts``.
    """

    def rotation(cut: Column) -> Column:
        return F.concat(F.substring(word, cut + 1, F.length(word)), F.lit(TERMINATOR), F.substring(word, F.lit(1), cut))

    def without_last(cut: Column) -> Column:
        part = F.concat(
            F.substring(word, cut + 1, F.length(word)), F.lit(TERMINATOR), F.substring(word, F.lit(1), cut - 1)
        )
        new = (cut == 1) | (F.substring(word, cut, F.lit(1)) != F.substring(word, cut - 1, F.lit(1)))
        return F.struct(part.alias("part"), F.lit(True).alias("edited"), new.alias("counts"))

    whole = F.transform(
        F.sequence(F.lit(0), F.length(word)),
        lambda cut: F.struct(rotation(cut).alias("part"), F.lit(False).alias("edited"), F.lit(False).alias("counts")),
    )
    return F.concat(whole, F.transform(F.sequence(F.lit(1), F.length(word)), without_last))


def _neighbours(words: DataFrame) -> DataFrame:
    """(word, n_near, best) of each word with variants; ``best`` is (-n, word) of the most used one."""
    rotations = words.select("word", "n", F.explode(_parts(F.col("word"))).alias("at"))
    # One member for each letter that can stand in the gap, and the word without any.
    members = (
        rotations.groupBy(F.col("at.part").alias("part"))
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("low"), "word", "at.edited", "at.counts"))).alias("all"))
        .where(F.size("all") > 1)
        .select(
            "all",
            F.filter("all", lambda m: m["edited"]).alias("edited"),
            F.filter("all", lambda m: m["counts"]).alias("longer"),
            F.filter("all", lambda m: ~m["edited"]).alias("shorter"),
        )
    )

    def used(group: str, place: int | Column) -> Column:
        member = F.get(group, F.lit(place) if isinstance(place, int) else place)
        return F.when(member.isNotNull(), F.struct(member["low"].alias("low"), member["word"].alias("word")))

    def seen_from(m: Column) -> Column:
        other = used("edited", F.when(F.get("edited", F.lit(0))["word"] == m["word"], 1).otherwise(0))
        near = F.when(m["edited"], F.size("edited") - 1 + F.when(m["counts"], F.size("shorter")).otherwise(0))
        best = F.when(m["edited"], F.least(other, F.when(m["counts"], used("shorter", 0)))).otherwise(used("longer", 0))
        return F.struct(m["word"].alias("word"), near.alias("near"), best.alias("best"))

    seen = members.select(F.explode(F.transform("all", seen_from)).alias("m"), F.size("longer").alias("longer"))
    return (
        seen.select("m.word", F.coalesce("m.near", "longer").alias("near"), "m.best")
        .where("near > 0")
        .groupBy("word")
        .agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): each form followed to the last, twice as far with every pass."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(
            roots.join(further, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            ),
            "word-roots",
        )
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(words: DataFrame, shortest: int = 6, fewest: int = 5, times: int = 5) -> DataFrame:
    """Variants among the words of a corpus: (word, form, root, n, n_near, form_n), one row per distinct word.

    ``words`` has one row per occurrence, in column ``word``. Words of fewer than
    ``shortest`` characters or ``fewest`` occurrences are left out, nulls too;
    other columns are ignored. ``n_near`` counts the words one edit away. The
    most used of them (of several, the first in code-point order) is the word's
    ``form`` if it is used at least ``times`` as often. ``root`` is the last form
    that this leads to, or the word itself. No words give no rows.

    The words of a group differ in one character, so the alphabet bounds it.
    """
    counted = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    counted = stored(counted.where(F.col("n") >= fewest), "word-counts")
    near = counted.join(_neighbours(counted), "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.low") >= times * F.col("n"), F.col("best")).alias("best"),
    )
    near = stored(near.select("word", "n", "n_near", F.col("best.word").alias("form"), (-F.col("best.low")).alias("form_n")), "word-forms")
    found = near.join(_roots(near.where("form IS NOT NULL")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
