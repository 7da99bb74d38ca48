"""Personal data in text: known forms, and identifiers found by bootstrapped contexts.

Column expressions alone; no Python code runs on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.llm.words import fresh
from roomcast.session import new_run_dir
from roomcast.sources.sinks import run_path, write_table

SPACE = r"\x20\x09-\x0D"
# Known forms in order of report.  Possessive repeats and the checks of the sign before keep
# the time for a long run of signs in proportion to its length; they find the same matches.
KNOWN = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # Runs of fewer digits are no cards, whole or in part.
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Texts without a match of these, which are quickly searched for, hold no such entity.
HINTS = {"email": "@", "ip": r"\.[0-9]+\.[0-9]", "card": KNOWN["card"], "phone": r"\+[0-9]"}
# What every known entity without white space holds.
MAYBE_KNOWN = r"@|[0-9]\.[0-9]|\+[0-9]|[0-9-]{14}"
UP_TO_255 = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

# Words that stand before known entities may be cues if at least SUPPORT entities follow them
# and make up at least SHARE of what follows; those trusted by at least CONFIDENCE are used.
SUPPORT, SHARE, CONFIDENCE, ROUNDS = 5, 0.25, 0.7, 3


def _luhn(digits: Column) -> Column:
    """Whether the digits, every second one from the right doubled, add up to a multiple of ten."""
    backwards = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), F.try_to_number(d, F.lit("9")).cast("int") + 1))
        .otherwise(F.try_to_number(d, F.lit("9")).cast("int")))
    return F.aggregate(backwards, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{UP_TO_255}(?:\.{UP_TO_255}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


NO_PLACES = "array_repeat(struct(0 AS start, 0 AS `order`, '' AS kind, 0 AS end, '' AS found), 0)"


def _places(text: Column, pattern: str | Column, kind: str, order: int) -> Column:
    """All matches as ``start, order, kind, end, found``, in characters.

    What lies between the matches gives their places: each starts where the gap before it ends.
    """
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    def add(done, pair):
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + F.length(pair["gap"])
        return F.concat(done, F.array(F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"),
                                               (start + F.length(pair["found"])).alias("end"), pair["found"].alias("found"))))
    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), found.alias("found")), lambda p: p["found"].isNotNull())
    return F.aggregate(pairs, F.expr(NO_PLACES), add)


def known_entities(text: Column) -> Column:
    """Emails, IP addresses, card and phone numbers, by start, then kind."""
    def of(kind, order):
        found = F.filter(_places(text, KNOWN[kind], kind, order), lambda p: _valid(kind, p["found"]))
        return F.when(text.rlike(HINTS[kind]), found).otherwise(F.expr(NO_PLACES))
    return F.array_sort(F.concat(*[of(kind, order) for order, kind in enumerate(KNOWN)]))


def _neighbours(texts: DataFrame, *keys: str) -> DataFrame:
    """``keys, cue, token``: each word of the lower-cased ``text``, and the one after it (null: none)."""
    words = texts.select(*keys, F.split("text", rf"[{SPACE}]+").alias("words"))
    pairs = F.arrays_zip(F.col("words").alias("cue"), F.slice("words", 2, F.size("words")).alias("token"))
    return words.select(*keys, F.explode(pairs).alias("pair")).select(*keys, "pair.*")


def _words_before(text: Column, entities: Column) -> Column:
    """The whole word before each entity, however long it is or far away (empty: none, or it holds an entity itself).

    It is looked for from the end of the entity before, so that no part of a text is searched twice.
    """
    def word(entity, i):
        since = F.when(i > 0, F.get(entities, i - 1)["end"]).otherwise(0)
        between = F.concat(F.when(since == 0, " ").otherwise(""), F.substring(text, since + 1, entity["start"] - since))
        return F.regexp_extract(between, rf"[{SPACE}]([^{SPACE}]++)[{SPACE}]++$", 1)
    return F.transform(entities, word)


def _broad(word: Column) -> Column:
    """A cue stands for all words that differ in their numbers alone; 0 is any number."""
    return F.regexp_replace(word, "[0-9]+", "0")


def trusted_cues(docs: DataFrame, run: str, text: str = "text") -> DataFrame:
    """``cue``: words after which identifiers stand, learnt from the known entities of all of ``docs``.

    Known entities are the first instances.  A cue is as good as the instances that
    follow it, and an instance, taken by its shape, as good as the cues before it;
    both are scored in turn.  Shapes that stand mostly after trusted cues then suggest
    further cues, which no known entity needs to follow, and these further shapes.
    Repeated rows count each time.  Tables are written to ``run``, so that joins know their sizes.
    """
    words = docs.select(F.lower(text).alias("text"))
    # As a column, the entities of a text are found once.
    found = words.select("text", known_entities(F.col("text")).alias("entities"))
    before = _words_before(F.col("text"), F.col("entities"))
    seeds = (found.select(F.explode(before).alias("cue")).where("cue != ''").groupBy(_broad(F.col("cue")).alias("cue"))
             .agg(F.count("*").alias("seeds")).where(F.col("seeds") >= SUPPORT))
    numbered = F.col("token").rlike("[0-9]")
    shape = F.regexp_replace(_broad(F.col("token")), r"\p{L}+", "a")
    after = write_table(_neighbours(words).groupBy(_broad(F.col("cue")).alias("cue"), F.when(numbered, shape).alias("shape"))
                        .agg(F.count("*").alias("n"), F.max(F.when(numbered & F.col("token").rlike(MAYBE_KNOWN),
                                                                   F.size(known_entities(F.col("token"))) > 0)).alias("seed")),
                        run_path(run, "after"))
    totals = write_table(after.where("cue != ''").groupBy("cue").agg(F.sum("n").alias("all"), F.sum(F.when(F.col("shape").isNotNull(), F.col("n"))).alias("ids"))
                         .where(F.col("ids") >= SHARE * F.col("all")), run_path(run, "totals"))
    pairs = write_table(after.where("shape IS NOT NULL").withColumn("seed", F.coalesce("seed", F.lit(False))), run_path(run, "pairs"))
    return _further_cues(pairs, totals, _first_cues(pairs, totals, seeds, run), run)


def _first_cues(pairs: DataFrame, totals: DataFrame, seeds: DataFrame, run: str) -> DataFrame:
    """``cue``: those that known entities follow, if what else follows them is as good."""
    # Known entities and unseen ones share a cue, so a cue may have some of both.
    good = seeds.join(totals, "cue").where(F.col("seeds") >= SHARE * F.col("all")).select("cue")
    near = write_table(pairs.join(good, "cue"), run_path(run, "near"))
    scored = near.withColumn("score", F.col("seed").cast("double"))
    for _ in range(ROUNDS):
        cues = scored.groupBy("cue").agg((F.sum(F.col("n") * F.col("score")) / F.sum("n")).alias("trust"))
        shapes = (near.join(cues, "cue").groupBy("shape")
                  .agg(F.when(F.max("seed"), 1.0).otherwise(F.sum(F.col("n") * F.col("trust")) / F.sum("n")).alias("score")))
        scored = near.join(shapes, "shape")
    return write_table(cues.where(F.col("trust") >= CONFIDENCE).select("cue"), run_path(run, "cues"))


def _further_cues(pairs: DataFrame, totals: DataFrame, cues: DataFrame, run: str) -> DataFrame:
    """``cues`` and those that their finds suggest.

    A shape counts if at least SHARE of all its instances follow trusted cues, and a
    word becomes a cue if such shapes make up at least CONFIDENCE of all that follows it.
    """
    for i in range(1, ROUNDS + 1):
        shapes = (pairs.join(cues.withColumn("trusted", F.lit(True)), "cue", "left").groupBy("shape")
                  .agg(F.sum("n").alias("all"), F.sum(F.when(F.col("trusted"), F.col("n"))).alias("trusted"))
                  .where(F.col("trusted") >= SHARE * F.col("all")).select("shape"))
        new = (pairs.join(shapes, "shape").groupBy("cue").agg(F.sum("n").alias("finds")).where(F.col("finds") >= SUPPORT)
               .join(totals, "cue").where(F.col("finds") >= CONFIDENCE * F.col("all")).select("cue"))
        cues = write_table(cues.union(new).distinct(), run_path(run, f"cues-{i}"))
    return cues


def learn_cues(docs: DataFrame, text: str = "text") -> list[str]:
    """The trusted cues of ``docs`` in order."""
    return sorted(r.cue for r in trusted_cues(docs, new_run_dir(docs.sparkSession, "cues"), text).collect())


def _cue_pattern(cues: Column) -> Column:
    """Any of ``cues``, white space, and a token with a digit in it."""
    # Lower-cased words hold no \E, so they can be quoted, but for their numbers.
    any_cue = F.array_join(F.transform(cues, lambda c: F.concat(
        F.lit(r"\Q"), F.replace(c, F.lit("0"), F.lit(r"\E[0-9]++\Q")), F.lit(r"\E"))), "|")
    return F.concat(F.lit(rf"(?iu)(?<![^{SPACE}])(?:"), any_cue, F.lit(rf")[{SPACE}]++(?=[^{SPACE}0-9]*+[0-9])[^{SPACE}]++"))


def find_personal_data(docs: DataFrame, text: str = "text", name: str = "entities") -> DataFrame:
    """``docs`` with an array of entities in each whole text (null: none), by start, then kind.

    start and end are in characters, end exclusive.  Besides the known forms there is kind id:
    identifiers that follow a cue learnt from these documents and overlap no known entity.
    """
    run = new_run_dir(docs.sparkSession, "personal-data")
    cues = trusted_cues(docs, run, text)
    known = fresh(docs, "known")
    same, cued = fresh(docs, "same"), fresh(docs, "cued")
    # Equal texts have the same cues, so a text's digest finds them again.
    digest = F.unhex(F.sha2(F.col(text), 256))
    texts = docs.select(digest.alias(same), F.lower(text).alias("text"))
    cues_of = write_table(_neighbours(texts, same).where(F.col("token").rlike("[0-9]")).withColumn("cue", _broad(F.col("cue"))).join(cues, "cue")
                          .groupBy(same).agg(F.collect_set("cue").alias(cued)), run_path(run, "cues_of_texts"))
    found = (docs.withColumn(known, known_entities(F.coalesce(F.col(text), F.lit("")))).withColumn(same, digest)
             .join(cues_of, same, "left"))
    places = F.transform(_places(F.col(text), _cue_pattern(F.col(cued)), "id", len(KNOWN)), lambda p: p.withField(
        "start", p["end"] - F.length(F.regexp_extract(p["found"], rf"([^{SPACE}]+)$", 1))))
    new = F.filter(places, lambda p: ~F.exists(known, lambda k: (k["start"] < p["end"]) & (p["start"] < k["end"])))
    every = F.when(F.col(cued).isNull(), F.col(known)).otherwise(F.array_sort(F.concat(known, new)))
    spans = F.transform(every, lambda p: F.struct(p["kind"].alias("kind"), p["start"].cast("long").alias("start"), p["end"].cast("long").alias("end")))
    return found.select(*docs.columns, spans.alias(name))
