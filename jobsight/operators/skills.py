"""Skill extraction from posting descriptions.

Descriptions are cut into sentences and tokens with column expressions.
A sentence is *gated* in when one of its tokens has a word vector close to
a seed word (trigger) or when it opens with a verb (task).  Dictionary
phrases are matched against the token n-grams of gated sentences with a
broadcast equi-join, noise rules drop unreliable names, and the survivors
become sorted hard and soft skill lists per description.

The word lexicon stands in for a tagger and word vectors, and the skill
dictionary is an input table, so results follow these stated rules rather
than any particular NLP model.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsight.functions.text import WS, md5_hex, strip_ws
from jobsight.operators.language import doc_languages
from jobsight.session import save_table, task_slots
from jobsight.sources.schemas import RAW_FIELDS

# Seed words whose vectors define trigger sentences.
SEED_WORDS = ["proficient", "experience", "skills", "required", "knowledge", "expertise",
              "purpose", "ability", "qualifications", "role", "responsible", "duties",
              "looking", "seeking", "task", "candidate"]
TRIGGER_SIMILARITY = 0.75

# Skill names dropped outright (compared lower-cased and stripped).
SKILL_BLACKLIST = ["e (programming language)", "library for www in perl",
                   "component object model (com)", "hostile work environment", "sage safe x3",
                   "inquiry", "workflows", "flooring", "target 3001!"]
# One-letter names kept only when the description shows one of these contexts.
CONTEXT_RULES = {
    "r": ["r programming", "rstudio"],
    "c": ["c programming", "embedded c", "c++"],
}
# Names of at most this many characters are dropped unless a context rule keeps them.
SHORT_NAME_MAX = 2

# Characters stripped from both ends of a token.
TOKEN_EDGE = ".,;:!?()\"'"

# Common words left out of partial phrase matching.
PARTIAL_STOP_WORDS = ["a", "an", "and", "as", "at", "by", "for", "in", "of", "on", "or",
                      "the", "to", "with"]

# Lookups larger than this are joined instead of being inlined into the plan.
MAX_INLINE_WORDS = 100_000


def documents(postings: DataFrame) -> DataFrame:
    """Distinct non-NULL descriptions keyed by their MD5 (``doc``)."""
    keyed = (postings.where(F.col("job_description").isNotNull())
             .select(md5_hex(F.col("job_description")).alias("doc"), "job_description"))
    # Deduplicate first (combined map-side), then deal only distinct texts.  A text makes hundreds of rows of words
    # and skills, so tasks are small; with as many as the shuffle before has, Spark would keep its few large ones.
    return keyed.dropDuplicates(["doc"]).repartition(2 * task_slots(postings.sparkSession), "doc")


def sentence_split(text: Column) -> Column:
    """Pieces cut at newlines and after '.', '!' or '?' followed by whitespace."""
    pieces = F.split(text, f"(?U)\\n|(?<=[.!?])(?={WS})")
    return F.filter(F.transform(pieces, lambda p: strip_ws(p)), lambda p: p != F.lit(""))


def tokenize(sentence: Column) -> Column:
    """Lower-case words with edge punctuation stripped; empty tokens dropped."""
    edge = "[" + "".join("\\" + c for c in TOKEN_EDGE) + "]"
    words = F.split(F.lower(sentence), f"(?U){WS}+")
    stripped = F.transform(words, lambda w: F.regexp_replace(w, f"^{edge}+|{edge}+$", ""))
    return F.filter(stripped, lambda w: w != F.lit(""))


def split_sentences(docs: DataFrame) -> DataFrame:
    """(doc, sent_pos, sentence, tokens) for every sentence of every document."""
    return (docs.select("doc", F.posexplode(sentence_split(F.col("job_description")))
                        .alias("_p", "sentence"))
            .select("doc", (F.col("_p") + 1).cast("int").alias("sent_pos"), "sentence",
                    tokenize(F.col("sentence")).alias("tokens")))


def _cosine(a: Column, b: Column) -> Column:
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, v: s + v)
    na = F.sqrt(F.aggregate(a, F.lit(0.0), lambda s, v: s + v * v))
    nb = F.sqrt(F.aggregate(b, F.lit(0.0), lambda s, v: s + v * v))
    # A zero vector points nowhere, and one with a NaN is like no other.
    return F.nanvl(F.try_divide(dot, na * nb), F.lit(-2.0))


def _trigger_condition(lexicon: DataFrame, seeds, threshold: float) -> Column:
    """True for lexicon rows whose vector is within ``threshold`` cosine of a seed's.

    Seed vectors are the few lexicon rows of the seed words; they are
    inlined as literals, so every lexicon row is tested in place.
    """
    seed_rows = (lexicon.where(F.col("token").isin(*seeds) & F.col("vector").isNotNull())
                 .select("vector").collect())
    vectors = [[float(x) for x in r["vector"]] for r in seed_rows
               if all(v is not None and math.isfinite(v) for v in r["vector"])]
    close = F.lit(False)
    for vec in vectors:
        close = close | (F.coalesce(_cosine(F.col("vector").cast("array<double>"),
                                            F.lit(vec)), F.lit(-2.0)) >= threshold)
    return F.col("vector").isNotNull() & close


def trigger_words(lexicon: DataFrame, seeds=SEED_WORDS,
                  threshold: float = TRIGGER_SIMILARITY) -> DataFrame:
    """Lexicon tokens whose vector is within ``threshold`` cosine of a seed's."""
    return lexicon.where(_trigger_condition(lexicon, seeds, threshold)).select("token")


def verb_words(lexicon: DataFrame) -> DataFrame:
    return lexicon.where(F.col("pos") == "VERB").select("token")


def gate_flags(sentences: DataFrame, lexicon: DataFrame, seeds=SEED_WORDS,
               threshold: float = TRIGGER_SIMILARITY) -> DataFrame:
    """Sentences with ``trigger`` and ``task`` flags.

    The trigger and verb words come from the lexicon in one pass and are
    inlined as arrays, so the flags are computed in place without a shuffle.
    Lists too long for that are joined to the tokens, with the same result.
    """
    listed = (lexicon.select("token", _trigger_condition(lexicon, seeds, threshold).alias("t"),
                             F.coalesce(F.col("pos") == "VERB", F.lit(False)).alias("v"))
              .where(F.col("t") | F.col("v")))
    words = listed.limit(MAX_INLINE_WORDS + 1).collect()
    if len(words) > MAX_INLINE_WORDS:
        return _joined_flags(sentences, listed)
    triggers = sorted({r["token"] for r in words if r["t"]})
    verbs = sorted({r["token"] for r in words if r["v"]})
    trigger_arr = F.lit(triggers).cast("array<string>")
    verb_arr = F.lit(verbs).cast("array<string>")
    return sentences.select(
        "*",
        F.arrays_overlap(F.col("tokens"), trigger_arr).alias("trigger"),
        F.exists(F.slice(F.col("tokens"), 1, 2), lambda t: F.array_contains(verb_arr, t))
        .alias("task"))


def _joined_flags(sentences: DataFrame, listed: DataFrame) -> DataFrame:
    """The flags of :func:`gate_flags` from a join of every token with the word list."""
    tokens = sentences.select("doc", "sent_pos", F.posexplode("tokens").alias("_at", "token"))
    flags = (tokens.join(listed, "token").groupBy("doc", "sent_pos")
             .agg(F.max("t").alias("_t"), F.max(F.col("v") & (F.col("_at") < 2)).alias("_v")))
    return (sentences.join(flags, ["doc", "sent_pos"], "left")
            .select(*[sentences[c] for c in sentences.columns],
                    F.coalesce("_t", F.lit(False)).alias("trigger"), F.coalesce("_v", F.lit(False)).alias("task")))


def trigger_sentences(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.coalesce("trigger", F.lit(False))).select("doc", "sent_pos")


def task_sentences(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("task")).select("doc", "sent_pos")


def phrases(dictionary: DataFrame) -> DataFrame:
    """Distinct (skill_id, phrase, tokens) of the dictionary."""
    return (dictionary.select("skill_id", "phrase").distinct()
            .select("skill_id", "phrase", F.split("phrase", " ").alias("ptokens")))


def match_skills_full(flagged: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(doc, skill_id) whose phrase occurs as consecutive tokens of a gated sentence.

    Each gated sentence yields its n-grams for the phrase lengths present in
    the dictionary; they meet the dictionary in an equi-join.
    """
    dict_phrases = phrases(dictionary).select(
        "skill_id", F.array_join("ptokens", " ").alias("gram"), F.size("ptokens").alias("n"))
    lengths = sorted({r["n"] for r in dict_phrases.select("n").distinct().collect()})
    gated = flagged.where(F.col("trigger") | F.col("task")).select("doc", "tokens")
    size = F.size("tokens")

    def ngrams(n: int) -> Column:
        return F.when(size >= n, F.transform(
            F.sequence(F.lit(1), size - n + 1),
            lambda i: F.array_join(F.slice("tokens", i, n), " "))
        ).otherwise(F.array().cast("array<string>"))

    grams = (F.flatten(F.array(*[ngrams(n) for n in lengths])) if lengths
             else F.array().cast("array<string>"))
    exploded = gated.select("doc", F.explode(F.array_distinct(grams)).alias("gram"))
    return (exploded.join(dict_phrases.select("gram", "skill_id"), "gram")
            .select("doc", "skill_id").distinct())


def _shares(flagged: DataFrame, wanted: DataFrame, cutoff: float = 0.0) -> DataFrame:
    """(doc, skill_id, score): shares above ``cutoff`` of the ``words`` of ``wanted`` in one gated sentence.

    A sentence that lacks as many words of a phrase as may be missing and one
    more is out, so that many of them, the dictionary's rarest, lead to all
    others.  The whole phrase is then compared where the sentence lies.  Pairs
    may repeat.
    """
    size = F.size("words")
    each = wanted.select("skill_id", "words", F.explode("words").alias("tok"))
    spread_of = each.groupBy("tok").agg(F.count(F.lit(1)).alias("phrases"))
    rarest = F.transform(F.array_sort(F.collect_list(F.struct("phrases", "tok"))), lambda w: w["tok"])
    enough = F.size(F.filter(F.sequence(F.lit(1), size), lambda n: n / size > F.lit(cutoff)))
    # Written first, so that Spark knows its size and sends a small dictionary to the sentences.
    leading = save_table(each.join(spread_of, "tok").groupBy("skill_id", "words").agg(rarest.alias("rarest"))
                         .select("skill_id", "words", F.explode(F.slice("rarest", F.lit(1), enough)).alias("tok")))
    gated = (flagged.where(F.col("trigger") | F.col("task"))
             .select("doc", "tokens", F.explode(F.array_distinct("tokens")).alias("tok")))
    return (gated.join(leading, "tok")
            .select("doc", "skill_id", (F.size(F.array_intersect("tokens", "words")) / size).alias("score"))
            .where(F.col("score") > cutoff))


def match_skills_partial(flagged: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Best partial-match score of each skill with multi-word phrases per document.

    A phrase's score in a gated sentence is the share of its distinct
    non-stop-word tokens present in the sentence; common stop words do not
    count.
    """
    words = F.array_except("ptokens", F.lit(PARTIAL_STOP_WORDS))
    wanted = (phrases(dictionary).where(F.size("ptokens") > 1).select("skill_id", words.alias("words"))
              .where(F.size("words") > 0).distinct())
    return _shares(flagged, wanted).groupBy("doc", "skill_id").agg(F.max("score").alias("score"))


def union_skill_matches(flagged: DataFrame, docs: DataFrame, dictionary: DataFrame,
                        cutoff: float = 0.5) -> DataFrame:
    """(doc, skill_id, full, score) of every skill that matches fully or in part, noise removed.

    A partial match is a gated sentence that holds more than ``cutoff`` of the
    distinct tokens of one of the skill's phrases, in any order; its score is
    the greatest such share.  A full match scores 1.
    """
    wanted = phrases(dictionary).select("skill_id", F.array_distinct("ptokens").alias("words")).distinct()
    partial = _shares(flagged, wanted, cutoff).select("doc", "skill_id", F.lit(False).alias("full"), "score")
    whole = match_skills_full(flagged, dictionary).select(
        "doc", "skill_id", F.lit(True).alias("full"), F.lit(1.0).alias("score"))
    both = (partial.unionByName(whole).groupBy("doc", "skill_id")
            .agg(F.max("full").alias("full"), F.max("score").alias("score")))
    return _without_noise(both, docs, dictionary).select("doc", "skill_id", "full", "score")


def skill_names(dictionary: DataFrame) -> DataFrame:
    """Per skill id, its least name (code point order) and that row's type."""
    return (dictionary.groupBy("skill_id")
            .agg(F.min(F.struct("skill_name", "skill_type")).alias("_s"))
            .select("skill_id", F.col("_s.skill_name").alias("skill_name"),
                    F.col("_s.skill_type").alias("skill_type")))


def keep_skill(name: Column, description: Column) -> Column:
    """The noise rules on a skill name, given the description for context."""
    s = F.lower(strip_ws(name))
    context = F.lower(F.coalesce(description, F.lit("")))
    rule = F.when(s.isin(*SKILL_BLACKLIST), F.lit(False))
    for short, needles in CONTEXT_RULES.items():
        found = F.lit(False)
        for needle in needles:
            found = found | context.contains(needle)
        rule = rule.when(s == F.lit(short), found)
    return rule.when(F.length(s) <= SHORT_NAME_MAX, F.lit(False)).otherwise(F.lit(True))


def filter_noise_skills(matches: DataFrame, docs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Matches with their name and type, minus blacklisted and noisy names."""
    return _without_noise(matches, docs, dictionary).select("doc", "skill_id", "skill_name", "skill_type")


def _without_noise(matches: DataFrame, docs: DataFrame, dictionary: DataFrame) -> DataFrame:
    named = matches.join(skill_names(dictionary), "skill_id")
    with_text = named.join(docs.select("doc", "job_description"), "doc")
    return with_text.where(keep_skill(F.col("skill_name"), F.col("job_description")))


def skill_lists(english_docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Per English doc, sorted distinct hard and soft names joined with ', '."""
    def joined(kind: str) -> Column:
        names = F.collect_set(F.when(F.col("skill_type") == kind, F.col("skill_name")))
        return F.array_join(F.array_sort(names), ", ")

    lists = kept.groupBy("doc").agg(joined("Hard Skill").alias("hard_skills"),
                                    joined("Soft Skill").alias("soft_skills"))
    return (english_docs.select("doc").join(lists, "doc", "left")
            .select("doc", F.coalesce("hard_skills", F.lit("")).alias("hard_skills"),
                    F.coalesce("soft_skills", F.lit("")).alias("soft_skills")))


def english_documents(postings: DataFrame, profiles) -> DataFrame:
    """Distinct descriptions detected as English, written once for reuse.

    Each distinct description is scored once; sentence splitting, the noise
    rules and the list join all read the written copy, so nothing stays in the
    executors' memory and a lost executor costs no second scoring.
    """
    docs = documents(postings)
    langs = doc_languages(docs.select("doc", F.col("job_description").alias("text")), profiles)
    english = langs.where(F.col("lang") == "en").select("doc")
    return save_table(docs.join(english, "doc", "left_semi"))


def extract_skill_lists(docs: DataFrame, dictionary: DataFrame, lexicon: DataFrame,
                        partial_cutoff: float | None = None) -> DataFrame:
    """(doc, hard_skills, soft_skills) for every document of ``docs``.

    With a ``partial_cutoff`` the lists also hold skills that match in part
    (see :func:`union_skill_matches`).
    """
    flagged = gate_flags(split_sentences(docs), lexicon)
    if partial_cutoff is None:
        matches = match_skills_full(flagged, dictionary)
    else:
        matches = union_skill_matches(flagged, docs, dictionary, partial_cutoff).select("doc", "skill_id")
    kept = filter_noise_skills(matches, docs, dictionary)
    return skill_lists(docs, kept)


def enrich(postings: DataFrame, dictionary: DataFrame, lexicon: DataFrame,
           profiles, partial_cutoff: float | None = None) -> DataFrame:
    """English postings in the 17-column raw layout with their skill lists.

    Language detection, sentence splitting and matching run once per
    distinct description; the lists join back to every posting row carrying
    that description.  Salary columns are kept when the input has them,
    else NULL.
    """
    lists = extract_skill_lists(english_documents(postings, profiles), dictionary, lexicon, partial_cutoff)
    keyed = postings.withColumn("doc", md5_hex(F.col("job_description")))
    joined = keyed.join(lists, "doc")
    present = set(postings.columns)
    return joined.select(*[
        (F.col(name) if name in present or name in ("hard_skills", "soft_skills")
         else F.lit(None)).cast(dtype).alias(name)
        for name, dtype in RAW_FIELDS])
