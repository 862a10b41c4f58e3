"""Detect person names and all their mentions in a corpus, using only built-in Spark functions.

1. Extract *runs* of consecutive capitalised words. A run is a person name if it has a title or a known
   given name, or if its context has person cues and it does not consist of ordinary words.
   A word is *ordinary* if it often appears in lower case, or after "in" or "the" like a place name.
2. Use the detected given and family names to accept more runs, in a single bootstrapping pass.
3. Vote across all runs to assign each word one kind and gender for the whole corpus.
4. Treat every capitalised occurrence of a name as a mention, in any grammatical case. An ordinary word
   counts only in documents where it is part of a person name, and not where `is_non_name_context` holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtriage.functions.sql import (
    to_select_exprs,
    columns,
    case_when,
    literal,
    is_in,
    struct_of,
)
from jobtriage.llm import person_names as words
from jobtriage.llm.batches import content_digest
from jobtriage.llm.entity_kinds import (
    WORD_END,
    WORD_START,
    any_of,
    regex_extract,
    regex_matches,
    without,
)
from jobtriage.llm.lookups import broadcast_or_salted_join, prefilter_by_keys
from jobtriage.operators.tables import constant_table
from jobtriage.sources.storage import Scratch

# Matches any spelling of a name, including all caps.
CAPITALISED = r"\p{Lu}(?:['’]\p{Lu})?\p{L}++(?:-\p{Lu}\p{L}++)?"
# Size of the context window on each side of a run or word.
CONTEXT_CHARS = 80

# A word is ordinary if at least this share of its uses is lower case, or place-like with a minimum count.
_ORDINARY_SHARE, _MIN_USES_AS_PLACE = 0.15, 3
# Names at least this long also match with a trailing "s" (plural or genitive).
_MIN_LETTERS_BEFORE_S = 5

_TITLES = any_of(words.FEMALE_TITLES, words.MALE_TITLES, words.NEUTRAL_TITLES)
_TITLE = rf"{_TITLES}\.? "
_NAME_STOPWORDS = any_of(
    words.ARTICLES,
    words.SENTENCE_OPENERS,
    words.GREETINGS,
    words.DESIGNATORS,
    words.CUE_WORDS_BEFORE.title(),
)
_NAME = (
    rf"(?=\p{{Lu}})(?!(?:{_NAME_STOPWORDS}|{_TITLES}){WORD_END})"
    rf"\p{{Lu}}(?:['’]\p{{Lu}})?\p{{Ll}}++(?:-?\p{{Lu}}\p{{Ll}}++)?{WORD_END}"
)
_NEXT_NAME = (
    rf"(?: (?:\p{{Lu}}\. ){{0,2}}(?:(?:{words.PARTICLES}) |d['’]|[ae]l-)?{_NAME})"
)
_GREETING_PREFIX = rf"{WORD_START}{any_of(words.GREETINGS)} "
_NAME_RUN = rf"(?:(?:{_TITLE}){{1,3}}(?:\p{{Lu}}\. |(?:{words.PARTICLES}) )*{_NAME}{_NEXT_NAME}*+|{_NAME}{_NEXT_NAME}++)"
_RUN_SEPARATOR = rf"(?:,? {any_of(words.CONJUNCTIONS)} |, )"
# Match a list of runs, or a single name after a greeting. The capital lookahead is only an optimisation.
_CAPITAL_FOLLOWS = r"(?=[^\s,]{1,80}+ (?:\p{Ll}{1,5}[ '’-]){0,2}\p{Lu})"
_NAME_LIST = (
    rf"(?=\p{{Lu}}){WORD_START}"
    rf"(?:{_CAPITAL_FOLLOWS}{_NAME_RUN}(?:{_RUN_SEPARATOR}{_NAME_RUN})*+|(?<=\p{{Ll}} )(?<={_GREETING_PREFIX}){_NAME})"
)

_NON_ALPHANUMERIC = r"[^\p{L}\p{N}]*"
_AT_SENTENCE_START = (
    rf"(?:^|\n|(?<!{WORD_START}(?:{_TITLES}|\p{{Lu}}))[.!?]){_NON_ALPHANUMERIC}\z"
)
_AFTER_ARTICLE = rf"(?i){WORD_START}{any_of(words.ARTICLES)}(?<!{WORD_START}(?:{words.PARTICLES})) \z"
_AFTER_CUE = rf"(?iu){WORD_START}(?:{any_of(words.CUE_WORDS_BEFORE)}|{words.CUE_PHRASES_BEFORE})\s{{1,4}}\z"
_BEFORE_CUE = rf"^,? {any_of(words.CUE_WORDS_AFTER)}{WORD_END}"
# Count only standalone lower-case words, since case is uninformative inside addresses and paths.
_ANY_WORD = rf"{WORD_START}(?:{any_of(words.WORDS_BEFORE_PLACES)} )?{CAPITALISED}|(?<!\S)\p{{Ll}}++(?=[.,;:!?]?(?:\s|$))"
_MENTION_COLUMN_TYPES = {
    "digest": "binary",
    **dict.fromkeys(("word", "ending", "kind", "value"), "string"),
    "guarded": "boolean",
}


def find_names(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one row per text `digest` and name `word`, with its `kind`, `value` and `ending`.

    `value` is the stem shared by all inflected forms of the name. `guarded` flags ordinary words.
    """
    run_words = scratch.store(_extract_run_words(docs))
    if run_words.filter("titled OR greeted OR cued OR listed").isEmpty():
        return constant_table(docs.sparkSession, [], _MENTION_COLUMN_TYPES)
    word_usage = scratch.store(
        _compute_word_usage(docs, scratch.store(run_words.select("key").distinct()))
    )
    run_words = scratch.store(
        broadcast_or_salted_join(run_words, word_usage, "key", "inner")
    )

    seed_names = scratch.store(
        _resolve_names_by_vote(
            _select_person_words(run_words.withColumn("learned", F.lit(None)))
        )
    )
    learned_roles = seed_names.filter("NOT ordinary").selectExpr(
        "key", "size AS weight", "role AS learned"
    )
    person_words = scratch.store(
        _select_person_words(
            broadcast_or_salted_join(run_words, learned_roles, "key", "left", "weight")
        )
    )
    return scratch.store(
        _build_mentions(
            docs, scratch.store(_resolve_names_by_vote(person_words)), person_words
        )
    )


def is_non_name_context(before: str, after: str) -> str:
    """Build a SQL predicate for contexts where an ordinary word is capitalised without being a name."""
    followed_by_lowercase = regex_matches(
        after, rf"^ (?!(?:{words.PARTICLES}) \z|(?:{words.PARTICLES}) \p{{Lu}})\p{{Ll}}"
    )
    starts_sentence = (
        f"{regex_matches(before, _AT_SENTENCE_START)} AND {followed_by_lowercase}"
    )
    return f"({starts_sentence} AND NOT {regex_matches(after, _BEFORE_CUE)} OR {regex_matches(before, _AFTER_ARTICLE)})"


def _extract_case_ending(word: str) -> str:
    is_greek_or_cyrillic = f"ascii({word}) BETWEEN {0x370} AND {0x4FF}"
    return f"if({is_greek_or_cyrillic}, {regex_extract(f'lower({word})', words.CASE_ENDING)}, '')"


def _with_name_key(df: DataFrame) -> DataFrame:
    """Add the `ending` and `stem` of each `word`, and a join `key` that ignores case and accent shifts."""
    return (
        df.selectExpr("*", f"{_extract_case_ending('word')} AS ending")
        .selectExpr(
            "*",
            "if(ending = '', word, left(word, length(word) - length(ending))) AS stem",
        )
        .selectExpr(
            "*",
            "if(ascii(stem) < 128, lower(stem), translate(lower(stem), 'άέήίόύώё', 'αεηιουωе')) AS key",
        )
    )


def _is_known_given_name(gender: str) -> str:
    names = (
        name
        for script in words.SCRIPTS.values()
        for name in getattr(script, gender).split()
    )
    return is_in("stem", (words.stem_and_ending(name)[0] for name in names))


def _extract_run_words(docs: DataFrame) -> DataFrame:
    """Return one row per word of each distinct `run` in a text, with person and gender features."""
    context = {
        "list": "list",
        "before": f"right(if(i = 0, gaps[i], concat(lists[i - 1], gaps[i])), {CONTEXT_CHARS})",
        "after": f"left(gaps[i + 1], {CONTEXT_CHARS})",
    }
    given_name_pattern = any_of(
        *(
            names
            for script in words.SCRIPTS.values()
            for names in (script.female, script.male)
        )
    )
    is_non_person = f"{regex_matches('before', _AFTER_ARTICLE)} OR {regex_matches('after', f'^ {any_of(words.DESIGNATORS)}{WORD_END}')}"
    cues = [
        ("before", _AFTER_CUE),
        ("after", _BEFORE_CUE),
        ("list", f"{WORD_START}(?:{_TITLE}|{given_name_pattern} )"),
    ]
    pronoun = regex_extract(
        "lower(after)",
        f"{WORD_START}{any_of(words.FEMALE_PRONOUNS, words.MALE_PRONOUNS)}{WORD_END}",
    )
    gender_scores = [
        (regex_matches("names", f"{WORD_START}{any_of(words.FEMALE_TITLES)}[. ]"), "8"),
        (regex_matches("names", f"{WORD_START}{any_of(words.MALE_TITLES)}[. ]"), "-8"),
        ("names != list", "0"),
        (is_in(pronoun, words.FEMALE_PRONOUNS.split()), "2"),
        (is_in(pronoun, words.MALE_PRONOUNS.split()), "-2"),
    ]
    features = {
        "parts": f"regexp_extract_all({without('names', f'^(?:{_TITLE})+')}, {literal(CAPITALISED)}, 0)",
        "titled": regex_matches("names", f"^{_TITLE}"),
        "greeted": regex_matches("before", rf"{_GREETING_PREFIX}\z"),
        "cued": f"({' OR '.join(regex_matches(*cue) for cue in cues)}) AND NOT ({is_non_person})",
        "opens_sentence": f"member = 0 AND {regex_matches('before', _AT_SENTENCE_START)}",
        "femininity": case_when(gender_scores, "0"),
    }
    runs = (
        docs.selectExpr(
            "text",
            f"explode(array(regexp_extract_all(text, {literal(_NAME_LIST)}, 0))) AS lists",
        )
        .filter("size(lists) > 0")
        .select(
            content_digest("text").alias("digest"),
            "lists",
            F.split("text", _NAME_LIST).alias("gaps"),
        )
        .selectExpr(
            "digest", f"inline(transform(lists, (list, i) -> {struct_of(context)}))"
        )
        .selectExpr(
            "*",
            f"posexplode(split(list, {literal(_RUN_SEPARATOR)})) AS (member, names)",
        )
        .selectExpr("digest", *to_select_exprs(features))
        .distinct()
    )
    run_words = runs.selectExpr(
        "*",
        "xxhash64(*) AS run",
        "size(parts) - 1 AS last",
        "posexplode(parts) AS (place, word)",
    )
    return _with_name_key(run_words.drop("parts")).selectExpr(
        "*",
        f"{_is_known_given_name('female')} OR {_is_known_given_name('male')} AS listed",
    )


def _compute_word_usage(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Compute the corpus frequency (`size`) and the `ordinary` flag for each of the given word keys."""
    occurrences = docs.selectExpr(
        f"explode(regexp_extract_all(text, {literal(_ANY_WORD)}, 0)) AS phrase"
    )
    keyed_words = _with_name_key(
        occurrences.selectExpr("phrase", "substring_index(phrase, ' ', -1) AS word")
    )
    ordinary_conditions = [
        f"count_if(word = lower(word)) >= {_ORDINARY_SHARE} * count(*)",
        f"count_if(word != phrase) >= greatest({_ORDINARY_SHARE} * count(*), {_MIN_USES_AS_PLACE})",
        is_in("key", words.COMMON_WORD_NAMES.split()),
    ]
    aggregations = {"size": "count(*)", "ordinary": " OR ".join(ordinary_conditions)}
    return (
        prefilter_by_keys(keyed_words, keys, ["key"])
        .groupBy("key")
        .agg(*columns(aggregations))
        .join(keys, "key", "left_semi")
    )


def _select_person_words(run_words: DataFrame) -> DataFrame:
    """Keep the words within the person name span of each run, and assign their `role` by position."""
    over_run = "OVER (PARTITION BY run)"
    is_given = "place < last AND (listed OR learned <=> 'given')"
    has_known_name = (
        f"bool_or({is_given} OR place = last AND learned <=> 'family') {over_run}"
    )
    # A sentence-initial word before a known name is unlikely to be part of that name.
    can_start_name = f"if(bool_or({is_given}) {over_run}, false, cued) OR {has_known_name} AND NOT (opens_sentence AND place = 0)"
    is_name_start = f"titled OR {is_given} OR NOT ordinary AND (greeted OR place < last AND ({can_start_name}))"
    # Headlines stay capitalised past the name, so stop at an ordinary word after the family name.
    follows_given = f"lag({is_given}) OVER (PARTITION BY run ORDER BY place)"
    is_past_name = f"ordinary AND place > first + 1 AND NOT {follows_given}"
    role_cases = [
        ("place = first AND (place < last OR greeted AND NOT titled)", "'given'"),
        ("place = last", "'family'"),
    ]
    return (
        run_words.selectExpr("*", f"{is_name_start} AS begins")
        .selectExpr("*", f"min(if(begins, place, NULL)) {over_run} AS first")
        .selectExpr("*", f"if({is_past_name}, place - 1, last) AS reach")
        .withColumn("last", F.expr(f"min(reach) {over_run}"))
        .filter("place BETWEEN first AND last")
        .selectExpr("*", f"{case_when(role_cases)} AS role")
    )


def _resolve_names_by_vote(person_words: DataFrame) -> DataFrame:
    """Choose one `role`, `kind` and `stem` spelling per key by voting across its mentions."""
    last_letter_scores = [
        (regex_matches("word", "[aаяαάηή]$"), "1"),
        (regex_matches("word", "[oς]$|[б-джзй-нп-тф-щ]$"), "-2"),
    ]
    aggregations = {
        "stem": "mode(stem, true)",
        "role": "if(any(listed) OR count_if(role = 'given') > count_if(role = 'family'), 'given', 'family')",
        "femininity": f"sum(femininity + {case_when(last_letter_scores, '0')}) FILTER (WHERE role = 'given')",
    }
    kind_cases = [
        (_is_known_given_name("female"), "'female_name'"),
        (_is_known_given_name("male"), "'male_name'"),
        ("role = 'family'", "'family_name'"),
        ("femininity > 0", "'female_name'"),
        ("femininity < 0", "'male_name'"),
    ]
    resolved = person_words.groupBy("key", "size", "ordinary").agg(
        *columns(aggregations)
    )
    return resolved.selectExpr(
        "*", f"{case_when(kind_cases, literal('given_name'))} AS kind"
    )


def _build_mentions(
    docs: DataFrame, names: DataFrame, person_words: DataFrame
) -> DataFrame:
    capitalised_words = F.array_distinct(
        F.regexp_extract_all("text", F.lit(WORD_START + CAPITALISED), 0)
    )
    doc_words = docs.select(
        content_digest("text").alias("digest"), capitalised_words.alias("spelt")
    )
    keyed_words = _with_name_key(
        doc_words.selectExpr("digest", "explode(spelt) AS word")
    )
    has_s_suffix = f"length(key) > {_MIN_LETTERS_BEFORE_S} AND endswith(key, 's')"
    key_variants = f"array((key, ending), (if({has_s_suffix}, left(key, length(key) - 1), NULL) AS key, 's' AS ending))"
    candidates = keyed_words.selectExpr("digest", "word", f"inline({key_variants})")
    matches = broadcast_or_salted_join(
        candidates,
        names.select("key", "size", "kind", "stem", "ordinary"),
        "key",
        "inner",
    )
    ordinary_name_keys = person_words.filter("ordinary").select("digest", "key")
    flagged_matches = matches.join(
        ordinary_name_keys.distinct().withColumn("introduced", F.lit(True)),
        ["digest", "key"],
        "left",
    )
    best_match = F.min(
        F.struct(
            "ending",
            "kind",
            F.col("stem").alias("value"),
            F.col("ordinary").alias("guarded"),
        )
    )
    mentions = (
        flagged_matches.filter("NOT ordinary OR introduced")
        .groupBy("digest", "word")
        .agg(best_match.alias("reading"))
    )
    return mentions.select("digest", "word", "reading.*")
