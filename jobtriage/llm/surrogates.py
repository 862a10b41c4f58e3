"""Pseudonymize personal data with keyed, format-preserving surrogates, using only built-in Spark functions.

The mapping from entities to surrogates is one-to-one across the corpus, and no surrogate equals a
detected entity. Entities therefore stay distinguishable, and each text still reads like the original.
"""

from __future__ import annotations

import hashlib
import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtriage.functions.sql import literal, struct_of
from jobtriage.llm import entity_kinds
from jobtriage.llm.batches import content_digest, unique_column_name
from jobtriage.llm.entity_kinds import (
    STRUCTURED_ENTITY_PATTERN,
    MENTION_END,
    MENTION_START,
    dispatch_by_kind,
    regex_matches,
)
from jobtriage.llm.lookups import with_lookup_struct, salted_join, prefilter_by_keys
from jobtriage.llm.name_detection import (
    CAPITALISED,
    CONTEXT_CHARS,
    find_names,
    is_non_name_context,
)
from jobtriage.sources.files import write_text
from jobtriage.sources.storage import Scratch, store

# Number of attempts that preserve the exact format. Later attempts keep widening it, so that no format
# can run out of values.
_STRICT_ATTEMPTS = 3

_ENTITY_KEY = ["kind", "value"]


def replace_personal_data(
    docs: DataFrame, key: str, output_column: str = "surrogates"
) -> DataFrame:
    """Pseudonymize `text` and set `output_column` to the `(kind, text)` of each replacement, in order.

    The supported kinds are listed in `entity_kinds.ENTITY_KINDS`. Names keep their gender and script,
    numbers keep their format and stay valid, and addresses and secrets keep their structure. Once a
    person's name is detected anywhere, each of its words is replaced throughout the corpus (see
    `name_detection`). The result is deterministic for a given key and corpus. In a different corpus, an
    entity gets the same surrogate unless that causes a collision.

    Anyone with the key can confirm a guessed original value, so the key is kept out of query plans.
    Temporary files containing the key or any original values are deleted before this function returns.

    Texts without personal data, including null and empty texts, are unchanged, as are all other columns.
    All rows are preserved, so empty input gives empty output, and identical texts are rewritten
    identically. Each text is scanned in full by a single task, using a few times its size in memory.
    """
    if not key:
        raise ValueError("the key must not be empty")
    with Scratch(docs.sparkSession) as scratch:
        names = find_names(docs.select("text"), scratch)
        texts = scratch.store(
            _split_text_at_mentions(
                docs, scratch.store(names.select("digest").distinct())
            )
        )
        mentions = scratch.store(_classify_mentions(texts, names))
        entities = scratch.store(
            mentions.filter("kind IS NOT NULL").groupBy(*_ENTITY_KEY).count()
        )
        surrogates = scratch.store(
            assign_surrogates(entities, key, scratch).join(entities, _ENTITY_KEY)
        )
        rewritten = store(
            _apply_surrogates(texts, mentions, surrogates), "rewritten-texts"
        )

    edit_column = unique_column_name(docs, "edit")
    output_exprs = {
        "text": F.expr(f"coalesce({edit_column}.text, text)"),
        output_column: F.expr(f"coalesce({edit_column}.surrogates, array())"),
    }
    return (
        with_lookup_struct(docs, content_digest("text"), rewritten, edit_column)
        .withColumns(output_exprs)
        .drop(edit_column)
    )


def assign_surrogates(entities: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """Assign a unique `surrogate` to each distinct `(kind, value)` pair.

    Each candidate is seeded by the key, the entity and the attempt number. It is rejected if it collides
    with a real value, an already assigned surrogate, or the candidate of an entity that sorts earlier.
    Entities whose candidates are rejected are retried.
    """
    # Read the key's hash from a file, because a literal would appear in query plans and logs.
    write_text(
        entities.sparkSession,
        key_file := scratch.new_path(),
        hashlib.sha256(key.encode()).hexdigest(),
    )
    secret = entities.sparkSession.read.text(key_file).scalar()
    pending = scratch.store(entities.select(*_ENTITY_KEY).distinct())
    real_values = pending.selectExpr("value AS surrogate")
    assigned = pending.selectExpr("*", "value AS surrogate").limit(0)
    for attempt in itertools.count():
        if pending.isEmpty():
            return assigned
        seed = F.sha2(F.concat_ws(":", secret, F.lit(str(attempt)), *_ENTITY_KEY), 256)
        seeded = pending.withColumns(
            {"seed": seed, "spare": F.lit(max(attempt + 1 - _STRICT_ATTEMPTS, 0))}
        )
        accepted = (
            seeded.groupBy(F.expr(dispatch_by_kind("draw")).alias("surrogate"))
            .agg(F.min(F.struct(*_ENTITY_KEY)).alias("entity"))
            .join(
                real_values.union(assigned.select("surrogate")),
                "surrogate",
                "left_anti",
            )
        )
        accepted = scratch.store(accepted.select("entity.*", "surrogate"))
        assigned = assigned.union(accepted)
        pending = scratch.store(pending.join(accepted, _ENTITY_KEY, "left_anti"))


def _split_text_at_mentions(
    docs: DataFrame, digests_with_names: DataFrame
) -> DataFrame:
    """Split each distinct text with personal data into candidate `mentions` and the `gaps` around them."""
    structured_pattern, combined_pattern = (
        f"{MENTION_START}(?:{STRUCTURED_ENTITY_PATTERN}{suffix}){MENTION_END}"
        for suffix in ("", f"|{CAPITALISED}")
    )

    def build_regex_expr(template: str) -> str:
        return f"if(named, {template.format(literal(combined_pattern))}, {template.format(literal(structured_pattern))})"

    texts = docs.select(content_digest("text").alias("digest"), "text")
    return (
        texts.filter(regex_matches("text", structured_pattern))
        .withColumn("formatted", F.lit(True))
        .union(
            prefilter_by_keys(texts, digests_with_names, ["digest"]).withColumn(
                "formatted", F.lit(False)
            )
        )
        .groupBy("digest")
        .agg(
            F.first("text").alias("text"),
            F.bool_or("formatted").alias("formatted"),
            F.count("*").alias("copies"),
        )
        .join(digests_with_names.withColumn("named", F.lit(True)), "digest", "left")
        .filter("formatted OR named")
        .selectExpr(
            "digest",
            "copies",
            f"{build_regex_expr('split(text, {})')} AS gaps",
            f"{build_regex_expr('regexp_extract_all(text, {}, 0)')} AS mentions",
        )
    )


def _classify_mentions(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Return one row per mention. `kind` is null for non-name words and numbers that fail their checksum."""
    mention_fields = {
        "place": "i",
        "word": "mention",
        "before": f"right(concat_ws('', get(mentions, i - 1), gaps[i]), {CONTEXT_CHARS})",
        "after": f"left(gaps[i + 1], {CONTEXT_CHARS})",
    }
    is_capitalised_word = regex_matches("word", r"^\p{Lu}\p{Ll}+$")
    classified = (
        texts.selectExpr(
            "digest",
            f"inline_outer(transform(mentions, (mention, i) -> {struct_of(mention_fields)}))",
        )
        .selectExpr(
            "*",
            f"if({is_capitalised_word}, NULL, {entity_kinds.classify_mention('word')}) AS kind",
        )
        .selectExpr("*", f"{entity_kinds.extract_mention_prefix('word')} AS lead_in")
        .selectExpr("*", "substr(word, length(lead_in) + 1) AS body")
        .selectExpr("*", f"{dispatch_by_kind('value')} AS value")
        .selectExpr(
            "*",
            f"{dispatch_by_kind('valid')} AS valid",
            f"{is_non_name_context('before', 'after')} AS plain",
        )
    )
    name_lookup = names.selectExpr(
        "digest", "word", "guarded", "struct(kind, value, ending) AS name"
    )
    entity_expr = "CASE WHEN valid THEN struct(kind, value, '' AS ending) WHEN NOT (guarded AND plain) THEN name END"
    return (
        classified.join(name_lookup, ["digest", "word"], "left")
        .withColumn("entity", F.expr(entity_expr))
        .select("digest", "place", "lead_in", "body", "entity.*")
    )


def _apply_surrogates(
    texts: DataFrame, mentions: DataFrame, surrogates: DataFrame
) -> DataFrame:
    replacement_text = F.expr(
        f"concat(lead_in, coalesce({dispatch_by_kind('written')}, body))"
    ).alias("text")
    edit = F.struct("place", F.struct("kind", replacement_text).alias("new"))
    matched_mentions = salted_join(
        mentions.filter("kind IS NOT NULL"),
        surrogates,
        _ENTITY_KEY,
        "inner",
        weight="count",
    )
    sorted_edits = (
        matched_mentions.unionByName(
            mentions.filter("kind IS NULL"), allowMissingColumns=True
        )
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list(edit)).alias("edits"))
    )
    return texts.join(sorted_edits, "digest").selectExpr(
        "digest AS key",
        "copies",
        "array_join(zip_with(gaps, edits.new, (gap, new) -> concat_ws('', gap, new.text)), '') AS text",
        "filter(edits.new, new -> new.kind IS NOT NULL) AS surrogates",
    )
