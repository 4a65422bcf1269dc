"""Discover skills missing from the catalogue by learning the contexts in which skills appear.

The catalogue is the only supervision. A *slot* is the pair of tokens around a phrase, such as a
colon before it and a comma after. Slots are first learned from catalogue terms. Phrases of any
length are then extracted from those slots only, and an unknown phrase that often appears in the
same slots as known skills is probably a skill. The method is language-independent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from jobtide.functions.expressions import aliased_columns
from jobtide.functions.text import (
    TERM_CHARACTERS,
    fold_case,
    has_contact_data,
    split_sentences,
)
from jobtide.operators.joins import lookup
from jobtide.operators.skills import extract_skills, get_skill_terms
from jobtide.sources.scratch import materialize, scratch_folder

# A word may start with a dot and contain dots and hyphens. Other punctuation is a separate token.
_TERM_SEGMENT = f"[{TERM_CHARACTERS}]++"
_WORD = rf"(?:(?<![{TERM_CHARACTERS}])\.)?{_TERM_SEGMENT}(?:[.-]{_TERM_SEGMENT})*+"

# A clause is a delimiter and the words after it; its closing delimiter also starts the next clause.
_CLAUSE = rf"([^ ]) ?((?:{_WORD} ?)*+)(?=([^ ]))"

_SLOT_KEYS = ["opener", "closer"]

# Smoothing pseudo-count: with this many phrases, a slot's observed share and prior weigh equally.
_PRIOR_WEIGHT = 2

_MIN_REPORTED_CONFIDENCE = 0.1


def discover_skill_terms(
    ads: DataFrame, catalog: DataFrame, min_confidence: float = 0.3, min_ads: int = 2
) -> DataFrame:
    """Return candidate skill terms missing from the catalogue, by descending confidence.

    ``confidence`` is the share of catalogue terms in the phrase's slots, discounted if the phrase
    appears in few distinct slots or often appears outside them. The ``verdict`` is ``propose`` at
    or above ``min_confidence`` and ``doubtful`` below it. Each phrase includes one ad and sentence
    as evidence.
    """
    cutoff = min(min_confidence, _MIN_REPORTED_CONFIDENCE)
    slot_confidence = (
        "sum(mentions * skill_share) / sum(mentions) * count(*) / (count(*) + 1)"
    )
    with scratch_folder(ads.sparkSession, "discovery") as scratch:
        texts = materialize(
            ads.select("source_job_id", "title", "description"), scratch
        )
        clauses = _tokenise_clauses(texts)
        known_terms = (
            get_skill_terms(catalog)
            .select("term")
            .distinct()
            .withColumn("is_known", lit(True))
        )
        slots = materialize(_extract_slots(known_terms, clauses), scratch)
        mentions = materialize(
            _extract_slot_phrases(slots, clauses)
            .groupBy("term", *_SLOT_KEYS, "field")
            .agg(*aliased_columns(mentions="count(*)"))
            .join(known_terms, "term", "left"),
            scratch,
        )
        shares = materialize(_compute_skill_shares(mentions), scratch)
        candidates = materialize(
            mentions.where("is_known IS NULL")
            .transform(lookup, shares, [*_SLOT_KEYS, "field"])
            .groupBy("term")
            .agg(
                *aliased_columns(
                    slot_confidence=slot_confidence, slot_mentions="sum(mentions)"
                )
            )
            .where(col("slot_confidence") >= cutoff)
            .where(rf"term RLIKE r'\p{{L}}' AND NOT {has_contact_data('term')}"),
            scratch,
        )
        evidence = _collect_evidence(texts, candidates)
        proposals = candidates.join(evidence, "term").selectExpr(
            "term",
            "round(slot_confidence * least(slot_mentions / ad_count, 1), 4) AS confidence",
            f"IF(confidence >= {min_confidence}D, 'propose', 'doubtful') AS verdict",
            *evidence.columns[1:],
        )
        result = materialize(
            proposals.where(f"ad_count >= {min_ads} AND confidence >= {cutoff}D")
        )
    return result.orderBy(desc("confidence"), "term")


def _tokenise_clauses(texts: DataFrame) -> DataFrame:
    """Return a row per ``token``, punctuation included, with its index in the clause's tokens."""
    normalised = f"regexp_replace({fold_case('text')}, '</?[a-z][^<>]*>', '¶')"
    lines = rf"regexp_replace('¶' || {normalised} || '¶', r'{_CLAUSE}', '$1 $2 $3\n')"
    return (
        texts.selectExpr("posexplode(array(title, description)) AS (field, text)")
        .selectExpr("field", rf"explode_outer(split({lines}, '\n')) AS clause")
        .selectExpr("field", "array_remove(split(clause, ' '), '') AS tokens")
        .selectExpr("*", "posexplode_outer(tokens) AS (place, token)")
    )


def _extract_slots(known_terms: DataFrame, clauses: DataFrame) -> DataFrame:
    """Return each ``token`` preceding a catalogue term, with following tokens as ``closers``."""
    terms = known_terms.selectExpr("split(term, ' ') AS words", "words[0] AS token")
    return (
        lookup(clauses, terms, "token")
        .where("slice(tokens, place + 1, size(words)) = words")
        .selectExpr(
            "get(tokens, place - 1) AS token",
            "get(tokens, place + size(words)) AS closer",
        )
        .groupBy("token")
        .agg(*aliased_columns(closers="collect_set(closer)"))
    )


def _extract_slot_phrases(slots: DataFrame, clauses: DataFrame) -> DataFrame:
    """Extract the phrase between each opener and the next occurrence of each of its closers."""
    remaining_tokens = "slice(tokens, place + 3, size(tokens))"
    return (
        lookup(clauses, slots, "token")
        .selectExpr(
            "*", f"explode(array_intersect({remaining_tokens}, closers)) AS closer"
        )
        .selectExpr(
            "field",
            "token AS opener",
            "closer",
            f"int(array_position({remaining_tokens}, closer)) AS span",
            "concat_ws(' ', slice(tokens, place + 2, span)) AS term",
        )
    )


def _compute_skill_shares(mentions: DataFrame) -> DataFrame:
    """Compute each slot's catalogue term share per field, using its overall share as the prior."""
    slot_window = f"OVER (PARTITION BY {', '.join(_SLOT_KEYS)})"
    prior = f"sum(known) {slot_window} / (sum(phrases) {slot_window} + {_PRIOR_WEIGHT})"
    share = f"(known + {_PRIOR_WEIGHT} * {prior}) / (phrases + {_PRIOR_WEIGHT})"
    return (
        mentions.groupBy(*_SLOT_KEYS, "field")
        .agg(*aliased_columns(known="count(is_known)", phrases="count(*)"))
        .select(*_SLOT_KEYS, "field", *aliased_columns(skill_share=share))
    )


def _collect_evidence(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each candidate's ad count and an example sentence free of contact data."""
    candidate_catalog = candidates.selectExpr(
        "0L AS skill_id",
        "term AS canonical_skill_name",
        "CAST(NULL AS ARRAY<STRING>) AS aliases",
    )
    usage = (
        extract_skills(texts, candidate_catalog)
        .groupBy(*aliased_columns(term="canonical_skill_name"))
        .agg(
            *aliased_columns(
                ad_count="count(*)",
                example="min((source_job_id, evidence_text AS spelling))",
            )
        )
        .select("term", "ad_count", "example.*")
    )
    is_evidence = f"contains(sentence, spelling) AND NOT {has_contact_data('sentence')}"
    sentences = f"concat({split_sentences('title')}, {split_sentences('description')})"
    return usage.join(texts, "source_job_id").selectExpr(
        "term",
        "ad_count",
        "spelling",
        "source_job_id AS evidence_job_id",
        f"nvl(get(filter({sentences}, sentence -> {is_evidence}), 0), spelling) AS evidence_text",
    )
