"""Parse natural-language questions about open vacancies into a question kind and filters.

Known entities from the ads and the catalogue are matched with an equi-join, which scales to any
number of entities. The text is then split into clauses at cue words such as "at" or "asking for",
but never inside an entity mention. The cue determines which filter a clause sets, unless the cue is
ambiguous and the clause is a known entity of another type, so unknown names still become filters.
The remaining text determines the question kind and may contain further entity mentions.
"""

from functools import reduce

from pyspark.sql import DataFrame

from jobtide.functions.expressions import (
    first_match,
    literal,
    string_literals,
    aliased_columns,
)
from jobtide.functions.numbers import ratio
from jobtide.functions.text import TERM_CHARACTERS, clean, fold_case, words
from jobtide.operators.labels import LABEL_RULES
from jobtide.operators.marts import FACTS
from jobtide.operators.skills import extract_skills
from jobtide.operators.staging import UNKNOWN_PLACE

UNSUPPORTED = "unsupported"

FILTER_COLUMNS = (
    "source_job_id",
    "employer",
    "municipality",
    "keyword",
    "working_language",
    "skill",
    "role_family",
    "experience_level",
)
PARSED_COLUMNS = ("question_kind", "group_by", "top_n", *FILTER_COLUMNS)

_IS_RANKING = f"question_kind = 'top' AND group_by IN ({string_literals(FACTS)})"
IS_SUPPORTED = f"nvl(question_kind IN ('count', 'similar') OR {_IS_RANKING}, false)"

# Common question words that carry no information about the topic.
QUESTION_STOP_WORDS = (
    "a about ad ads advertisements among an and any appear are asking at be can closest common "
    "deal do does for friendly from has have how id in is job jobs level many mention most name of "
    "on open openings or positions requested roles suitable that the their there to top using "
    "vacancies what when where which who will with within work worked"
).split()

# Noun patterns that refer to the ads and to each group-by dimension.
_AD_NOUNS = "vacancies|openings|positions|jobs|ads|advertisements"
_FACT_NOUNS = {
    "city": "cities|city|towns|locations?|places",
    "employer": "employers?|companies|organi[sz]ations",
    "role_family": "role famil(?:y|ies)|roles?",
    "experience_level": "(?:experience |seniority )?levels?",
    "working_language": "(?:working )?languages?",
    "skills": "skills?|technologies|tools",
}

# Cue words that start a clause, keyed by filter. A known entity overrides an ambiguous cue.
_FILTER_CUES = {
    "source_job_id": "with (?:the )?id",
    "keyword": "(?:that |which )?mention(?:s|ing)?",
    "skill": "(?:that |which )?(?:asks? for|asking for|requires?|requiring)",
    "working_language": "(?:worked|working|written) in",
    "role_family": "within",
    "employer": "at|from",
    "municipality": "in|near",
}
_AMBIGUOUS_CUES = "at|from|in|near|within"

# Topics that cannot be answered from the ads: pay, forecasts and advice.
_OUT_OF_SCOPE_PATTERN = (
    "pay|pays|paid|salary|salaries|wages?|will|would|should|forecast|next year"
)

_SIMILARITY_PATTERN = "(?:closest|nearest|similar) to|most like|deals? with"
_TOP_N_PATTERN = r"(?:top|name|list|first|which|the) (\d+)"

_ANY_CUE = "|".join(_FILTER_CUES.values())
_VERBS = "are|is|has|have|will|do|does"
_CLAUSE_END = rf" (?:(?:and )?(?:{_ANY_CUE})|{_VERBS})\b|[?!.,]*$|[?!.,] "
_CLAUSE = rf"(?i) ({_ANY_CUE}) (.+?)(?={_CLAUSE_END})"

# Replaces the spaces inside an entity mention so that no clause starts or ends there.
_NON_BREAKING_SPACE = "\N{NO-BREAK SPACE}"


def get_known_entities(ads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each known entity's ``name``, ``aliases`` and the ``filter`` it applies to."""
    label_rows = (
        f"('{kind}', {literal(x)})"
        for kind, rules in LABEL_RULES.items()
        for x in rules.rules
    )
    municipalities = f"array_remove(locations.municipality, '{UNKNOWN_PLACE}')"
    entity_dfs = [
        ads.selectExpr("'employer' AS filter", "employer_name AS name")
        .dropna()
        .distinct(),
        ads.selectExpr("'municipality'", f"explode({municipalities})").distinct(),
        ads.sparkSession.sql(f"VALUES {', '.join(label_rows)}"),
    ]
    skills = catalog.selectExpr(
        "'skill' AS filter", "canonical_skill_name AS name", "aliases"
    )
    return reduce(DataFrame.union, entity_dfs).unionByName(
        skills, allowMissingColumns=True
    )


def parse_questions(questions: DataFrame, entities: DataFrame) -> DataFrame:
    """Parse each distinct ``question_text`` into ``PARSED_COLUMNS`` and ``unexplained`` words.

    Fields the question does not specify are null. Anything other than a count, a ranking by an ad
    dimension or a similarity search is ``unsupported``, and its other parsed columns are null.
    """
    questions = questions.select("question_text").distinct()
    is_mentioned = f"rest RLIKE m.pattern AND lower(m.spelled) NOT IN ({string_literals(QUESTION_STOP_WORDS)})"
    parsed = (
        questions.join(
            _find_entity_mentions(questions, entities), "question_text", "left"
        )
        .selectExpr("question_text", "nvl(mentions, array()) AS mentions")
        .select("*", *aliased_columns(glued=_protect_mentions(clean("question_text"))))
        .select(
            "*",
            *aliased_columns(
                asked=rf"regexp_replace(glued, r'(?i) (?:{_SIMILARITY_PATTERN})\b.*', '')"
            ),
        )
        .select(
            "*",
            *aliased_columns(
                rest=f"regexp_replace(asked, r'{_CLAUSE}', '')",
                clauses=_extract_filter_clauses(),
            ),
        )
        .select("*", *aliased_columns(passing=f"filter(mentions, m -> {is_mentioned})"))
        .select("*", *aliased_columns(plain=fold_case(_without("rest", "passing"))))
        .select(
            "*",
            *aliased_columns(
                fact=_infer_group_by(),
                **{name: _extract_filter_value(name) for name in FILTER_COLUMNS},
            ),
        )
        .select("*", *aliased_columns(question_kind=_classify_question_kind()))
    )
    top_n = f"try_cast(regexp_extract(plain, r'{_TOP_N_PATTERN}') AS INT)"
    return parsed.selectExpr(
        "question_text",
        "question_kind",
        "IF(question_kind = 'top', fact, NULL) AS group_by",
        f"IF(question_kind = 'top', {top_n}, NULL) AS top_n",
        *(
            f"IF(question_kind = '{UNSUPPORTED}', NULL, {name}) AS {name}"
            for name in FILTER_COLUMNS
        ),
        f"{_extract_unparsed_words()} AS unexplained",
    )


def measure_agreement(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return one row of metrics on questions parsed as ``expected`` or correctly rejected."""
    columns_match = " AND ".join(
        f"lower(string(given.{c})) <=> lower(string(read.{c}))" for c in PARSED_COLUMNS
    )
    reference = expected.select("*", *aliased_columns(is_supported=IS_SUPPORTED)).alias(
        "given"
    )
    is_correct = (
        f"IF(is_supported, {columns_match}, read.question_kind = '{UNSUPPORTED}')"
    )
    return reference.join(actual.alias("read"), "question_text").agg(
        *aliased_columns(
            question_count="count(*)",
            agreeing_share=ratio(f"count_if({is_correct})", "count(*)"),
            unsupported_count="count_if(NOT is_supported)",
            rightly_refused=f"count_if(NOT is_supported AND {is_correct})",
        )
    )


def _find_entity_mentions(questions: DataFrame, entities: DataFrame) -> DataFrame:
    """Collect each question's entity mentions in their original spelling, longest first."""
    documents = questions.selectExpr(
        "question_text AS source_job_id", f"{clean('question_text')} AS title"
    )
    catalog = entities.selectExpr(
        "filter AS skill_id", "name AS canonical_skill_name", "aliases"
    )
    term_char = f"[{TERM_CHARACTERS}{_NON_BREAKING_SPACE}]"
    pattern = rf"concat(r'(?<!{term_char})\Q', replace(spelled, r'\E', r'\E\\E\Q'), r'\E(?!{term_char})')"
    mention = """struct(
        -length(spelled), extraction_method = 'alias' AS is_alias,
        IF(skill_id IN ('employer', 'municipality'), evidence_text, canonical_skill_name) AS value,
        skill_id AS filter, evidence_text, spelled, pattern
    )"""
    return (
        extract_skills(documents.selectExpr("*", "'' AS description"), catalog)
        .select(
            "*",
            *aliased_columns(
                spelled=f"replace(evidence_text, ' ', '{_NON_BREAKING_SPACE}')",
                pattern=pattern,
            ),
        )
        .groupBy(*aliased_columns(question_text="source_job_id"))
        .agg(*aliased_columns(mentions=f"sort_array(collect_list({mention}))"))
    )


def _protect_mentions(text: str) -> str:
    return f"aggregate(mentions, nvl({text}, ''), (t, m) -> replace(t, m.evidence_text, m.spelled))"


def _without(text: str, mentions: str) -> str:
    return f"aggregate({mentions}, {text}, (t, m) -> regexp_replace(t, m.pattern, ' '))"


def _extract_filter_clauses() -> str:
    """Build an expression that parses each clause into a ``filter`` and ``value`` struct."""
    cue_filter = first_match(
        {name: f"cue RLIKE '(?i)^(?:{cues})$'" for name, cues in _FILTER_CUES.items()}
    )
    is_candidate = f"m.spelled = said AND (m.filter = {cue_filter} OR cue RLIKE '(?i)^(?:{_AMBIGUOUS_CUES})$')"
    candidates = f"transform(filter(mentions, m -> {is_candidate}), (m, i) -> (m.filter != {cue_filter}, i, m))"
    best_mention = f"array_min({candidates}).m"
    level_pattern = "(?i)^(.*) level$"
    clause_text = f"""trim(BOTH '"' FROM replace(said, '{_NON_BREAKING_SPACE}', ' '))"""
    clause = f"""IF(lower(cue) = 'at' AND said RLIKE '{level_pattern}',
        ('experience_level' AS filter, regexp_extract({clause_text}, '{level_pattern}') AS value),
        (nvl({best_mention}.filter, {cue_filter}) AS filter, nvl({best_mention}.value, {clause_text}) AS value)
    )"""
    cues, values = (
        f"regexp_extract_all(asked, r'{_CLAUSE}', {group})" for group in (1, 2)
    )
    return f"zip_with({cues}, {values}, (cue, said) -> {clause})"


def _extract_filter_value(filter_name: str) -> str:
    """Resolve a filter from a clause, falling back to other mentions, then label rule keywords."""
    sources = [
        f"get(filter({x}, m -> m.filter = '{filter_name}'), 0).value"
        for x in ("clauses", "passing")
    ]
    if rules := LABEL_RULES.get(filter_name):
        sources.append(f"nullif({rules.label('plain')}, {literal(rules.fallback)})")
    return f"coalesce({', '.join(sources)})"


def _infer_group_by() -> str:
    """Infer the group-by dimension from the first known noun, or null if it refers to the ads."""
    first_noun = rf"regexp_extract(plain, r'(?<!-)\b({'|'.join([*_FACT_NOUNS.values(), _AD_NOUNS])})\b')"
    return first_match(
        {
            dimension: f"{first_noun} RLIKE '^(?:{nouns})$'"
            for dimension, nouns in _FACT_NOUNS.items()
        }
    )


def _classify_question_kind() -> str:
    is_about_ads = rf"plain RLIKE r'^\W*\w+\b(?:(?!\b(?:are|is|about|be|for)\b).)*\b(?:{_AD_NOUNS})\b'"
    return rf"""CASE
        WHEN plain RLIKE r'\b(?:{_OUT_OF_SCOPE_PATTERN})\b' THEN '{UNSUPPORTED}'
        WHEN plain RLIKE r'^(?:how many|are there|is there|count)\b'
            THEN IF({is_about_ads} AND fact IS NULL, 'count', '{UNSUPPORTED}')
        WHEN asked != glued THEN 'similar'
        WHEN fact IS NOT NULL THEN 'top'
        WHEN {is_about_ads} THEN 'similar'
        ELSE '{UNSUPPORTED}'
    END"""


def _extract_unparsed_words() -> str:
    keywords = (
        rf"{term}\w*" if term not in rule.words else term
        for rules in LABEL_RULES.values()
        for rule in rules.rules.values()
        for term in (*rule.substrings, *rule.words)
    )
    known_pattern = "|".join([*keywords, *_FACT_NOUNS.values(), r"\d+"])
    remaining_words = words(rf"regexp_replace(plain, r'\b(?:{known_pattern})\b', ' ')")
    return f"array_except({remaining_words}, array({string_literals(QUESTION_STOP_WORDS)}))"
