"""Role family, experience level and working language, derived from ordered keyword rules."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from jobtide.functions.expressions import any_of, first_match, literal, aliased_columns
from jobtide.functions.numbers import ratio
from jobtide.functions.text import contains_word, fold_case


@dataclass(frozen=True)
class Rule:
    """Matches any of ``substrings``, any whole word in ``words``, or all terms in ``together``."""

    substrings: tuple[str, ...] = ()
    words: tuple[str, ...] = ()
    together: tuple[str, ...] = ()

    def matches(self, lower_text: str) -> str:
        """Build the SQL predicate that applies this rule to lower-cased text."""

        def contains(term: str) -> str:
            return f"contains({lower_text}, {literal(term.lower())})"

        conditions = [contains(term) for term in self.substrings]
        conditions += [contains_word(lower_text, word.lower()) for word in self.words]
        if self.together:
            conditions.append(" AND ".join(map(contains, self.together)))
        return any_of(conditions)


@dataclass(frozen=True)
class RuleSet:
    """Case-insensitive labelling rules for ``column``. The first matching rule takes precedence."""

    column: str
    rules: Mapping[str, Rule]
    fallback: str

    @property
    def labels(self) -> list[str]:
        """All possible labels, including the fallback."""
        return [*self.rules, self.fallback]

    def label(self, lower_text: str) -> str:
        """Build the SQL expression that labels lower-cased text; null text gets the fallback."""
        conditions = {
            label: rule.matches(lower_text) for label, rule in self.rules.items()
        }
        return first_match(conditions, otherwise=literal(self.fallback))


# The labels and their keywords, in order of precedence.
LABEL_RULES = {
    "role_family": RuleSet(
        "title",
        {
            "Computer Vision": Rule(("computer vision", "imaging")),
            "Data Engineering": Rule(("data engineer", "data platform")),
            "Applied AI": Rule(("machine learning",), words=("ai",)),
            "Analytics": Rule(("analy",), words=("bi",)),
            "Software Engineering": Rule(("developer", "software")),
        },
        fallback="Other",
    ),
    "experience_level": RuleSet(
        "title",
        {
            "Graduate": Rule(("graduate",)),
            "Junior": Rule(("junior",)),
            "Early Career": Rule(("early-career", "early career")),
            "Senior": Rule(("senior",), words=("lead",)),
            "Mid-Level": Rule(("mid-level",)),
        },
        fallback="Unclear",
    ),
    "working_language": RuleSet(
        "description",
        {
            "English and Veldrian": Rule(together=("english", "veldrian")),
            "English": Rule(("english",)),
            "Veldrian": Rule(("veldrian",)),
        },
        fallback="Unclear",
    ),
}


def with_rule_labels(
    ads: DataFrame, rule_sets: Mapping[str, RuleSet] = LABEL_RULES
) -> DataFrame:
    """Add one label column per rule set, and a ``label_source`` that marks them as derived."""
    lower_cols = {
        f"_lower_{rules.column}": fold_case(rules.column)
        for rules in rule_sets.values()
    }
    labels = {
        name: rules.label(f"_lower_{rules.column}") for name, rules in rule_sets.items()
    }
    return (
        ads.select("*", *aliased_columns(**lower_cols))
        .select("*", *aliased_columns(**labels, label_source="'derived'"))
        .drop(*lower_cols)
    )


def get_latest_hand_labels(labels: DataFrame) -> DataFrame:
    """Return the latest manual labels for each ad."""
    fields = ", ".join(
        c for c in labels.columns if c not in ("label_id", "source_job_id")
    )
    return (
        labels.groupBy("source_job_id")
        .agg(*aliased_columns(latest=f"max_by(struct({fields}), label_id)"))
        .select("source_job_id", "latest.*")
    )


def score_labels(predictions: DataFrame, manual_labels: DataFrame) -> DataFrame:
    """Compute precision and recall for each label value over the manually labelled ads."""
    pairs = ", ".join(
        f"'{name}', hand.{name}, predicted.{name}" for name in LABEL_RULES
    )
    confusion = (
        predictions.alias("predicted")
        .join(get_latest_hand_labels(manual_labels).alias("hand"), "source_job_id")
        .selectExpr(
            f"stack({len(LABEL_RULES)}, {pairs}) AS (label_name, expected, actual)"
        )
        .where("expected IS NOT NULL")
        .groupBy("label_name", "expected", "actual")
        .agg(*aliased_columns(ads="count(*)"))
    )
    return (
        confusion.selectExpr(
            "*", "explode(array_distinct(array(expected, actual))) AS label_value"
        )
        .groupBy("label_name", "label_value")
        .agg(
            *aliased_columns(
                labelled_count="sum(IF(expected = label_value, ads, 0))",
                predicted_count="sum(IF(actual = label_value, ads, 0))",
                correct_count="sum(IF(expected = actual, ads, 0))",
            )
        )
        .select(
            "*",
            *aliased_columns(
                precision_rate=ratio("correct_count", "predicted_count"),
                recall_rate=ratio("correct_count", "labelled_count"),
            ),
        )
    )
