"""Label classification and skill discovery from ad text, and evaluation of the keyword rules."""

import logging

from pyspark.sql import DataFrame, SparkSession

from jobtide.functions.expressions import aliased_columns
from jobtide.operators import discovery
from jobtide.operators.labels import score_labels
from jobtide.operators.learning import TextClassifier, held_out_accuracy, label_examples
from jobtide.operators.skills import get_skill_terms
from jobtide.plans.warehouse import classify_ads_by_rules, read_ads
from jobtide.sources.scratch import materialize, scratch_folder
from jobtide.sources.store import TableStore
from jobtide.sources.tables import AD_LABELS, KNOWN_SKILLS, SKILL_CATALOG

_LOGGER = logging.getLogger(__name__)


def learn_label(
    spark: SparkSession, data_dir: str, label_name: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier for one label on the training split and predict it for every ad.

    Writes ``<label_name>_predictions``, and ``<label_name>_accuracy`` for the held-out ads.
    """
    ads = read_ads(spark, data_dir, "title", "description")
    examples = label_examples(ads, AD_LABELS.read(spark, data_dir), label_name)
    with (
        scratch_folder(spark, "examples") as scratch,
        TableStore(spark, output_dir).transaction() as tables,
    ):
        examples = materialize(examples, scratch)
        model = TextClassifier.fit(examples.where("data_split = 'train'"), scratch)
        predictions = tables.replace(
            f"{label_name}_predictions", model.predict(examples)
        )
        accuracy = tables.replace(
            f"{label_name}_accuracy", held_out_accuracy(predictions)
        )
    _LOGGER.info("%s on the held-out ads: %s", label_name, accuracy.first().asDict())
    return predictions.selectExpr(
        "source_job_id",
        "data_split",
        f"prediction AS predicted_{label_name}",
        "confidence",
        "'inferred' AS label_source",
    )


def learn_role_family(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict every ad's role family from hand-labelled examples."""
    return learn_label(spark, data_dir, "role_family", output_dir)


def learn_experience_level(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict every ad's experience level from hand-labelled examples."""
    return learn_label(spark, data_dir, "experience_level", output_dir)


def learn_working_language(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict every ad's working language from hand-labelled examples."""
    return learn_label(spark, data_dir, "working_language", output_dir)


def evaluate_rule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision and recall of the keyword rules against the manual labels."""
    return score_labels(
        classify_ads_by_rules(spark, data_dir), AD_LABELS.read(spark, data_dir)
    )


def discover_skill_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate technical skills not in ``known_skills``, with confidence and evidence."""
    ads = read_ads(spark, data_dir, "title", "description")
    candidates = discovery.discover_skill_terms(ads, KNOWN_SKILLS.read(spark, data_dir))
    return candidates.where("verdict = 'propose'").selectExpr(
        "term", "ad_count", "confidence", "evidence_job_id", "spelling AS evidence_text"
    )


def evaluate_skill_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run skill discovery with an incomplete catalogue and match the candidates to the full one.

    ``catalog_name`` is null for a term that has no match in the full catalogue.
    """
    ads = read_ads(spark, data_dir, "title", "description")
    candidates = discovery.discover_skill_terms(ads, KNOWN_SKILLS.read(spark, data_dir))
    terms = get_skill_terms(SKILL_CATALOG.read(spark, data_dir))
    catalog_names = terms.groupBy("term").agg(
        *aliased_columns(catalog_name="min(canonical_skill_name)")
    )
    return candidates.join(catalog_names, "term", "left").orderBy(
        candidates["confidence"].desc(), "term"
    )
