"""Evaluate label classifiers and skill discovery on held-out data."""

from collections import Counter

import pytest

from jobtide.operators.learning import TextClassifier
from jobtide.plans import learning
from jobtide.sources.store import TableStore
from tests.model import warehouse as model
from tests.support import (
    make_current_ad,
    collect_dicts,
    job_name,
    read_tables,
    sample_dir,
    collect_tuples,
    write_tables,
)

# Per job: the required margin over the majority-class baseline with 150 training ads, and the
# minimum accuracy with 1,500.
TARGETS = {
    learning.learn_role_family: (0.15, 0.8),
    learning.learn_experience_level: (0.0, 0.65),
    learning.learn_working_language: (0.1, 0.8),
}


def get_label_name(job):
    return job.__name__.removeprefix("learn_")


def join_labels_and_predictions(job, tables, predictions):
    """Yield each ad with its manual label, expected data split and prediction row."""
    manual_labels = model.get_manual_labels(tables)
    predictions_by_id = {row[0]: row for row in collect_tuples(predictions)}
    assert (
        len(predictions_by_id)
        == len(collect_tuples(predictions))
        == len(tables["current_ads"])
    )
    for ad in model.ads(tables):
        row = manual_labels.get(ad["source_job_id"], {})
        label = row.get(get_label_name(job))
        split = (
            "unlabelled" if label is None else "test" if row["held_out"] else "train"
        )
        yield ad, label, split, predictions_by_id[ad["source_job_id"]]


def compute_accuracy_and_baseline(rows):
    rows_with_description = [
        (label, split, row) for ad, label, split, row in rows if ad["description"]
    ]
    test_pairs = [
        (label, row[2])
        for label, split, row in rows_with_description
        if split == "test"
    ]
    majority_count = max(Counter(label for label, _ in test_pairs).values())
    return sum(label == prediction for label, prediction in test_pairs) / len(
        test_pairs
    ), majority_count / len(test_pairs)


@pytest.mark.parametrize("job", TARGETS, ids=job_name)
def test_every_ad_gets_a_label_seen_in_training(job, data_dir, result):
    rows = list(join_labels_and_predictions(job, read_tables(data_dir), result))
    train_labels = [label for _, label, split, _ in rows if split == "train"]
    predictions_by_text = {}
    for ad, _, split, (_, data_split, *prediction, label_source) in rows:
        assert (data_split, label_source) == (split, "inferred")
        assert prediction[0] in train_labels and 0 < prediction[1] <= 1
        assert (
            predictions_by_text.setdefault((ad["title"], ad["description"]), prediction)
            == prediction
        )
    if len(train_labels) >= 150:
        accuracy, baseline = compute_accuracy_and_baseline(rows)
        assert accuracy > baseline + TARGETS[job][0]


@pytest.mark.parametrize("job", [learning.discover_skill_terms], ids=job_name)
def test_proposals_exclude_known_skills_and_include_evidence(job, data_dir, result):
    catalog = read_tables(data_dir)["known_skills"]
    known_names = {skill["canonical_skill_name"].lower() for skill in catalog}
    for row in collect_dicts(result):
        assert row["term"] not in known_names and 0 < row["confidence"] <= 1
        assert (
            row["term"] == row["evidence_text"].lower()
            and "@" not in row["evidence_text"]
        )


@pytest.mark.parametrize("learner", TARGETS, ids=job_name)
def test_accuracy_with_large_training_set_meets_target_and_is_reported(
    spark, tmp_path, learner
):
    data_dir = sample_dir("sf0.1")
    predictions = learner(spark, data_dir, str(tmp_path)).toArrow()
    measured = compute_accuracy_and_baseline(
        join_labels_and_predictions(learner, read_tables(data_dir), predictions)
    )
    assert measured[0] >= TARGETS[learner][1]
    [reported] = collect_tuples(
        TableStore(spark, str(tmp_path)).read(f"{get_label_name(learner)}_accuracy")
    )
    assert reported[1:] == pytest.approx(measured)


def test_held_out_labels_do_not_influence_predictions(spark, tmp_path):
    tables = read_tables(sample_dir("sf0.01"))
    corrupted_labels = [
        (
            row | {"role_family": "Wrong"}
            if row["held_out"] and row["role_family"]
            else row
        )
        for row in tables["ad_labels"]
    ]
    corrupted_dir = write_tables(
        tmp_path, current_ads=tables["current_ads"][::-1], ad_labels=corrupted_labels
    )
    expected, actual = (
        sorted(collect_tuples(learning.learn_role_family(spark, data_dir)))
        for data_dir in (sample_dir("sf0.01"), corrupted_dir)
    )
    assert expected == actual


def test_predictions_are_null_without_training_data(spark, data_dirs, tmp_path):
    data_dir = write_tables(
        tmp_path, current_ads=read_tables(data_dirs["awkward"])["current_ads"]
    )
    rows = collect_tuples(learning.learn_role_family(spark, data_dir))
    assert {row[1:] for row in rows} == {("unlabelled", None, None, "inferred")}


def test_weak_feature_in_large_vocabulary_still_determines_prediction(spark):
    def make_examples(count, label, features_expr):
        ids_df = spark.range(count).selectExpr(
            f"'{label}{count}-' || id AS source_job_id"
        )
        return ids_df.selectExpr(
            "*", f"{features_expr} AS features", f"'{label}' AS label"
        )

    strong_features_expr = "transform(sequence(1, 21000), n -> 'strong' || n)"
    train_df = (
        make_examples(8, "a", strong_features_expr)
        .union(make_examples(5, "b", "array('weak')"))
        .union(make_examples(7, "b", "array('x')"))
    )
    model = TextClassifier.fit(train_df.union(make_examples(30, "c", "array('x')")))
    test_df = make_examples(1, "weak", "array('weak')").union(
        make_examples(1, "none", "array('unseen')")
    )
    assert model.weights.count() > 21_000
    assert (
        dict(collect_tuples(model.predict(test_df).select("label", "prediction")))[
            "weak"
        ]
        == "b"
    )
    assert (
        len({row["confidence"] for row in collect_dicts(model.predict(test_df))}) == 2
    )


def test_classifier_supports_more_than_100_labels(spark):
    train_df = spark.range(505, numPartitions=2).selectExpr(
        "id AS source_job_id",
        "string(id % 101) AS label",
        "array('word' || label) AS features",
    )
    predictions = collect_dicts(TextClassifier.fit(train_df).predict(train_df))
    assert sum(row["prediction"] == row["label"] for row in predictions) > 0.9 * 505


def test_discovers_multi_word_skill(spark, tmp_path):
    known_names = ["Alpha", "Beta Flow", "Gamma", "Delta"]
    long_name = "Grand Unified Data Mesh Kit"
    names = [*known_names, long_name] * 2
    texts = [
        f"Tools: {a}, {b} and {c}." for a, b, c in zip(names, names[1:], names[2:])
    ]
    data_dir = write_tables(
        tmp_path,
        current_ads=[
            make_current_ad(str(n), description=text) for n, text in enumerate(texts)
        ],
        known_skills=[
            {"skill_id": 1, "canonical_skill_name": name} for name in known_names
        ],
        skill_catalog=[{"skill_id": 1, "canonical_skill_name": long_name}],
    )
    top_candidate = collect_dicts(learning.evaluate_skill_discovery(spark, data_dir))[0]
    assert (
        top_candidate["spelling"],
        top_candidate["catalog_name"],
        top_candidate["verdict"],
    ) == (long_name, long_name, "propose")


def test_rediscovers_skills_removed_from_catalog(spark, tmp_path):
    tables = read_tables(sample_dir("sf0.01"))
    held_out_skills = tables["skill_catalog"][::4]
    known_skills = [
        skill for skill in tables["skill_catalog"] if skill not in held_out_skills
    ]
    data_dir = write_tables(
        tmp_path, current_ads=tables["current_ads"], known_skills=known_skills
    )
    proposals = collect_dicts(learning.discover_skill_terms(spark, data_dir))

    held_out_terms = {
        t.lower()
        for s in held_out_skills
        for t in [s["canonical_skill_name"], *s["aliases"]]
        if t
    }
    mentions = model.extract_ad_skills(tables | {"skill_catalog": held_out_skills})
    recurring_terms = {
        term
        for term, ad_count in Counter(row[-1].lower() for row in mentions).items()
        if ad_count > 1
    }
    proposed_terms = {row["term"] for row in proposals}
    assert len(proposed_terms & recurring_terms) >= 0.9 * len(recurring_terms) > 20
    assert len(proposed_terms & held_out_terms) >= 0.9 * len(proposed_terms)
