"""Reference model for the warehouse: staging, dimensions, skills and labels."""

import json
import math
from collections import Counter
from functools import cache

import regex

from tests.model import values as v

LABEL_NAMES = ("role_family", "experience_level", "working_language")

_WHOLE_WORD = r"(?<![\p{{L}}\p{{Nd}}]){}(?![\p{{L}}\p{{Nd}}])".format
_ROLE_FAMILY_PATTERNS = {
    "Computer Vision": "computer vision|imaging",
    "Data Engineering": "data engineer|data platform",
    "Applied AI": "machine learning|" + _WHOLE_WORD("ai"),
    "Analytics": "analy|" + _WHOLE_WORD("bi"),
    "Software Engineering": "developer|software",
    "Other": "",
}
_EXPERIENCE_LEVEL_PATTERNS = {
    "Graduate": "graduate",
    "Junior": "junior",
    "Early Career": "early[- ]career",
    "Senior": "senior|" + _WHOLE_WORD("lead"),
    "Mid-Level": "mid-level",
    "Unclear": "",
}
_LANGUAGE_PATTERNS = {
    "English and Veldrian": "english.*veldrian|veldrian.*english",
    "English": "english",
    "Veldrian": "veldrian",
    "Unclear": "",
}


def _match_label(text, patterns):
    lowercased = "".join(character.lower()[0] for character in text or "")
    return next(
        label
        for label, pattern in patterns.items()
        if regex.search(pattern, lowercased)
    )


def parse_ad(payload):
    ad = v.as_object(v.parse_json(payload))
    employer = v.as_object(ad.get("employer"))
    title = v.normalise_whitespace(ad.get("title"))
    description = v.normalise_whitespace(ad.get("description"))
    name = v.normalise_whitespace(employer.get("name"))
    org_number = v.normalise_whitespace(employer.get("orgnr"))
    org_number = org_number and org_number.upper().replace(" ", "")
    position_count = (
        v.as_string(ad and json.loads(payload, parse_int=str).get("positionCount"))
        or ""
    )
    levels = ("country", "county", "municipality", "city")
    locations = [
        [v.normalise_whitespace(v.as_object(location).get(level)) for level in levels]
        for location in v.as_list(ad.get("workLocations"))
    ]
    locations = [
        tuple((part or "unknown").upper() for part in location)
        for location in locations
        if any(location)
    ]
    published = v.parse_timestamp(ad.get("published"))
    expires = v.parse_timestamp(ad.get("expires"))
    identifiers = [org_number and f"org:{org_number}", name and f"name:{name.lower()}"]
    return {
        "title": title,
        "description": description,
        "employer_name": name,
        "organisation_number": org_number,
        "identifiers": set(filter(None, identifiers)),
        "employer_key": identifiers[0] or identifiers[1],
        "sector": v.normalise_whitespace(ad.get("sector")),
        "employment_type": v.normalise_whitespace(ad.get("engagementType")),
        "source_url": v.normalise_whitespace(ad.get("sourceUrl")),
        "publication_date": published and published.date(),
        "expiry_date": expires and expires.date(),
        "position_count": (
            int(position_count)
            if regex.fullmatch("[0-9]{1,9}", position_count)
            else None
        ),
        "places": list(dict.fromkeys(locations)),
        "city": next(
            (location[3] for location in locations if location[3] != "UNKNOWN"), None
        ),
        "categories": [v.as_object(entry) for entry in v.as_list(ad.get("categories"))],
        "role_family": _match_label(title, _ROLE_FAMILY_PATTERNS),
        "experience_level": _match_label(title, _EXPERIENCE_LEVEL_PATTERNS),
        "working_language": _match_label(description, _LANGUAGE_PATTERNS),
    }


def ads(tables):
    return [
        row
        | parse_ad(row["current_payload"])
        | {"open": row["source_status"] == "ACTIVE"}
        for row in tables["current_ads"]
    ]


@cache
def _term_pattern(term):
    word_char = r"[\p{L}\p{Nd}+#]"
    term = v.normalise_whitespace(term)
    return term and regex.compile(
        f"(?i)(?<!{word_char}){regex.escape(term)}(?!{word_char})"
    )


def find_skills(ad, catalog):
    for skill in catalog:
        terms = [skill["canonical_skill_name"], *(skill["aliases"] or [])]
        matches = sorted(
            (
                field != "title",
                match.start(),
                -len(match[0]),
                field,
                match[0],
                term_index == 0,
            )
            for term_index, pattern in enumerate(map(_term_pattern, terms))
            for field in ("title", "description")
            if pattern and (match := pattern.search(ad[field] or ""))
        )
        if matches:
            method = "name" if any(match[5] for match in matches) else "alias"
            yield skill["skill_id"], skill["canonical_skill_name"], method, *matches[0][
                3:5
            ]


def stage_job_ads(tables):
    columns = """source_job_id title description employer_name organisation_number sector
        employment_type source_url publication_date expiry_date position_count open first_seen_at
        last_seen_at"""
    return [v.select_columns(ad, columns) for ad in ads(tables)]


def dim_employers(tables):
    sorted_ads = v.deduplicate_and_sort(ads(tables), "source_job_id")
    sorted_ads.sort(key=lambda ad: ad["last_seen_at"], reverse=True)
    for key, group in v.group_by(sorted_ads, "employer_key").items():
        if key:
            columns = ("organisation_number", "employer_name", "sector")
            latest_values = [
                next((ad[column] for ad in group if ad[column]), None)
                for column in columns
            ]
            yield key, *latest_values, len(group), sum(ad["open"] for ad in group)


def resolve_employers(tables):
    identified_ads = [ad for ad in ads(tables) if ad["identifiers"]]
    components = []
    for ad in identified_ads:
        overlapping = [
            component for component in components if component & ad["identifiers"]
        ]
        components = [c for c in components if c not in overlapping] + [
            ad["identifiers"].union(*overlapping)
        ]
    for component in components:
        job_ids = [
            ad["source_job_id"]
            for ad in identified_ads
            if ad["identifiers"] & component
        ]
        name_count = sum(identifier.startswith("name:") for identifier in component)
        yield from (
            (
                job_id,
                min(component),
                len(job_ids),
                name_count,
                len(component) - name_count,
            )
            for job_id in job_ids
        )


def dim_locations(tables):
    """Return the location dimension rows, omitting ``location_id``."""
    ad_counts = Counter(location for ad in ads(tables) for location in ad["places"])
    open_ad_counts = Counter(
        location for ad in ads(tables) if ad["open"] for location in ad["places"]
    )
    return [
        (*location, count, open_ad_counts[location])
        for location, count in ad_counts.items()
    ]


def ad_locations(tables):
    """Return one row per ad and location, omitting ``location_id``."""
    return [(ad["source_job_id"],) for ad in ads(tables) for _ in ad["places"]]


def ad_occupations(tables):
    for ad in ads(tables):
        entries = []
        for entry in ad["categories"]:
            score = entry.get("score")
            score = (
                float(score)
                if type(score) in (int, float) and math.isfinite(score)
                else None
            )
            entries.append(
                (
                    *(
                        v.normalise_whitespace(entry.get(k))
                        for k in ("type", "code", "name")
                    ),
                    score,
                )
            )
        entries = [entry for entry in entries if entry[0] and entry[1]]
        entries.sort(key=lambda entry: math.inf if entry[3] is None else -entry[3])
        for code_entries in v.group_by(entries, lambda entry: entry[:2]).values():
            yield ad["source_job_id"], *code_entries[0], code_entries[0] is entries[0]


def extract_ad_skills(tables):
    """Return one row per ad and matched skill, omitting ``confidence``."""
    catalog = tables["skill_catalog"]
    return [
        (ad["source_job_id"], *skill)
        for ad in ads(tables)
        for skill in find_skills(ad, catalog)
    ]


def classify_ads_by_rules(tables):
    return [
        (ad["source_job_id"], *map(ad.get, LABEL_NAMES), "derived")
        for ad in ads(tables)
    ]


def role_location_summary(tables):
    job_ids_by_group = {("total", "(all)", "(all)", "(all)"): set()}
    for ad in ads(tables):
        for _, county, _, city in (
            (ad["places"] or [["UNKNOWN"] * 4]) if ad["open"] else []
        ):
            for depth, grain in enumerate(("total", "family", "county", "city")):
                rollup_keys = (ad["role_family"], county, city)[:depth]
                group = (grain, *rollup_keys, *["(all)"] * (3 - depth))
                job_ids_by_group.setdefault(group, set()).add(ad["source_job_id"])
    return [(*group, len(ids)) for group, ids in job_ids_by_group.items()]


def coverage_report(tables):
    rows = ads(tables)
    fallback_values = {
        "city": None,
        "role_family": "Other",
        "working_language": "Unclear",
        "experience_level": "Unclear",
    }
    yield (
        *(len(rows), len(list(dim_employers(tables))), len(dim_locations(tables))),
        len({skill[1] for skill in extract_ad_skills(tables)}),
        *(
            v.percent(sum(ad[c] != fallback for ad in rows), len(rows))
            for c, fallback in fallback_values.items()
        ),
    )


def _edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (left_char != right_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def cluster_spellings(names, max_edits=2, characters_per_edit=5):
    def are_similar(name, other):
        max_distance = min(max_edits, max(len(name), len(other)) // characters_per_edit)
        return (
            abs(len(name) - len(other)) <= max_distance
            and 0 < _edit_distance(name, other) <= max_distance
        )

    name_counts = Counter(sorted(names))
    neighbours = {
        name: [other for other in name_counts if are_similar(name, other)]
        for name in name_counts
    }
    for name in name_counts:
        cluster = [name]
        for member in cluster:
            cluster += [other for other in neighbours[member] if other not in cluster]
        yield name, name_counts[name], neighbours[name], max(
            sorted(cluster), key=name_counts.get
        )


def find_employer_spellings(tables):
    return cluster_spellings(
        ad["employer_name"].lower() for ad in ads(tables) if ad["employer_name"]
    )


def build_warehouse(tables):
    employer_names = {row[0]: row[2] for row in dim_employers(tables)}
    for ad in ads(tables):
        yield (
            *v.select_columns(ad, "source_job_id title employer_key"),
            *(employer_names.get(ad["employer_key"]), ad["city"], len(ad["places"])),
            *map(ad.get, LABEL_NAMES),
            sorted({skill[1] for skill in find_skills(ad, tables["skill_catalog"])}),
            *v.select_columns(ad, "publication_date expiry_date open"),
        )


def build_enriched_ads(tables):
    """Yield each ad enriched with its six fact fields: employer, city, skills and three labels."""
    employer_names = {row[0]: row[2] for row in dim_employers(tables)}
    for ad in ads(tables):
        employer = employer_names.get(ad["employer_key"])
        facts = get_ad_facts(ad, tables) | {"employer": [employer] if employer else []}
        facts["city"] = [city for city in facts["city"] if city != "UNKNOWN"]
        yield ad | {"employer": employer, "skills": facts["skills"], "facts": facts}


def get_ad_facts(ad, tables):
    return {
        "city": sorted({location[3] for location in ad["places"]}),
        "skills": sorted(
            {skill[1] for skill in find_skills(ad, tables["skill_catalog"])}
        ),
        **{name: [ad[name]] for name in LABEL_NAMES},
    }


def redact(text):
    if text is None:
        return None, 0
    text, email_count = regex.subn(
        r"(?a)[\w.%+-]+@[A-Za-z\d-]+(\.[A-Za-z\d-]+)+", "[email]", text
    )
    text, phone_count = regex.subn(r"(?a)\+\d( ?\d){7,}", "[phone]", text)
    return text, email_count + phone_count


def publish_open_vacancies(tables):
    for ad in (ad for ad in build_enriched_ads(tables) if ad["open"]):
        (*texts, url), redaction_counts = zip(
            *map(redact, v.select_columns(ad, "title description employer source_url"))
        )
        yield (
            *(
                ad["source_job_id"],
                *texts,
                ad["facts"]["city"],
                *map(ad.get, LABEL_NAMES),
            ),
            *(
                *v.select_columns(ad, "skills publication_date expiry_date"),
                url,
                sum(redaction_counts),
            ),
        )


def get_manual_labels(tables):
    return {
        row["source_job_id"]: row
        for row in v.deduplicate_and_sort(tables["ad_labels"], "label_id")
    }


def evaluate_rule_labels(tables):
    manual_labels = get_manual_labels(tables)
    for name in LABEL_NAMES:
        pairs = [
            (manual_labels.get(ad["source_job_id"], {}).get(name), ad[name])
            for ad in ads(tables)
        ]
        pairs = [pair for pair in pairs if pair[0] is not None]
        for value in {value for pair in pairs for value in pair}:
            labelled, predicted = (
                sum(pair[i] == value for pair in pairs) for i in (0, 1)
            )
            true_positives = pairs.count((value, value))
            precision_recall = (
                true_positives / count if count else None
                for count in (predicted, labelled)
            )
            yield name, value, labelled, predicted, true_positives, *precision_recall
