"""Small, skewed test tables that cover edge cases.

One ad, feed, employer and role family each account for at least a third of the rows. All data is
synthetic, including the contact details, the credentials in URLs and the malformed JSON.
"""

import hashlib
import json
from datetime import UTC, date, datetime, timedelta
from random import Random

START = datetime(2025, 11, 30, 23, 30, tzinfo=UTC)
FEED_URL = "https://jobs.example/v2/changes"

_JOB_IDS = (
    ["busy"] * 16 + [f"ad-{n}" for n in range(26)] + ["Ad-1", "\t", "😀", "～", " "]
)
_STATUSES = (
    ["ACTIVE"] * 14 + ["INACTIVE"] * 7 + [None, "", "\u2003\x1f", " ACTIVE", "active"]
)
_TITLES = [
    "Junior Data Engineer",
    " Senior\u00a0AI\tLead ",
    "Early Career BI-utvikler (80%)",
    "UNDERGRADUATE imaging 😀 c++",
    "Leader of Maid Services",
    "Mid-Level Software Developer, .NET",
    "Åi lead2 early-career analyst",
    "Ø",
]
_SENTENCES = [
    "We work in English.",
    "Papers are in VELDRIAN.",
    "<p>Tools: C, c++;C#/Power  BI.</p>",
    "ASP.NET is not (.net), and 😀R is R.",
    "We like måvel, MAVEL and power bi2.",
    "It's 100% ${remote} \\ friendly\x1f.",
    "Write to kim@mail.example or call +999 1234 5678.",
    "Go -> ø, go!",
    "Filler\x00 words. " * 400 + "Tableau comes last.",
]
_EMPLOYER_NAMES = ["Acme"] * 5 + [
    " ACME ",
    "Acme\u2003Labs",
    "Børs",
    "Cato",
    "Dill",
    "Unknown",
    "",
    None,
    7,
]
_ORGANISATION_NUMBERS = ["a 1", "A1", "B2", "C3", None, None, None, 12]
_TIMESTAMPS = [
    "2026-01-31T23:30:00-01:00",
    "2026-02-01T00:30:00.1234567+02:00",
    "2025-12-01t10:00:00z",
    "2026-03-01T10:00:00-00:30",
    "2026-03-01T10:00:00+23:59",
    "1969-12-31T23:59:59Z",
    "2026-02-30T10:00:00Z",
    "2026-01-01T10:00:00",
    "2026-01-01T10:00:00Z\n",
    "soon",
    20260101,
    None,
]
_EXTRAS = [
    *[""] * 12,
    ', "extras": {"😀": 1.0, "～": [1e22, -0.0, 1E-7, 123456789012345678901234567890123456789012]}',
    ', "extras": [{"contactList": null}, {"contact\\u004cist": "a\\u0040b.example"}]',
    ', "contactList": [{"name": "Kim Madeup", "phone": NaN}]',
    ', "contactList": null',
    ', "ContactList": 1e999',
    ', "title": "Repeated key wins", "": null',
    ', "positionCount": -0',
]
_MALFORMED_PAYLOADS = [
    '{"title": "cut',
    "[]",
    "null",
    '"text"',
    "{} x",
    "{'a': 1}",
    "",
    " {} ",
    '{"a": NaN}',
]
_CLAIM_VALUES = {
    "quote": ["we  WORK in\u00a0english", "e", "100%", "analyst we"],
    "city": ["nord", "Sør ", "unknown"],
    "employer": ["acme", "Børs", "acme labs"],
    "role_family": ["other", "Data"],
    "experience_level": ["Unclear", "senior"],
    "working_language": ["english", "unclear"],
    "skills": ["c", "power\tbi", "go", "måvel"],
}


def tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all input tables. Columns omitted from a row are null."""
    rng = Random(seed)
    events = _make_events(rng)
    return {
        "feed_events": events,
        "current_ads": _current(rng, events),
        "state_requests": _make_requests(rng, events),
        "deliveries": _make_deliveries(rng, events),
        "ingest_runs": _make_runs(rng),
        "feed_pages": _make_pages(rng),
        "feed_progress": _make_progress(rng),
        "job_ads": _make_job_ads(rng),
        "skill_catalog": _make_catalog(),
        "ad_labels": _make_labels(rng),
        "ad_vectors": [
            {"source_job_id": job_id, "embedding": _make_vector(rng)}
            for job_id in sorted(set(_JOB_IDS))[2:]
        ],
        "search_questions": (questions := _make_questions(rng)),
        "market_questions": _make_market_questions(rng, questions),
        "draft_answers": _make_drafts(rng, len(questions)),
        "known_skills": _make_catalog()[::2],
    }


def _random_timestamp(rng, day_offset=None):
    """Return a timestamp coarse enough to cause ties, near ``START + day_offset`` days if given."""
    days = (
        rng.randrange(200) if day_offset is None else day_offset + rng.randrange(-6, 3)
    )
    return START + timedelta(days=days, microseconds=rng.choice([0, 0, 0, 1]))


def _random_source_time(rng, day_offset):
    return None if rng.random() < 0.08 else _random_timestamp(rng, day_offset)


def _make_payload(rng, job_id, status):
    if rng.random() < 0.12:
        return rng.choice(_MALFORMED_PAYLOADS)
    place_names = ["Nord", " nord", "Sør", "unknown", "", None, 3]
    locations = [
        {level: rng.choice(place_names) for level in ("county", "municipality", "city")}
    ] * 2
    locations += [
        {"country": "V", "county": "Nord", "city": rng.choice(place_names)},
        {},
        "Nord",
        None,
    ]
    scores = rng.sample([1, 1.0, 0.5, -0.0, 0, 1e-7, "1", None, True], 4)
    categories = [
        {
            "type": rng.choice(["T", "t", " "]),
            "code": code,
            "name": f"n{n}",
            "score": score,
        }
        for n, (code, score) in enumerate(zip(["1", "1", "2", 2], scores, strict=True))
    ]
    ad = {
        "uuid": job_id,
        "status": status,
        "title": rng.choice([*_TITLES, " ", None, 42]),
        "description": rng.choice(" \n").join(rng.sample(_SENTENCES, rng.randrange(5))),
        "employer": {
            "name": rng.choice(_EMPLOYER_NAMES),
            "orgnr": rng.choice(_ORGANISATION_NUMBERS),
        },
        "sector": rng.choice(["Private", " Public", "private", None]),
        "engagementType": rng.choice(["Permanent", ["Project"]]),
        "sourceUrl": "https://ads.example/1",
        "published": rng.choice(_TIMESTAMPS),
        "expires": rng.choice(_TIMESTAMPS),
        "positionCount": rng.choice(
            [0, 2, "003", " 3", 3.0, -1, "٣", 1234567890, True, "4\n"]
        ),
        "workLocations": rng.sample(locations, rng.randrange(5)),
        "categories": [*categories[: rng.randrange(5)], "other"],
    }
    for key in rng.sample(sorted(ad.keys() - {"uuid", "status"}), rng.randrange(3)):
        if rng.random() < 0.5:
            del ad[key]
        else:
            ad[key] = "masked"
    payload = json.dumps(
        ad, ensure_ascii=rng.random() < 0.5, sort_keys=rng.random() < 0.5
    )
    return payload[:-1] + rng.choice(_EXTRAS) + "}"


def _make_events(rng):
    events = []
    for n in range(160):
        job_id = rng.choice(_JOB_IDS)
        status = rng.choice(_STATUSES)
        events.append(
            {
                "event_id": 3 * n - 30,
                "source_event_id": {5: " ", 6: "", 7: "\t"}.get(n, f"e{n}"),
                "source_job_id": job_id,
                "source_status": status,
                "source_updated_at": _random_source_time(rng, n // 3),
                "ingested_at": _random_timestamp(rng, n // 3 + 70 * (n > 120)),
                "payload": _make_payload(rng, job_id, status),
                "payload_hash": rng.choice(
                    [hashlib.sha256(b"{}").hexdigest(), "abc", "  "]
                ),
                "contact_data_removed": n % 40 != 0,
            }
        )
    return events


def _current(rng, events):
    latest_events = {event["source_job_id"]: event for event in events[:70]} | {
        "orphan": events[0]
    }
    missing_event_id = events[-1]["event_id"] + 1
    return [
        {
            "source_job_id": job_id,
            "latest_event_id": {3: missing_event_id, 4: events[0]["event_id"]}.get(
                n if job_id != "busy" else 0, event["event_id"]
            ),
            "source_status": event["source_status"] or " ",
            "source_updated_at": rng.choice([event["source_updated_at"]] * 4 + [START]),
            "first_seen_at": rng.choice([event["ingested_at"], _random_timestamp(rng)]),
            "last_seen_at": rng.choice([event["ingested_at"], START + timedelta(70)]),
            "current_payload": event["payload"],
        }
        for n, (job_id, event) in enumerate(latest_events.items())
    ]


def _make_requests(rng, events):
    candidates = [
        events[min(159, max(0, n + rng.randrange(-8, 8)))] for n in range(40, 170)
    ]
    return [
        {
            "request_seq": 7 * n - 100,
            "source_job_id": rng.choice([event["source_job_id"]] * 15 + ["busy"]),
            "candidate_event_id": event["event_id"] + (n % 25 == 0),
        }
        for n, event in enumerate(candidates)
    ]


def _make_deliveries(rng, events):
    rows = []
    for n in range(130):
        job_id = rng.choice([*_JOB_IDS, "fresh", "fresh", None])
        status = rng.choice(_STATUSES)
        row = {
            "source_event_id": rng.choice(
                [f"d{n}"] * 9 + ["again"] * 4 + [None, "  ", "\t"]
            ),
            "source_job_id": job_id,
            "source_status": status,
            "source_updated_at": _random_source_time(rng, 20 + n // 2),
            "payload": _make_payload(rng, job_id, status) if n % 50 else None,
        }
        if rng.random() < 0.25:
            redelivered = rng.choice(events + rows)
            row = {column: redelivered[column] for column in row}
        metadata = {
            "run_id": rng.choice([1, 2, 9, None]),
            "received_at": _random_timestamp(rng),
        }
        rows.append(
            row | metadata | {"arrival_seq": 5 * n - 20, "feed_page_id": f"p{n}"}
        )
    return rng.sample(rows + rows[::9] + [rows[3]] * 60, len(rows) + 75)


def _make_runs(rng):
    end_times = {
        1: _random_timestamp(rng),
        2: None,
        3: START + timedelta(microseconds=1),
    }
    return [
        {
            "run_id": run_id,
            "started_at": START,
            "completed_at": end_time,
            "run_status": "failed",
        }
        for run_id, end_time in end_times.items()
    ]


def _make_item(rng, page_index):
    event_id = rng.choice(
        [f"i{rng.randrange(150)}"] * 6 + [f"e{page_index + 70}", " ", None, 5]
    )
    modified_at = rng.choice(
        [_random_timestamp(rng, 20 + page_index).isoformat()] * 30 + _TIMESTAMPS
    )
    ad = _make_payload(rng, rng.choice([*_JOB_IDS, "fresh", 5]), rng.choice(_STATUSES))
    ad = (
        rng.choice(["null", "[]", '{"a": -Infinity}'])
        if ad in _MALFORMED_PAYLOADS
        else ad
    )
    return f'{{"id": {json.dumps(event_id)}, "date_modified": {json.dumps(modified_at)}, "ad": {ad}}}'


def _make_pages(rng):
    bad_feed_urls = [
        "feed",
        "ftp://jobs.example/",
        f"{FEED_URL}#x",
        "https://user:pw@jobs.example/",
    ]
    bad_links = [
        " ",
        "//other.example/",
        "https://@jobs.example/",
        "?p#x",
        "https://[oops/",
    ]
    bad_links += ["https://jobs.example:443/", "http://jobs.example/", "mailto:a"]
    bad_bodies = [
        None,
        "[]",
        "{",
        '{"Items": []}',
        '{"items": {}}',
        '{"items": [{}, null]}',
    ]
    rows = []
    for n in range(110):
        query = f"?p={n + 1}"
        links = [query, f"../v2/./changes{query}#", f"//jobs.example/v2/changes{query}"]
        links = [
            *links * 18,
            *[f"HTTPS{FEED_URL[5:]}?p={n - 1}", f"?p={n}", None] * 3,
            7,
            [],
        ]
        next_url = json.dumps(rng.choice(links + bad_links))
        items = ", ".join(
            ["{}"] * (n % 30 == 0) + [_make_item(rng, n) for _ in range(n % 4)]
        )
        page_id = json.dumps(rng.choice([n, "p"]))
        body = f'{{"id": {page_id}, "items": [{items}], "next_url": {next_url}}}'
        rows.append(
            {
                "page_seq": 2**55 * n if n else -(2**62),
                "feed_name": "main" if n < 80 else rng.choice(["Main", "new", " "]),
                "feed_url": rng.choice(
                    [FEED_URL] * 70 + [f"\u2003{FEED_URL} "] + bad_feed_urls
                ),
                "request_url": rng.choice(
                    [f"?p={n}", f" changes?p={n}\n"] * 50 + [None, *bad_links]
                ),
                "status_code": rng.choice(
                    [200] * 45 + [299, 304, 304, 302, 401, 403, 500, None]
                ),
                "body": rng.choice([body] * 50 + bad_bodies),
                "etag": rng.choice([f'W/"{n}"', None]),
                "last_modified": "not a date",
                "fetched_at": _random_timestamp(rng),
            }
        )
    rows.append(rows[0] | {"page_seq": 5, "feed_name": "down", "status_code": 500})
    return rng.sample(rows + rows[::10], len(rows) + 12)


def _make_progress(rng):
    return [
        {
            "feed_name": name,
            "next_url": FEED_URL,
            "etag": "stored",
            "last_successful_poll_at": rng.choice([None, START + timedelta(400)]),
            "last_event_source_time": rng.choice([None, START, START + timedelta(400)]),
            "updated_at": START,
        }
        for name in ("main", "idle", "down", " ")
    ]


def _make_job_ads(rng):
    role_families = ["Data Engineering"] * 4
    role_families += ["Applied AI", "Analytics", "analytics", "Computer Vision"]
    dates = [date(2025, 12, 31)] * 8 + [
        date(2026, 1, 4),
        date(2026, 1, 5),
        date(2026, 4, 4),
    ]
    rows = [
        {
            "job_id": job_id,
            "title": rng.choice(_TITLES),
            "employer": rng.choice(
                ["Acme"] * 4 + ["acme", "Acme ", "", "😀", "～", f"e{job_id}"]
            ),
            "city": rng.choice(["Ås", "Nord", "nord", "Unknown", "", None]),
            "role_family": rng.choice(role_families),
            "working_language": rng.choice(
                ["English", "english", "Veldrian or English", ""]
            ),
            "skills": rng.choices(
                ["SQL", "dbt", "sql", "😀", "～", "", None], k=rng.randrange(7)
            ),
            "publication_date": rng.choice(
                [*dates, dates[0] - timedelta(rng.randrange(200))]
            ),
        }
        for job_id in rng.sample(range(-50, 900), 160)
    ]
    return [
        row
        | {
            "active_status": row["role_family"] != "Computer Vision"
            and rng.random() < 0.8
        }
        for row in rows
    ]


def _make_catalog():
    aliases_by_skill = {
        "C": None,
        "C++": [],
        "C#": ["", None],
        ".NET": ["asp.net"],
        "Power BI": [" power\tbi ", "BI", "Power"],
        "Tableau": ["bi"],
        "Måvel": ["mavel"],
        "Ø": ["->"],
        "R": ["r is r"],
        " Go ": [],
        "Unused": ["never mentioned"],
    }
    skills = [*aliases_by_skill.items(), ("C", ["imaging"])]
    return [
        {"skill_id": skill_id, "canonical_skill_name": name, "aliases": aliases}
        for skill_id, (name, aliases) in enumerate(skills)
    ]


def _make_labels(rng):
    return [
        {
            "label_id": label_id,
            "source_job_id": rng.choice([*_JOB_IDS, "absent"]),
            "role_family": rng.choice(["Data Engineering", "Other", "it's new", None]),
            "experience_level": rng.choice(["Junior", "Senior", "Unclear", None]),
            "working_language": rng.choice(["English", None]),
            "held_out": rng.random() < 0.3,
        }
        for label_id in rng.sample(range(500), 70)
    ]


def _make_vector(rng):
    invalid = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [1.0, float("nan"), 1.0],
        [float("inf")] * 3,
    ]
    valid = [[1.0, 2.0, 3.0], [rng.gauss(0.5, 1) for _ in range(3)]]
    return rng.choice(
        [*valid * 12, *invalid, [1.0, 2.0], [2.0, 1.5], [-1.0, -2.0, -3.0]]
    )


def _make_questions(rng):
    filter_values = {
        "source_job_id": ["busy", "AD-1", "ad-2", "ad-3"],
        "employer": ["acme", "ACME LABS", " acme", "BØRS"],
        "municipality": ["nord", "SØR", "Unknown"],
        "keyword": [
            "",
            "%",
            "ø",
            "ENGLISH.",
            "it's 100% ${r",
            "engineer we",
            "work in Veldrian",
            "_",
        ],
        "working_language": ["english", "AND", "", "n", "French"],
        "skill": ["c", "power bi", ".net", "ø", "go", " go ", "mavel", "unused"],
        "role_family": ["other", "DATA ENGINEERING", "Data"],
    }
    filters = [
        {name: value} for name, values in filter_values.items() for value in values
    ]
    filters += [rng.choice(filters) | rng.choice(filters) for _ in range(40)] + [
        {}
    ] * 20
    return [
        {
            "question_id": question_id,
            "question_text": "Who works in English?",
            **criteria,
        }
        | {"embedding": _make_vector(rng)}
        for question_id, criteria in enumerate(filters)
    ]


def _make_market_questions(rng, questions):
    return [
        question
        | {
            "question_kind": rng.choice(
                ["count", "top", "top", "similar", "pay", None]
            ),
            "group_by": rng.choice([*_CLAIM_VALUES, "salary", None]),
            "top_n": rng.choice([None, 0, 1, 3]),
            "experience_level": rng.choice([None] * 6 + ["UNCLEAR", "junior", "Jun"]),
        }
        for question in questions
    ]


def _make_drafts(rng, question_count):
    def make_claim():
        field = rng.choice(list(_CLAIM_VALUES))
        return {
            "source_job_id": rng.choice([*_JOB_IDS, "absent", None]),
            "field": rng.choice([field] * 9 + ["City", None]),
            "value": rng.choice([*_CLAIM_VALUES[field] * 3, " ", None]),
        }

    return [
        {
            "answer_id": answer_id,
            "question_id": rng.choice(
                [question_count - 1, rng.randrange(question_count + 9)]
            ),
            "claims": [make_claim() for _ in range(answer_id % 4)]
            * (1 + (answer_id % 7 == 0)),
        }
        for answer_id in range(300)
    ] + [
        {"answer_id": -1, "question_id": 0},
        {"answer_id": -2, "question_id": 0, "claims": [None]},
    ]
