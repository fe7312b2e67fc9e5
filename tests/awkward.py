"""Random test tables, sampled from small pools of unusual values so that edge cases occur often.

All names and their malformed variants are synthetic.
"""

from datetime import date, datetime, time, timedelta
from random import Random

from pyspark.sql.types import LongType, StringType

from ringtally.rules import RULES
from ringtally.sources import schemas

# Cutover dates, standard window boundaries, and daylight saving transitions in New York.
BOUNDARY_DATES = [
    date.fromisoformat(day)
    for day in (
        "2019-10-01 2020-01-01 2020-05-24 2021-03-14 2021-07-02 2021-11-07 2022-04-01"
        " 2022-06-15 2022-07-01 2022-07-04 2022-07-15 2022-09-02 2022-09-30"
    ).split()
]
DAYS = [day + timedelta(offset) for day in BOUNDARY_DATES for offset in (-7, -1, 0, 1)]

HOT_QUEUE = "VQ_CustSrvc_ENG"
QUEUES = [
    "vq_custsrvc_eng",
    "VQ_PriorAuthMember_ENG",
    "VQ_PriorAuthMember",
    "VQ_Specialty_XFR_ENG",
    "VQ_SharedIVR_xfr_ENG",
    "VQ_Xfer_ENG",
    "VQ_SharedIVR_ENG",
    "VQ_Assist_HomeDelivery_ENG",
    " VQ_ConsultPharm_𝔸𝔹ℂ",
    "VQ_PharmHelpDesk_𝔸𝔹",
    "abc",
    "-",
    "",
    None,
]
CLIENTS = [
    *[
        "Acme",
        "ACME",
        "Acme\t",
        " Ac\xa0me\r\n",
        "Acne",
        "Acmé",
        "ACMÉ",
        "Acmee",
        "Amce",
        "Acm𝔸",
    ],
    *[
        'O\'Neil, "Bay" \\ %_',
        " Birch",
        "Birch",
        "a",
        "b",
        "Unassigned",
        "x" * 400,
        "x" * 401,
    ],
    *["-", " - ", "\t", "", None],
]
TEXTS = ["Alpha", "Alpha", "ALPHA", "Beta", " ", "-", "", None]
CALLER_TYPES = ["PH", "Pharmacist", "mm", "MM ", "NA", "rx", *TEXTS]
REASONS = ["BenefitsEligibility", "benefitseligibility ", *TEXTS]


def _random_queue(rng: Random) -> str | None:
    return HOT_QUEUE if rng.random() < 1 / 3 else rng.choice(QUEUES)


def _random_count(rng: Random) -> int | None:
    return rng.choices([0, 1, 2, 4, 5, 40, -3, None], [8, 8, 6, 4, 4, 2, 0.3, 1])[0]


def _random_levels(rng: Random) -> dict:
    rule = rng.choice(RULES.legacy_lobs + RULES.current_lobs)
    levels = {}
    for level in schemas.LEVELS:
        matching_value = rng.choice(getattr(rule, level) or ("general", "assist"))
        variants = [
            matching_value.title(),
            matching_value.upper(),
            matching_value + " ",
            "Medical",
            None,
        ]
        levels[level] = rng.choices(variants, [12, 3, 1, 1, 2])[0]
    return {
        **levels,
        "included_in_executive_reporting": rng.choice([1, 1, 1, 1, 0, 2, None]),
    }


def _add_duplicates(rng: Random, rows: list[dict], overrides: list[dict]) -> list[dict]:
    duplicates = [
        {**row, **rng.choice(overrides)} for row in rng.choices(rows, k=len(rows))
    ]
    return rng.sample(rows + duplicates, 2 * len(rows))


def _random_interval(rng: Random) -> dict:
    day = rng.choice(DAYS)
    minutes = rng.choice([0, 30, 60, 120, 150, 179.999, 210, 239.5, 1380, 1410, 1440])
    start = datetime.combine(day, time()) + timedelta(minutes=minutes)
    delay = timedelta(hours=rng.choice([-30, 1, 1, 1, 24, 24.001, 60, 900]))
    string_columns = schemas.names_of_type(schemas.QUEUE_INTERVAL_SCHEMA, StringType())
    original_client = rng.choice(CLIENTS)
    derived_client = rng.choices(
        [original_client, "-", rng.choice(CLIENTS)], [80, 20, 1]
    )[0]
    return {
        **{name: rng.choice(TEXTS) for name in string_columns},
        **{name: _random_count(rng) for name in schemas.COUNTERS},
        "row_date": rng.choices([day, None], [30, 1])[0],
        "interval_start": rng.choices([start, None], [30, 1])[0],
        "loaded_at": start + delay,
        "vq_name": _random_queue(rng),
        "ent_client": original_client,
        "cagtfn_ent_client": derived_client,
        "ent_contactconstituenttype": rng.choice(CALLER_TYPES),
        "ent_subfunction": rng.choice(REASONS),
    }


def _random_version(rng: Random) -> dict:
    return {
        **_random_levels(rng),
        "vq_name": rng.choice([HOT_QUEUE, *QUEUES[1:]]),
        "row_effective_dt": rng.choice([*DAYS, date(2018, 1, 1), None]),
        "row_expiration_dt": rng.choice([*DAYS, *[date(2099, 12, 31)] * 9, None]),
        "source_sk": 1,
    }


def _random_fact_row(rng: Random) -> dict:
    string_columns = schemas.names_of_type(schemas.DAILY_FACT_SCHEMA, StringType())
    measure_columns = schemas.names_of_type(schemas.DAILY_FACT_SCHEMA, LongType())
    return {
        **{name: rng.choice(TEXTS[:-1]) for name in string_columns},
        **{name: rng.choice(TEXTS) for name in ("ent_marketsegment", "ent_sector")},
        **{name: _random_count(rng) for name in measure_columns},
        **{
            name: _random_count(rng) or 0
            for name in ("offered", "offered_abr_denominator")
        },
        **{name: rng.choice(DAYS) for name in ("row_date", "skilldatalastupdatedate")},
        **{name: rng.choice(CLIENTS) for name in ("ent_client", "or_ent_client")},
        "lob": rng.choice(["specialty", "Alpha", None]),
        "vq_name": _random_queue(rng) or HOT_QUEUE,
    }


def _random_change(rng: Random, change_id: int) -> dict:
    return {
        **_random_levels(rng),
        "change_id": change_id,
        "vq_name": rng.choice([*QUEUES[:5], HOT_QUEUE, "VQ_New_ENG", None]),
        "change_date": rng.choice([*DAYS[20:28], None]),
        "change_type": rng.choice(["set", "set", "set", "retire", "SET", None]),
    }


def _random_request(rng: Random, request_id: int) -> dict:
    start = rng.choice(DAYS)
    end = start + timedelta(rng.choice([-1, 0, 1, 8, 200]))
    return {
        "request_id": request_id,
        "start_date": rng.choices([start, None], [9, 1])[0],
        "end_date": rng.choices([end, None], [9, 1])[0],
        "use_original_client": rng.choice([0, 1, 1, 2, None]),
    }


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all five input tables, keyed by table name."""
    rng = Random(seed)
    interval_overrides = [
        {},
        {"media_name": "chat"},
        {"ent_consortium": "alpha"},
        {"entered": 7},
    ]
    return {
        "queue_interval": _add_duplicates(
            rng, [_random_interval(rng) for _ in range(900)], interval_overrides
        ),
        "queue_attributes": _add_duplicates(
            rng,
            [_random_version(rng) for _ in range(70)],
            [{}, {"source_sk": 2}, {"level_4": "B"}],
        ),
        "stored_fact": _add_duplicates(
            rng,
            [_random_fact_row(rng) for _ in range(500)],
            [{}, {"ent_consortium": "alpha"}],
        ),
        "queue_changes": [
            _random_change(rng, change_id) for change_id in rng.sample(range(60), 60)
        ],
        "refresh_requests": [
            _random_request(rng, request_id) for request_id in rng.sample(range(25), 25)
        ],
    }
