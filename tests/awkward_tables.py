"""Generate small landing tables full of edge-case values, duplicate keys and tied arrival times.

All names, ids and corrupted documents here are synthetic test data.
"""

import json
import random
from datetime import date

from tests.support import at, make_feed_row, make_landed_file

FACILITIES = [
    "001",
    "002",
    "003",
    "004",
    "005",
    "006",
    "007",
    "00 8F",
    "001 ",
    "",
    "N/A",
    "é",
    None,
]
PATIENTS = [f"p{number}" for number in range(24)] + ["P1", "", "é", None]
STATES = ["AA", "AA", "BB", "Unknown", "NA", " NA", "", None]
CLAIM_TYPES = [
    "Inpatient",
    "Inpatient",
    "Hospice",
    "HOSPICE",
    "Equipment",
    "Unknown",
    "n/a",
    None,
]
NOTES = ['He said "no", twice', "a\\b", " ", "null", "Ünï", '"', None, None]
AMOUNTS = [
    *(
        "100",
        "100",
        "250.75",
        "310.10",
        " 99.5 ",
        "+7",
        ".5",
        "5.",
        "1e3",
        "1.2E-1",
        "25075",
        "9223372036854775808",
    ),
    *("0", "-1", "-3.5", "1e999", "NaN", "Infinity", "1d", "0x10", "1_0", "\t5"),
    *("$1,200.00", "Not Available", "", None),
]
PERIODS = [
    *(
        "11/01/2024 - 11/15/2024",
        "11/01/2024 - 11/14/2024",
        "x - 2025-2-14",
        "x -  2/15/2025 ",
        "a - 2/29/2024 - c",
    ),
    *(
        "x - 12/31/2024",
        "x - 2025-01-31",
        "x - 2025-10-01",
        "x - 9/30/2025",
        "x - 2026-02-28",
        "x - 1500-03-01",
    ),
    *(
        "x - 2/30/2024",
        "x - 13/1/2024",
        "x - 1/1/24",
        "x - 2024-01-31T00",
        "x - 2024-01",
        "x - ",
        " - ",
        "1/1/2024",
    ),
    *("x – 1/1/2024", "%2F =:", "long " * 80, "__HIVE_DEFAULT_PARTITION__", "", None),
]
BIRTH_DATES = [
    *["1900-01-01"] * 6,
    *(
        "1991-12-31",
        "1990-1-1",
        "1961-06-30",
        "1960-06-30",
        " 2008-2-29 ",
        "2009-01-01",
        "2030-01-01",
    ),
    *("1980-06", "1980-02-30", "06/07/1980", "", None),
]
GENDERS = ["male", "male", "female", "female", "Male", "male ", "other", "", None]
NAMES = [
    *(
        [{"family": last, "given": ["Ana"]}, {"family": "Other"}]
        for last in ("Kuß", "Kus", "KUSS", " Kuss ", "Ko")
    ),
    *(
        [{"family": "Kuss", "given": given}]
        for given in (["Ana", None, "B"], ["𝒜na"], [], [None], [" "], None)
    ),
    *([], [None], "Ana Kuss", '[{"family": "Text"}]', {"family": "Object"}, None),
]
INSTANTS = [
    *(
        "2024-12-01T00:00:00Z",
        "2024-12-01T01:00:00+01:00",
        "2024-12-01T00:00:01Z",
        "2024-12-01T12:00:00Z",
    ),
    *(
        "2024-12-31T00:00:00Z",
        "2024-12-31T00:00:01Z",
        "2024-12-31T23:30:00-02:00",
        "2025-06-01T08:00:00Z",
    ),
    *(
        "2026-02-01T00:00:00Z",
        "2024-12-01",
        "2024-12-01T00:00:00",
        "2024-02-30T00:00:00Z",
        None,
    ),
]
CONDITIONS = ["Asthma", " asthma ", "Gout", "", None]
STATUSES = [
    "RECRUITING",
    "RECRUITING",
    "RECRUITING",
    "COMPLETED",
    "TERMINATED",
    "Unknown",
    "UNKNOWN",
    "",
    None,
]
TRIAL_DATES = [
    "2016-04-07",
    "2019-4",
    " APRIL 2019 ",
    "may 2016",
    "Oct 2019",
    "May  2019",
    "2019",
    "2019-13",
    None,
]
AGE_LIMITS = [
    "18 Years",
    "35 Years",
    "65 Years",
    "1 Year",
    "210 Months",
    "18 years",
    "1.5 Years",
    "N/A",
    None,
]
HEADERS = [
    *(
        "Facility ID",
        "Facility-Name",
        "STATE",
        "Period",
        "Claim Type",
        "Avg Spndg Per EP (Hospital)",
    ),
    *(
        "Avg Spndg Per-EP State",
        "avg_spndg_per_ep_national",
        "Episode (Count)",
        "Footnote",
        "Share of Spndg (%)",
    ),
]
EXTRA_HEADERS = [
    "Facility (ID)",
    "Facility ID",
    "Period ",
    "Checked, Final",
    "RÉVISION",
    "a.b`c",
    "Year",
    "",
    "body",
]
BROKEN_DOCUMENTS = [
    None,
    "",
    " \r\n",
    "\ufeff",
    "<html>502</html>",
    "[]",
    "null",
    "{}",
    '{"entry": 1, "studies": {}}',
]
SITES = [
    None,
    {},
    *(
        {"facility": name, "state": state}
        for name in [*NOTES, *NOTES[:3], "Far"]
        for state in STATES
    ),
]


def _ids(prefix: str, count: int) -> list[str | None]:
    return [*(f"{prefix}{number}" for number in range(count)), None]


def _random_reference(chance: random.Random, ids: list) -> dict | None:
    target = chance.choice(ids)
    return (
        None
        if target is None
        else {"reference": chance.choice(["Any/", "urn:uuid:", "a:b/", ""]) + target}
    )


def _drop_random_nulls(chance: random.Random, fields: dict) -> dict:
    return {
        name: value
        for name, value in fields.items()
        if value is not None or chance.random() < 0.5
    }


def _random_claim_fields(chance: random.Random) -> dict:
    pools = {
        "facility_id": FACILITIES,
        "facility_name": NOTES,
        "state": STATES,
        "period": PERIODS,
    }
    pools |= {"claim_type": CLAIM_TYPES}
    pools |= {
        f"avg_spndg_per_ep_{level}": AMOUNTS
        for level in ("hospital", "state", "national")
    }
    pools |= {"episode_count": ["1", " 2", "-3", "4"], "footnote": NOTES}
    return {name: chance.choice(pool) for name, pool in pools.items()}


def _random_csv_body(chance: random.Random) -> str | None:
    if chance.random() < 0.1:
        return chance.choice([None, "", "\ufeff", "  \n\r\n"])

    def format_row(cells: list) -> str:
        texts = (cell or "" for cell in cells)
        quoted = (
            '"' + text.replace('"', '""') + '"'
            for text in (cell or "" for cell in cells)
        )
        return ",".join(
            escaped if "," in text or '"' in text or chance.random() < 0.1 else text
            for text, escaped in zip(texts, quoted)
        )

    header = chance.sample(HEADERS, chance.choice([11, 11, 10, 3]))
    header += chance.sample(EXTRA_HEADERS, chance.choice([0, 0, 1]))
    lines = [format_row(header)]
    for _ in range(chance.choice([0, 1, 2, 6])):
        cells = dict(zip(HEADERS, _random_claim_fields(chance).values()))
        record = [cells.get(name, "x") for name in header] + ["surplus"]
        lines += [
            format_row(record[: len(header) + chance.choice([0, 0, 0, 1, -2])])
        ] + chance.choice([[], [], [""], ["  "]])
    line_ending = chance.choice(["\n", "\r\n"])
    return (
        chance.choice(["", "\ufeff", " \n"])
        + line_ending.join(lines)
        + chance.choice(["", line_ending])
    )


def _random_resource(chance: random.Random) -> dict:
    pick = chance.choice
    common_types = (
        ["Patient"] * 3 + ["Encounter"] * 4 + ["Observation", "Condition"] * 2
    )
    resource_type = pick([*common_types, "Organization", "patient", None])
    subject = _random_reference(chance, PATIENTS[:5] + PATIENTS[-4:] + ["nobody"])
    if resource_type in ("Patient", "patient", None):
        links = (
            [{"other": _random_reference(chance, PATIENTS + ["nobody"] * 9)}]
            if chance.random() < 0.2
            else None
        )
        fields = {
            "id": pick(PATIENTS),
            "name": pick(NAMES[:7] * 2 + NAMES),
            "gender": pick(GENDERS),
            "link": links,
        }
        fields |= {"birthDate": pick(BIRTH_DATES)}
    elif resource_type == "Organization":
        fields = {
            "id": pick(FACILITIES),
            "name": "A Clinic",
            "partOf": _random_reference(chance, FACILITIES + ["x", None]),
        }
    elif resource_type == "Encounter":
        fields = {
            "id": pick(_ids("e", 150)),
            "class": {"code": pick(["IMP"] * 4 + ["AMB", None])},
        }
        fields |= {
            "subject": subject,
            "serviceProvider": _random_reference(chance, FACILITIES),
            "status": "finished",
        }
        fields |= {"period": {"start": pick(INSTANTS), "end": pick(INSTANTS)}}
    elif resource_type == "Observation":
        fields = {
            "id": pick(_ids("o", 60)),
            "code": {"text": pick(["bmi", "hba1c", "BMI", None])},
        }
        fields |= {
            "subject": subject,
            "encounter": _random_reference(chance, ["e1", "p1", None]),
        }
        fields |= {"effectiveDateTime": pick(INSTANTS)}
        fields |= {
            "valueQuantity": pick([{"value": 6}, {"value": 0.1, "unit": "%"}, {}])
        }
    else:
        fields = {"id": pick(_ids("c", 60)), "code": {"text": pick(CONDITIONS)}}
        fields |= {
            "subject": _random_reference(chance, PATIENTS),
            "onsetDateTime": pick(INSTANTS),
        }
    return {
        "resource": _drop_random_nulls(
            chance, {"resourceType": resource_type, **fields}
        )
    }


def _random_study(chance: random.Random) -> dict:
    pick = chance.choice
    modules = {
        "identificationModule": {
            "nctId": pick([*(f"NCT{n}" for n in range(20)), "", None]),
            "briefTitle": pick(NOTES),
        },
        "statusModule": {
            "overallStatus": pick(STATUSES),
            "startDateStruct": {"date": pick(TRIAL_DATES)},
        },
        "conditionsModule": {
            "conditions": chance.choices([*CONDITIONS, "Rare"], k=pick([0, 2, 4]))
        },
        "designModule": {
            "phases": pick([["PHASE1"], [None], []]),
            "enrollmentInfo": {"count": pick([0, -5, 40, None])},
        },
        "eligibilityModule": {
            "sex": pick(["ALL", "MALE", "FEMALE", "male", None]),
            "minimumAge": pick(AGE_LIMITS),
            "maximumAge": pick(AGE_LIMITS),
        },
        "contactsLocationsModule": {"locations": SITES},
    }
    return {
        "protocolSection": {
            name: module for name, module in modules.items() if chance.random() < 0.93
        }
    }


def _random_document(chance: random.Random, array_field: str, make_item) -> str | None:
    if chance.random() < 0.15:
        return chance.choice(BROKEN_DOCUMENTS)
    count = chance.randrange(16)
    items = [
        make_item(chance) if chance.random() < 0.95 else chance.choice([None, {}, 7])
        for _ in range(count)
    ]
    content = {array_field: items, "a.b é": [[True]]}
    text = json.dumps(
        content, indent=chance.choice([None, 1]), ensure_ascii=chance.random() < 0.5
    )
    return chance.choice(
        [text] * 12
        + [f" {text}\n", text[:-1], text[: len(text) // 2], text + text, text + "]"]
    )


def _random_files(
    chance: random.Random, count: int, folders: list[str], make_body
) -> list[dict]:
    files = []
    for file_id in chance.sample(range(1000), count):
        content = (
            chance.choice(files)["body"]
            if files and chance.random() < 0.15
            else make_body()
        )
        hours = chance.choice([0, 0, 0.01, 0.5, 23.99, 24, 75, -3])
        files.append(
            make_landed_file(
                file_id,
                content,
                chance.choice(folders),
                chance.choice([1, 2, 3, 9]),
                hours,
            )
        )
    return files


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    chance = random.Random(seed)
    pick = chance.choice
    feed = [
        make_feed_row(
            record_id,
            on=pick([1, 2, 6, 9, 13, 22, 23, 29]),
            hours=pick([0, 0, 0.99, 23.99, 24, 200]),
            claim_id=pick([*range(220), None, None, None]),
            patient_id=pick([*PATIENTS, "UNKNOWN"]),
            **_random_claim_fields(chance),
        )
        for record_id in chance.sample(range(10_000), 400)
    ]
    stored_patients = {
        (
            pick(PATIENTS + ["gone"]),
            at(pick([-40, -39, 2, 9]), pick([0, 0.5, 23.99])),
        ): {
            "birth_date": pick([date(1900, 1, 1), None]),
            "gender": pick(["male", "male", "Male", None]),
            "last_name": "Kuss",
            "first_name": pick(["Ana", "Ana", None]),
        }
        for _ in range(90)
    } | {(None, at(-20)): {}}
    stored_patients = [
        {"patient_id": key[0], "ingestion_timestamp": key[1], **values}
        for key, values in stored_patients.items()
    ]
    sources = [
        ("claims", "csv", "bronze/claims/{{ ds }}/", True, "Period"),
        ("by/year", "csv", "bronze/partner/{{ ds }}/file", None, "YEAR"),
        ("everything partner", "csv", "bronze/partner/", False, None),
        ("patients", "fhir_json", "bronze/patients/{{ ds }}/", True, "resourceType"),
        (
            "patients as trials",
            "json",
            "bronze/patients/{{ ds }}/",
            False,
            "resourceType",
        ),
        ("trials", "json", "bronze/trials/{{ ds }}", True, "status"),
        ("mirror", "xml", "bronze/trials/{{ ds }}/", False, None),
        ("silent", "csv", "bronze/labs/{{ ds }}/", True, "absent"),
    ]
    registry_columns = (
        "source_name",
        "source_format",
        "path_template",
        "schema_check",
        "partition_by",
    )
    audit_row = {
        "source_name": "claims",
        "row_count": 0,
        "null_count": 0,
        "logged_at": None,
    }
    return {
        "claim_feed": feed + chance.choices(feed, k=40),
        "claim_files": _random_files(
            chance,
            60,
            ["claims", "claims", "partner", "inbox"],
            lambda: _random_csv_body(chance),
        ),
        "patient_bundles": _random_files(
            chance,
            110,
            ["patients"],
            lambda: _random_document(chance, "entry", _random_resource),
        ),
        "trial_documents": _random_files(
            chance,
            30,
            ["trials"],
            lambda: _random_document(chance, "studies", _random_study),
        )
        + [make_landed_file(1000, "{}", "trials", on=12)],
        "stored_patients": stored_patients + chance.choices(stored_patients, k=5),
        "source_registry": [dict(zip(registry_columns, source)) for source in sources],
        "audit_history": [
            audit_row,
            audit_row,
            {**audit_row, "row_count": 4, "logged_at": "2025-03-01T00:00:00"},
        ],
    }
