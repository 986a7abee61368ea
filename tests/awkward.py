"""Generate a small archive in which almost every value is an edge case.

All data is synthetic, and the malformed strings are intentional. Values are sampled from small
pools, so duplicates, ties and chains of near-duplicates are common.
"""

import json
from datetime import date, datetime, time, timedelta
from random import Random

# Includes gaps, two dates exactly a week apart, and a US daylight saving time transition.
DAYS = [
    date(2025, 2, 27),
    date(2025, 2, 28),
    date(2025, 3, 2),
    date(2025, 3, 6),
    date(2025, 3, 9),
]

# Dates with a single line that fails to load: one mid-range, and the board's last date.
SPARSE_DAY = date(2025, 3, 8)
SPARSE_LAST_DAY = date(2025, 3, 10)

MISSING_VALUES = [None, ""]
TITLES = [
    "Data Engineer",
    "INGÉNIEUR DATA",
    "Ingenieur data",
    " data  engineer ",
    "Chef",
    "!!!",
]
EMPLOYERS = [
    *(
        "Boulangerie Exemple",
        "BOULANGERIE-EXEMPLE",
        "Boulangerie Exemples",
        "Boulangérie Exemples",
    ),
    *(
        "Abcdefg",
        "Abcdefgh",
        "Abcdefgx",
        "NoName",
        "NA",
        "null",
        "---",
        "***",
        "Été 🙂",
    ),
]
DESCRIPTIONS = [
    'Un "texte", avec | des \\ signes',
    "ligne\r\nsuivante\rfin\n",
    "\tPython et SQL, permis B ",
    "#data engineering en TÉLÉTRAVAIL",
    "ingénieur data",
    "||",
    '""',
]
DATES = [
    *(
        "2025-02-26",
        "2025-02-28T23:59:59Z",
        "2025-03-01T00:20:00+01:00",
        "2025-03-03 08:00",
    ),
    *("2025-03-04T10:00:00Z", "2025-01-31", "2024-02-29", "0001-01-01", "9999-12-31"),
]
BAD_DATES = [
    "2025-02-30",
    "0000-01-01",
    "2025-3-1",
    "2025",
    "2025-03-01\n",
    " 2025-03-01",
    "hier",
]

AGENCY_VALUES = {
    "rome_code": [
        "H1206",
        "H1206",
        "M1811",
        "D1102",
        "ZZ999",
        "🙂1234",
        "H12066",
        *MISSING_VALUES,
    ],
    "code_naf": [
        "10.71C",
        "62.01Z",
        "00.00X",
        "99.99Q",
        "1071C",
        "10.71CC",
        *MISSING_VALUES,
    ],
    "type_contrat": ["CDI", "CDI", "CDD", "cdi", "XYZ", "CDI-A", *MISSING_VALUES],
    "lieu_travail": [
        *["75056"] * 4,
        "01039",
        "1039",
        "2A004",
        "42218",
        "99001",
        "00000",
        *MISSING_VALUES,
    ],
    "intitule": [*TITLES, "🙂" * 500, "x" * 501, *MISSING_VALUES],
    "entreprise": [*EMPLOYERS[:4], *EMPLOYERS, *MISSING_VALUES],
    "date_creation": [*DATES * 4, *BAD_DATES, *MISSING_VALUES],
    "salaire": [
        "Mensuel de 2100,50 Euros à 2300.00 Euros sur 12.5 mois None None None",
        "Mensuel de 2000 Euros None None None",
        "Horaire de 12 Euros sur 13 mois",
        "Annuel de 50000 Euros à 40000 Euros",
        "Annuel de 30000 Euros  à 90000 Euros",
        "annuel de 30000 Euros",
        "None None None None",
        "39800",
        *MISSING_VALUES,
    ],
    "description": [*DESCRIPTIONS * 2, "é" * 10_000, "e" * 10_001, *MISSING_VALUES],
}

SALARIES = [
    "34000",
    "34000.0",
    " 4.2e4 ",
    "-.5",
    "7.",
    "45123.45",
    "NaN",
    "5f",
    "1,5",
    *MISSING_VALUES,
]
COORDINATES = [
    *(
        ("2.35", "48.85"),
        ("2.41", "48.85"),
        ("2.47", "48.91"),
        ("2.53", " 48.97 "),
        ("-0.01", "0"),
    ),
    *(
        ("179.99", "-16.5"),
        ("-180", "-16.5"),
        ("10", "89.99"),
        ("181", "10"),
        ("2,35", "48.85"),
    ),
    *(("0", "-0.0"), (None, None)),
]
BOARD_VALUES = {
    "title": [*TITLES, *MISSING_VALUES],
    "company": [*EMPLOYERS[:4] * 3, *EMPLOYERS, *MISSING_VALUES],
    "location_name": [
        *["Paris, Île-de-France"] * 5,
        *(
            "Saint-Étienne, Loire",
            "SAINT-ÉTIENNE",
            "St  Etiene",
            "Saintes",
            "Lyon",
            " Lyon ",
        ),
        *(
            "L'Isle-Adam",
            "L’Isle-Adam",
            "Marcq-en-Barœul",
            "Straße",
            "Орёл",
            ", Loire",
            "Y",
            "Ay",
        ),
        *("Sans-Code", *MISSING_VALUES),
    ],
    "category": [
        *(
            f"Emplois {name}"
            for name in ("Vente", "Édition", "Métiers d'art", "Unknown")
        ),
        *(f"Emplois {letter}" for letter in "ABCDEF"),
        *(
            "Emplois Aide aux Emplois Familiaux",
            "Emplois",
            "Unknown",
            "emplois Vente",
            None,
        ),
    ],
    "description": [*DESCRIPTIONS, *MISSING_VALUES],
    "created": [*DATES * 4, *BAD_DATES, *MISSING_VALUES],
    "salary_max": SALARIES,
    "salary_min": SALARIES,
    "contract_type": [
        "permanent",
        "permanent",
        "contract",
        "Permanent",
        *MISSING_VALUES,
    ],
}

DIRECTORY = [
    ("75101", "PARIS 01", "75001", 2.34, 48.86),
    ("75101", "PARIS 01", "75001", 2.34, 48.86),
    ("75102", "PARIS 02", "75002", 2.34, 48.86),
    ("93001", "DEUX CENTRES", "93 100", 2.45, 48.90),
    ("93001", "DEUX CENTRES", " 93200 ", 2.56, 48.99),
    ("93001", "DEUX CENTRES", "93300", 200.0, 48.99),
    ("69123", "LYON", "69000", 4.83, 45.76),
    ("42218", "ST ETIENNE", "42100", None, None),
    ("42218", "St Etienne", "42100", 4.39, 45.43),
    ("42218", "ST ETIENNE", "042000", 4.39, 45.43),
    ("42218", "ST ETIENNE", "42000", 4.39, 45.43),
    ("95313", "L ISLE ADAM", "95290", 2.22, 49.11),
    ("59378", "MARCQ EN BAROEUL", "59700", 3.09, 50.67),
    ("17415", "Saintes", "17100", 0.05, 0.05),
    ("67001", "STRASSE", "67000", float("nan"), 1.0),
    ("80829", "Y", "80190", -179.95, -16.55),
    ("98001", "SANS CODE", None, -170.0, 89.95),
    ("98001", "SANS CODE", "", -170.0, 89.95),
    ("98002", "", "98002", 100.0, 89.9),
    ("98003", None, "98003", None, 3.0),
]

MALFORMED_BODIES = [
    *(
        None,
        "",
        "{}",
        "null",
        "<html></html>",
        '{"KEY":null}',
        '{"KEY":{}}',
        '{"KEY":"[]"}',
    ),
    *(
        '{"KEY":[]',
        '{"KEY":[{}]} junk',
        '{"KEY":[]}{"KEY":[]}',
        '[{"KEY":[]}]',
        "{'KEY':[]}",
    ),
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every archive table, keyed by table name."""
    random = Random(seed)
    columns = (
        "code_commune",
        "nom_de_la_commune",
        "code_postal",
        "longitude",
        "latitude",
    )
    agency_slices = [
        {"code_contrat": contract, "code_rome": occupation}
        for contract in ("CDI", "XYZ")
        for occupation in ("H1206", "M1811")
    ]
    board_slices = [{"category_tag": tag} for tag in ("vente", "soins", "autre")]
    return {
        "agency_offers": _make_agency_lines(random),
        "board_offers": _make_board_lines(random),
        "agency_responses": _responses(
            random, agency_slices, "resultats", _make_agency_json, 150, 21
        ),
        "board_responses": _responses(
            random, board_slices, "results", _make_board_json, 50, 100
        ),
        "occupation_list": _make_code_list(random, ["H1206", "M1811", "D1102"]),
        "industry_list": _make_code_list(random, ["10.71C", "62.01Z", "00.00X"]),
        "contract_list": _make_code_list(random, ["CDI", "CDD"]),
        "commune_list": _make_code_list(random, ["75056", "01039", "2A004", "42218"]),
        "list_responses": _make_downloads(random),
        "postal_directory": [dict(zip(columns, row, strict=True)) for row in DIRECTORY],
    }


def _sample_values(random: Random, pools: dict[str, list]) -> dict:
    return {name: random.choice(pool) for name, pool in pools.items()}


def _make_lines(
    random: Random, offers: list[dict], pools: dict[str, list], *sparse_lines: dict
) -> list[dict]:
    """Assign offers and near-duplicates to random dates, add the sparse-day lines, and shuffle."""
    near_duplicates = [
        offer | _sample_values(random, dict([random.choice(list(pools.items()))]))
        for offer in offers
    ]
    lines = [
        offer | {"run_date": day}
        for offer in offers + near_duplicates
        for day in random.choices(DAYS, k=random.randint(1, 4))
    ]
    lines.extend(sparse_lines)
    random.shuffle(lines)
    for line_id, line in enumerate(lines, 1):
        delay = timedelta(days=random.choice([0, 0, 5]))
        landed_at = datetime.combine(line["run_date"], time(2, 30)) + delay
        line.update(line_id=line_id, file_id=1, landed_at=landed_at)
    return lines


def _make_agency_lines(random: Random) -> list[dict]:
    offers = [_sample_values(random, AGENCY_VALUES) for _ in range(250)]
    return _make_lines(
        random, offers, AGENCY_VALUES, {"lieu_travail": "99002", "run_date": SPARSE_DAY}
    )


def _make_board_lines(random: Random) -> list[dict]:
    offers = [
        _sample_values(random, BOARD_VALUES)
        | {"longitude": longitude, "latitude": latitude}
        for longitude, latitude in random.choices(COORDINATES, k=250)
    ]
    header = {name: name for name in (*BOARD_VALUES, "longitude", "latitude")}
    sparse_lines = (header | {"run_date": day} for day in (SPARSE_DAY, SPARSE_LAST_DAY))
    return _make_lines(random, offers, BOARD_VALUES, *sparse_lines)


def _make_agency_json(random: Random) -> dict:
    line = _sample_values(random, AGENCY_VALUES)
    return {
        "romeCode": line["rome_code"],
        "codeNAF": line["code_naf"],
        "typeContrat": line["type_contrat"],
        "lieuTravail": {"commune": line["lieu_travail"]},
        "intitule": line["intitule"],
        "entreprise": random.choice([{"nom": line["entreprise"]}, {}, None, "texte"]),
        "dateCreation": line["date_creation"],
        "salaire": random.choice(
            [{"libelle": line["salaire"], "complement1": ""}, None]
        ),
        "description": line["description"],
    }


def _make_board_json(random: Random) -> dict:
    line = _sample_values(random, BOARD_VALUES)
    return {
        "title": line["title"],
        "company": random.choice([{"display_name": line["company"]}, None]),
        "location": {"display_name": line["location_name"], "area": ["France"]},
        "category": {"label": line["category"]},
        "description": line["description"],
        "created": line["created"],
        "salary_max": random.choice([34000, 34000.0, 45123.45, 6.4e7, None]),
        "contract_type": line["contract_type"],
        "longitude": random.choice([0, 2.35, 1e-5]),
    }


def _responses(
    random: Random, slices, results_key: str, make_offer, page_size: int, max_pages: int
) -> list:
    offers = [*(make_offer(random) for _ in range(40)), {}, None, 7]
    rows = []

    def add_response(
        day: date,
        crawl_id: int,
        search_params: dict,
        page: int,
        attempt: int,
        body: str | None,
    ) -> None:
        offset = timedelta(
            seconds=150 * random.randrange(40), microseconds=random.randrange(2)
        )
        start = datetime.combine(day, random.choice([time(1, 30), time(23, 15)]))
        row = {
            "run_date": day,
            "crawl_id": crawl_id,
            "page_no": page,
            "attempt_no": attempt,
        }
        status = random.choice([200, 206, 204, 204, 301, 404, 429, 500, 600, None])
        row |= search_params | {
            "fetched_at": start + offset,
            "http_status": status,
            "body": body,
        }
        rows.extend([row] * random.choice([1, 1, 2]))

    for crawl_id, day in enumerate(DAYS * 2):
        for search_params in random.sample(slices, len(slices) - 1):
            for page in random.sample(range(5), 4):
                for attempt in random.sample([1, 2, 11, 12], random.randint(1, 3)):
                    results = random.choice(
                        [[], [{}] * page_size, random.choices(offers, k=6)]
                    )
                    malformed_body = random.choice(MALFORMED_BODIES)
                    is_valid = day != DAYS[2] and random.random() < 0.6
                    body = (
                        json.dumps({results_key: results})
                        if is_valid
                        else malformed_body
                    )
                    add_response(
                        day,
                        crawl_id,
                        search_params,
                        page,
                        attempt,
                        body and body.replace("KEY", results_key),
                    )
    for crawl_id, last_page_size in ((100, page_size), (101, page_size - 1)):
        for page in range(1, max_pages + 2):
            results = [{}] * (last_page_size if page == max_pages else 1)
            add_response(
                DAYS[0],
                crawl_id,
                slices[0],
                page,
                1,
                json.dumps({results_key: results}),
            )
    return rows


def _make_entries(random: Random, codes: list[str]) -> list[dict]:
    pools = {
        "libelle": ["Même", "Même", ' a, "b" \\ ', "é\t🙂\n", *MISSING_VALUES],
        "code_postal": [
            "42000",
            "75012",
            "01350",
            " 20000 ",
            "2A000",
            "1234567890",
            *MISSING_VALUES,
        ],
        "code_departement": ["42", "2A", "75", *MISSING_VALUES],
    }
    shuffled_codes = random.sample([*codes * 2, *MISSING_VALUES], 2 * len(codes) + 2)
    return [_sample_values(random, pools) | {"code": code} for code in shuffled_codes]


def _make_code_list(random: Random, codes: list[str]) -> list[dict]:
    entries = _make_entries(random, codes)
    return [entry | {"entry_no": 3 - index} for index, entry in enumerate(entries)]


def _make_downloads(random: Random) -> list[dict]:
    json_keys = {"code_postal": "codePostal", "code_departement": "codeDepartement"}

    def make_code_list_json(*codes: str) -> str:
        entries = _make_entries(random, list(codes))
        renamed = [
            {json_keys.get(key, key): value for key, value in entry.items()}
            for entry in entries
        ]
        return json.dumps([*renamed, None])

    def make_categories_json(*tags: str | None) -> str:
        entries = [{"tag": tag, "label": "Emplois", "code": "x"} for tag in tags]
        return json.dumps({"results": entries})

    downloads = [
        ("commune", 5, make_code_list_json("99001", "75056", "42218", "11111")),
        ("commune", 3, make_code_list_json("99001", "22222")),
        ("commune", 7, make_code_list_json("33333")[:-9]),
        ("metier", 3, make_code_list_json("H1206", "ZZ999")),
        ("metier", 3, make_code_list_json("H1206", "ZZ999", "A0000")),
        ("metier", 8, "[]"),
        ("secteur", 3, '{"message":"incident"}'),
        ("secteur", 4, make_categories_json("vente")),
        ("type_contrat", 3, None),
        ("categorie", 3, make_categories_json("ancienne")),
        (
            "categorie",
            4,
            make_categories_json("vente", "soins", "soins", "jamais", "", None),
        ),
        ("categorie", 6, make_code_list_json("x")),
        ("inconnue", 3, make_code_list_json("x")),
    ]
    return [
        {
            "download_id": download_id,
            "list_name": name,
            "fetched_at": datetime(2025, 3, day),
            "body": body,
        }
        for download_id, (name, day, body) in enumerate(downloads, 1)
    ]
