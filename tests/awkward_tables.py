"""Small test input tables with dirty but schema-valid data. All values are synthetic."""

import random
from datetime import datetime, timedelta

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
COMBINING_ACUTE = "\N{COMBINING ACUTE ACCENT}"

STREETS = [
    *(
        "Kerkstraat",
        "KERKSTRAAT",
        "Kerkstr.",
        "Kerkstr",
        "Kerkstaat",
        "Kerkstat",
        "Krkstat",
        "Oude Kerkstraat",
    ),
    *(
        "Industrieweg",
        f"\tMolenlaan{NO_BREAK_SPACE}",
        f"Molen{IDEOGRAPHIC_SPACE}laan",
        "Curaçaostraat",
        "Caféweg",
    ),
    *(
        f"Cafe{COMBINING_ACUTE}weg",
        "St.-Janplein",
        "2e Dĳk",
        "学校 🏫",
        "Burgemeester van Velmen tot Orvendamsingel",
    ),
    *("-", " ", "", None),
]
HOUSE_NUMBERS = ["1", "1", "12", "12-14", " 3 ", "nummer 7", "", None]
SUFFIXES = [None, None, None, "A", "nr. 2", ""]
POSTCODES = [
    "1000AB",
    "1000 ab",
    " 1000AB\t",
    f"1000{NO_BREAK_SPACE}AB",
    "1001CD",
    "1002EF",
    "1003GH",
    "12",
    " ",
    None,
]
TOWNS = ["Velmen", "Velmen", "VELMEN", "Orvendam", " ", "", None]
PROVINCES = ["Noord", "Noord", "Zuid", "Eskenië", NO_BREAK_SPACE, "", None]
CODES = [
    "BAS",
    "VST",
    "VOS",
    "VOS",
    "VSTS",
    "ROC",
    "ILOC",
    "HBOS",
    "LOC",
    "bas",
    "BAS ",
    "BSTR",
    "",
    None,
]
NAMES = [
    *(
        "Basisschool De Velmerhof",
        "basisschool de  velmerhof ",
        "Basisschool De Velmerhoff",
        "Lyceum Orvendam",
    ),
    *(
        'Het "Baken", noord\\zuid',
        "Twee\nregels",
        "Drie\r\nregels\r",
        "NA",
        "007",
        "abc",
        "aaaa",
        "aaa",
        "",
        None,
    ),
]
EDGE_CASE_DATES = [
    *(
        "31-12-9999",
        "31-02-2020",
        "2015-08-01",
        "2015-8-1",
        "1/8/2015",
        " 01-08-2015",
        "01-08-2015\n",
        "01-08-15",
    ),
    *(
        "21-09-1677",
        "22-09-1677",
        "11-04-2262",
        "12-04-2262",
        "10-10-1582",
        "01-01-0000",
        "21-01-2025",
    ),
    *("22-01-2025", "01-01-2012", "31-12-2022", "onbekend", "", None, None),
]

START_TIMESTAMP = datetime(2025, 1, 13)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table except the code table and the deliveries."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_date(start_year: int, end_year: int) -> str | None:
        if rng.random() < 0.25:
            return choice(EDGE_CASE_DATES)
        return f"{choice(['01-08', '1-8', '31-07'])}-{rng.randrange(start_year, end_year, 2)}"

    def random_timestamp() -> datetime:
        return START_TIMESTAMP + timedelta(
            seconds=rng.randrange(0, 30_000, 100), microseconds=choice([0, 0, 1])
        )

    def random_coordinates() -> dict:
        clustered = (52 + rng.randrange(12) / 3000, 5 + rng.randrange(12) / 2000)
        scattered = (51 + rng.random() * 2, 4 + rng.random() * 3)
        edge_case = choice(
            [
                (None, None),
                (52.0, None),
                (None, 5.0),
                (0.0, 0.0),
                (5.1, 52.1),
                (95.0, 5.0),
                (53.6, 7.3),
            ]
        )
        return dict(
            zip(
                ("latitude", "longitude"),
                choice(
                    [
                        clustered,
                        clustered,
                        clustered,
                        clustered,
                        scattered,
                        edge_case,
                        (52.1, 5.3),
                    ]
                ),
            )
        )

    def random_street_address() -> str:
        return " ".join(
            part or ""
            for part in (choice(STREETS), choice(HOUSE_NUMBERS), choice(SUFFIXES))
        )

    def random_address() -> str | None:
        with_postcode = f"{random_street_address()}, {choice(POSTCODES) or ''}"
        full_address = f"{with_postcode}, {choice(TOWNS) or ''}, {choice(PROVINCES) or ''}, Netherlands"
        return choice(
            [full_address] * 6 + [with_postcode, random_street_address(), None]
        )

    def make_record() -> dict:
        is_hot_key = rng.random() < 1 / 3
        return {
            "nr_administratie": choice(
                [f"A{rng.randrange(60)}"] * 6
                + [f"A{rng.randrange(70)}-01"] * 3
                + [choice([None, " "])]
            ),
            "code_functie": choice(["U", "U", "D", "B", "O", "S", "u", "", None]),
            "code_soort": choice(CODES),
            "naam_volledig": choice(NAMES),
            "naam_straat_vest": "Kerkstraat" if is_hot_key else choice(STREETS),
            "nr_huis_vest": "1" if is_hot_key else choice(HOUSE_NUMBERS),
            "nr_huis_toev_vest": None if is_hot_key else choice(SUFFIXES),
            "postcode_vest": "1000AB" if is_hot_key else choice(POSTCODES),
            "naam_plaats_vest": choice(TOWNS),
            "provincie_vest": choice(PROVINCES),
            "dt_in_bedrijf": random_date(1990, 2020),
            "dt_uit_bedrijf": choice(
                [None, random_date(2004, 2030), random_date(2004, 2030)]
            ),
            "dt_begin_record": random_date(2000, 2024),
            "dt_einde_record": choice([None, random_date(2004, 2026)]),
            "code_stand_record": choice(["A", "H", "T", None]),
        }

    def make_update(update_id: int) -> dict:
        timestamps = {
            "issued_at": START_TIMESTAMP + timedelta(hours=rng.randrange(4)),
            "received_at": random_timestamp(),
        }
        return {
            "update_id": update_id,
            **timestamps,
            "change_kind": choice(["upsert", "upsert", "delete", "DELETE"]),
            **make_record(),
        }

    def make_program() -> dict:
        return {
            "onderwijssector": choice(
                ["PO", "SO", "MBO", "VE", "HO", "ho", "HO ", "XX", "", None]
            ),
            "onderwijstype": choice(["HBO", "WO", "wo", "", None]),
            "soort_opleiding_mbo": choice(["Vakroute", None]),
            "opleidingscode": choice(
                [f"{rng.randrange(30):04}", str(rng.randrange(30)), "", None]
            ),
            "naam": choice(["Café €", "’t Vak", "", None]),
            "omschrijving": choice(['Lezen, "schrijven"\nen rekenen', None]),
            "begindatum": random_date(2000, 2024),
            "einddatum": choice([None, random_date(2010, 2030)]),
            "datum_laatste_wijziging": random_date(2020, 2024),
            "niveau": choice(["1", "n.v.t.", None]),
            "leerweg": choice(["BOL", None]),
        }

    addresses = [random_address() for _ in range(120)]

    def make_call(call_id: int) -> dict:
        return {
            "call_id": call_id,
            "called_at": random_timestamp(),
            "sector": choice(["higher", "secondary"]),
            "full_address": choice(
                [addresses[0], choice(addresses), choice(addresses)]
            ),
            "outcome": choice(
                ["ok", "empty", "timeout", "quota", "quota", "error", "OK"]
            ),
            **random_coordinates(),
            "latency_ms": choice([rng.randrange(2**31), 5, None]),
        }

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 5)

    sectors = ["secondary", "secondary", "vocational", "higher", "primary", "Higher"]
    tables = {
        "register_records": with_duplicates([make_record() for _ in range(1200)]),
        "register_updates": with_duplicates(
            [make_update(update_id) for update_id in range(400)]
        ),
        "program_records": with_duplicates([make_program() for _ in range(200)]),
        "gazetteer": [
            {
                "address": choice([random_street_address()] * 20 + [None]),
                "postcode": choice(POSTCODES),
                "province": choice(PROVINCES),
                **random_coordinates(),
            }
            for _ in range(3000)
        ],
        "stored_geocodes": [
            {
                "sector": choice(sectors),
                "full_address": random_address(),
                **random_coordinates(),
            }
            for _ in range(500)
        ],
        "geocoder_calls": with_duplicates(
            [make_call(call_id) for call_id in range(400)]
        ),
        "address_pairs": [
            {
                "address_a": choice([random_street_address(), random_address()]),
                "address_b": random_address(),
                "same_place": choice([True, False, None]),
            }
            for _ in range(300)
        ],
    }
    for address_point in tables["gazetteer"]:
        address_point["city"] = choice(TOWNS)
    return tables
