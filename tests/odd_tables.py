"""Small input tables covering edge cases. All names, survey responses and malformed text are synthetic."""

import json
import math
from datetime import datetime, timedelta

import numpy as np

from tallymill.plans.grains.study import IMAGE_SCHEMA
from tallymill.plans.music.schema import (
    CATALOG_SCHEMA,
    PAGE_SCHEMA,
    RESPONSE_SCHEMA,
    SONGS,
    TRACK_SCHEMA,
)
from tests.support import INF, NAN, write_table

VEHICLE_SCHEMA = (
    "vehicle_id bigint, mpg double, cylinders int, displacement double, horsepower double, weight double, "
    "acceleration double, model_year int, origin int, car_name string"
)
SLEEP_SCHEMA = (
    "person_id bigint, gender string, age int, occupation string, sleep_duration double, quality_of_sleep int, "
    "physical_activity_level int, stress_level int, bmi_category string, blood_pressure string, heart_rate int, "
    "daily_steps int, sleep_disorder string"
)
LINE_SCHEMA = "line_id bigint, raw_line string"

# Id collisions: "a@" and "b!" map to the same id, and "0" maps to the same id as a null name.
NAMES = [
    "Vel",
    "VEL",
    "vel ",
    "a@",
    "b!",
    "0",
    "",
    "None",
    'Q "x", \\y\r\nz',
    "Éna😀",
    "Жук",
    None,
]
NAMES += ["n" * 255, "n" * 256]
GENRES = ["Jazz", "jazz", "Rock", "Rock ", 'Lo "fi"', "", "g" * 50, "g" * 51, None]
START = datetime(2025, 3, 1, 23, 59, 59, 999_999)


def write_all(folder, keep=lambda rows: rows):
    """Write all tables. ``keep`` selects the rows, which get increasing, non-contiguous ids that exceed 32 bits."""
    tables = {
        "survey_responses": (RESPONSE_SCHEMA, _make_responses),
        "artist_catalog": (CATALOG_SCHEMA, _make_catalog),
        "playlist_pages": (PAGE_SCHEMA, _make_pages),
        "staged_tracks": (TRACK_SCHEMA, _make_staged_tracks),
        "vehicles": (VEHICLE_SCHEMA, _make_vehicles),
        "vehicle_lines": (LINE_SCHEMA, _make_vehicle_lines),
        "sleep_records": (SLEEP_SCHEMA, _make_sleep_records),
        "sleep_lines": (LINE_SCHEMA, _make_sleep_lines),
        "grain_images": (IMAGE_SCHEMA, _make_images),
    }
    for name, (schema, make_rows) in tables.items():
        rows = [
            (2**33 + 7 * i, *row)
            for i, row in enumerate(keep(make_rows(np.random.default_rng(1))))
        ]
        write_table(folder, name, reversed(rows), schema)
    songs = [("Tune", 116_637, 50, "Album", "album", "2014", 2014)] * 4
    write_table(
        folder,
        "stored_songs",
        [(f"t{9 * i}", *row) for i, row in enumerate(keep(songs))],
        SONGS.ddl,
    )


def _weighted_choice(random, choices):
    """Pick a random value, favouring the first choice, which is the typical value."""
    return (
        choices[0] if random.random() < 0.6 else choices[random.integers(len(choices))]
    )


def _make_random_rows(random, n, *columns):
    base_row = tuple(choices[0] for choices in columns)
    return [
        base_row,
        *(
            tuple(_weighted_choice(random, choices) for choices in columns)
            for _ in range(n)
        ),
    ]


def _make_row_variants(row, replacements):
    return [
        (*row[:index], value, *row[index + 1 :])
        for index, values in replacements.items()
        for value in values
    ]


def _make_timestamps():
    return [
        START + timedelta(days=days, microseconds=micros)
        for days in (0, 3, 1, 8)
        for micros in (0, 1)
    ]


def _make_responses(random):
    ages = [30.9, 18.0, -0.5, 3e9, NAN, INF, None]
    effects = ["Improve", "No effect", "Worsen", "improve", "", None]
    scores = [4.0, 2.5, -2.5, 0.49999999999999994, 7.5, 2147483647.5, NAN, -INF, None]
    return _make_random_rows(
        random,
        300,
        _make_timestamps(),
        ages,
        GENRES,
        effects,
        scores,
        scores,
        scores,
        scores,
    )


def _make_catalog(random):
    countries = [
        "Aland; Bora",
        "aland",
        "Bora;Cury",
        "; Aland; ; ",
        "",
        "0",
        "c" * 255 + "; " + "c" * 256,
        None,
    ]
    tags = ["jazz; ROCK; jazz", "rock ; other", "; ", "g" * 50, None]
    return _make_random_rows(
        random,
        150,
        NAMES,
        countries,
        tags,
        [5, 2**40, 0, None],
        [10_001, 10_000, 2**41, -1, None],
    )


def _make_tracks(random, n):
    ids = [f"t{i}" for i in range(20)] + ["T0", "", None]
    titles = ["Tune", "", "a\nb", "😀" * 256, "x" * 257, None]
    dates = ["2014", "2014-06-30", "0000", "97", "n.d.", "٢٠١٤", None]
    artists = [*NAMES, "Nobody"]
    return _make_random_rows(
        random,
        n,
        artists,
        titles,
        ids,
        [50, 51, None],
        ["Album", "", "\uffff", "😀"],
        ["album", None],
        dates,
    )


def _make_staged_tracks(random):
    return [
        (_weighted_choice(random, _make_timestamps()), *track)
        for track in _make_tracks(random, 400)
    ]


def _make_pages(random):
    def make_item(artist, title, track_id, popularity, album, album_type, release_date):
        album = {"name": album, "album_type": album_type, "release_date": release_date}
        artists = [{"name": artist}, {"name": "Guest"}]
        return {
            "track": {
                "id": track_id,
                "name": title,
                "popularity": popularity,
                "artists": artists,
                "album": album,
            }
        }

    items = [make_item(*track) for track in _make_tracks(random, 200)]
    bodies = [
        json.dumps({"items": items[i : i + 40]}, ensure_ascii=i % 40 == 0)
        for i in range(0, 200, 20)
    ]
    invalid_items = [
        None,
        5,
        {"track": None},
        {"track": "text"},
        {"track": {}},
        {"track": {"id": "t1", "artists": []}},
    ]
    bodies += [
        json.dumps({"items": invalid_items}),
        bodies[0][:-2],
        bodies[1] + "x",
        f"[{bodies[2]}]",
        bodies[3],
    ]
    bodies += [
        '{"items": []}',
        '{"items": 3}',
        '{"error": 429}',
        "{'items': [{'track': {'id': 'q'}}]}",
        "",
        None,
    ]
    return [
        ("list", 0, _weighted_choice(random, _make_timestamps()), body)
        for body in bodies
    ]


def _make_vehicles(random):
    def make_car():
        weight = round(random.uniform(1600, 5000))
        year = int(random.integers(70, 83))
        horsepower = round(weight / 28 + random.normal(0, 12))
        mpg = round(70_000 / weight + 0.5 * (year - 76) + random.normal(0, 2), 1)
        displacement = float(round(weight / 15 + random.normal(0, 20)))
        acceleration = round(random.uniform(8, 24), 1)
        name = _weighted_choice(random, ["orla", "Orla", "brisk", "", None])
        cylinders = int(random.choice([4, 6, 8]))
        origin = weight % 3 + 1
        return (
            mpg,
            cylinders,
            displacement,
            float(horsepower),
            float(weight),
            acceleration,
            year,
            origin,
            name,
        )

    cars = [make_car() for _ in range(160)]
    missing = [None, NAN, INF, -INF]
    edge_cases = {
        0: [*missing, 140.0],
        1: [None, 3],
        2: [*missing, 0.0, -0.0],
        3: [*missing, -4.5],
        4: missing,
        6: [None],
        7: [None, 9],
    }
    return cars + [cars[0]] * 90 + _make_row_variants(cars[1], edge_cases)


def _make_vehicle_lines(random):
    lines = [
        " \t".join(map(str, car[:8])) + ' "orla gt"'
        for car in _make_vehicles(random)[:160]
    ]
    fields = ("18", "8", "307", "130", "3504", "12", "70", "1", '"a b"')
    numbers = [
        "?",
        "??",
        "n/a",
        "4.9",
        "-4.9",
        "+.5",
        "3120.",
        "3120,",
        ".",
        "1e3",
        "NaN",
        "1000000000",
        "٣",
        '"4"',
    ]
    names = [
        "?",
        '"?"',
        "bare",
        '"open',
        '"two open',
        '"a"b',
        'a"b c"',
        '""',
        "a\u00a0b",
    ]
    edge_cases = [
        " ".join(row)
        for row in _make_row_variants(fields, {0: numbers, 1: numbers, 8: names})
    ]
    return list(
        zip(
            [
                *lines,
                *edge_cases,
                f"  {lines[0]}\r",
                lines[0].replace(" ", "\n", 1),
                "1 2 3",
                " ",
                "",
                None,
            ]
        )
    )


def _make_sleep_records(random):
    def make_person():
        stress = int(random.integers(1, 11))
        systolic = int(random.integers(105, 150))
        disorder = (
            "Insomnia"
            if stress - (systolic - 100) / 5 + random.normal(0, 0.5) > 0
            else "Sleep Apnea"
        )
        occupation = _weighted_choice(
            random,
            ["Baker", "Clerk, postal", 'Cook "x"', "Café", "baker", "", "\uffff", "😀"],
        )
        bmi_category = (
            _weighted_choice(random, ["Normal", "Normal Weight"])
            if systolic < 130
            else "Obese"
        )
        age, quality, activity, pulse, steps = map(
            int, random.integers([20, 3, 5, 55, 2000], [70, 11, 99, 90, 12_000])
        )
        hours = round(random.uniform(5, 9), 1)
        pressure = f"{systolic}/{systolic - random.integers(35, 50)}"
        gender = _weighted_choice(random, ["Male", "Female", "female"])
        label = _weighted_choice(random, [disorder, "None", None])
        return (
            gender,
            age,
            occupation,
            hours,
            quality,
            activity,
            stress,
            bmi_category,
            pressure,
            pulse,
            steps,
            label,
        )

    base_row = (
        "Male",
        40,
        "Baker",
        7.0,
        7,
        60,
        9,
        "Normal",
        "110/70",
        70,
        7000,
        "Insomnia",
    )
    pressures = [
        None,
        "120",
        "120/",
        "120-80",
        "120 / 80",
        "120/80/66",
        "1200/80",
        "120/80\n",
        "099/7",
    ]
    edge_cases = {
        0: [None],
        1: [None],
        2: [None],
        3: [None, NAN, INF],
        7: [None] * 3,
        8: pressures,
        10: [2**31 - 1],
    }
    unlabelled = (
        "Other",
        99,
        "Keeper",
        3.0,
        1,
        0,
        1,
        "Slight",
        "90/60",
        40,
        10,
        "Snoring",
    )
    return (
        [base_row] * 60
        + [make_person() for _ in range(200)]
        + _make_row_variants(base_row, edge_cases)
        + [unlabelled]
    )


def _make_sleep_lines(random):
    def format_csv_field(value):
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        )

    lines = [
        ",".join(map(format_csv_field, (5, *person)))
        for person in _make_sleep_records(random)
    ]
    fields = tuple(lines[0].split(","))
    numbers = [
        "41.9",
        "-41.9",
        ".5",
        "forty",
        '"7,200"',
        '"41"',
        " 41",
        "2147483647.9",
        "2147483648",
        "NA",
        "1e2",
    ]
    texts = ["N/A", "nan", "None", '""', '"open', " padded ", "back\\slash"]
    edge_cases = {
        0: ["", "9007199254740993", "9223372036854775808"],
        2: numbers,
        3: texts,
        4: ["9" * 400, "7."],
    }
    header = "Person ID,Gender,Age"
    return list(
        zip(
            [
                *lines,
                *map(",".join, _make_row_variants(fields, edge_cases)),
                header,
                lines[0] + ",",
                "1,2",
                " ",
                "",
                None,
            ]
        )
    )


def _make_images(random):
    def draw_grain(length, angle):
        y, x = np.mgrid[-22:22, -22:22]
        rotated_x = x * math.cos(angle) + y * math.sin(angle)
        rotated_y = y * math.cos(angle) - x * math.sin(angle)
        return (
            np.where((rotated_x / length) ** 2 + (rotated_y / 5) ** 2 < 1, 0.6, -1.0)
            .ravel()
            .tolist()
        )

    images = [
        (i % 4, 44, 44, draw_grain(7 + 3 * (i % 4), random.uniform(0, 3)))
        for i in range(24)
    ]
    pixels = images[0][3]
    malformed = [
        None,
        [],
        pixels[:1000],
        *([invalid, *pixels[1:]] for invalid in (None, NAN, INF, -INF)),
    ]
    blank_and_noise = [[-1.0] * 1936, random.uniform(-1, 1, 1936).tolist()]
    return (
        images
        + [images[0]] * 12
        + _make_row_variants(
            images[0], {0: [None, 7, -1], 1: [40, None], 3: malformed + blank_and_noise}
        )
    )
