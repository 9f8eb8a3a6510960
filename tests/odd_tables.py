"""A small edge-case dataset. All data is synthetic, including the corrupted response bodies.

Covers nulls in every nullable column, duplicate deliveries, skewed station and city keys, int boundary values,
fractional seconds, a DST transition, stations at a pole and on the antimeridian, and unusual strings.
"""

import datetime as dt
import json
import random

FIRST_POLL = dt.datetime(2025, 3, 28, 20)
LAST_SNAPSHOT = dt.date(2025, 3, 29)

CITY_CODES = [
    "01001",
    "01002",
    "2A004",
    "1001",
    "00000",
    "0",
    "",
    "0 ",
    "é/%=\n",
    "__HIVE_DEFAULT_PARTITION__",
]
CITY_NAMES = [
    "Paris",
    "PARIS",
    "Nantes",
    "Vincennes ",
    "Rezé",
    "REZÉ",
    "Rezé",
    "Saint-Denis",
    "",
    None,
]
STATION_CODES = [
    "1",
    "01",
    "7",
    "007",
    "10",
    "2-bis",
    "",
    " ",
    "é",
    "a",
    "A",
    "\U0001f6b2",
    "￮",
    "x'y\"z",
]
NAMES = [
    "Gare",
    "gare ",
    "Mairie",
    'a "b"\n\\c\r\t ',
    "",
    "  ",
    "\U0001f6b2" * 3,
    "~",
    "long " * 500,
    None,
]
STATUSES = ["OUI", "OUI", "OPEN", "NON", " closed ", "\tNON", None]
COUNTS = [0, 0, 0, 0, 1, 2, 3, 5, 8, 13, 20, 20, -1, None]
EXTREME_COUNTS = [2**31 - 1, -(2**31)]
COUNT_TEXTS = [
    "0",
    "0",
    "12",
    "12.0",
    "2.5",
    "-2.5",
    "0.49",
    "-0.4",
    "",
    "n/a",
    " 3",
    "3\n",
    "1e2",
    "1234567890",
    None,
]
POSITIONS = [
    *[(2.35 + step / 400, 48.85) for step in range(8)],
    (2.35, 48.85),
    (2.35, 48.8501),
    (179.9995, 10.0),
    (-179.9995, 10.0),
    (0.0, 90.0),
    (120.0, 89.999),
    (-0.0, 0.001),
    (0.0, 0.001),
    (0.0, 0.0),
    (2.0, 999.0),
    (float("nan"), 48.0),
    (None, 48.0),
]
MALFORMED_BODIES = [
    "<html>",
    '[{"a":1}',
    "[{'a':1}]",
    "[1] x",
    "[1],[2]",
    "[1,]",
    "[NaN]",
]
BAD_BODIES = [None, "", "[]", " [\n] ", "{}", "null", *MALFORMED_BODIES]


class _EdgeCaseBuilder:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def sometimes(self, probability):
        return self.random.random() < probability

    def count(self):
        return self.pick(EXTREME_COUNTS if self.sometimes(0.02) else COUNTS)

    def city_code(self):
        return (
            "01001" if self.sometimes(0.4) else self.pick([*CITY_CODES, "99999", None])
        )

    def report_time(self, fetched_at):
        reported_at = fetched_at + dt.timedelta(
            minutes=self.pick([0, -5, -60, -180, -181, 60, 120])
        )
        valid = reported_at.strftime("%Y-%m-%dT%H:%M:%S") + self.pick(
            ["Z", "+00:00", "+01:00", "-02:30"]
        )
        edge_cases = [
            None,
            "",
            "n/a",
            valid[:10],
            valid[:19],
            f"{valid}\n",
            "2025-02-30T10:00:00Z",
            "1970-01-01T00:00:00Z",
        ]
        edge_cases.append("0001-01-01T00:00:00Z")
        return self.pick(edge_cases) if self.sometimes(0.15) else valid

    def polled(self, n_polls, codes, make_values):
        """Generate records at irregular poll intervals, with IDs in arrival order and some very late arrivals."""
        intervals = [dt.timedelta(hours=hours) for hours in (1, 1, 1, 1, 0.5, 2, 3)] + [
            dt.timedelta(microseconds=700_001)
        ]
        fetched_at, arrivals = FIRST_POLL, []
        for poll in range(n_polls):
            polled_codes = [code for code in codes if self.sometimes(0.8)] + [
                codes[0]
            ] * self.pick([0, 0, 12])
            for code in polled_codes + [None] * self.pick([0] * 8 + [1, 2]):
                delay = self.pick([0] * 12 + [3, 40]) + self.random.random()
                arrivals.append(
                    (poll + delay, (fetched_at, code, *make_values(fetched_at)))
                )
            fetched_at += self.pick(intervals if poll > n_polls / 2 else intervals[:-1])
        rows = [
            (index * 70_001, *row)
            for index, (_, row) in enumerate(sorted(arrivals, key=lambda pair: pair[0]))
        ]
        return self.redelivered(rows)

    def redelivered(self, rows):
        rows = rows + self.random.sample(rows, len(rows) // 10) + [rows[0]] * 20
        return self.random.sample(rows, len(rows))

    def position(self):
        return (
            None
            if self.sometimes(0.05)
            else dict(zip(("lon", "lat"), self.pick(POSITIONS), strict=True))
        )

    def paris_values(self, fetched_at):
        attributes = (
            self.pick(NAMES),
            self.pick(CITY_NAMES),
            self.city_code(),
            self.position(),
            self.pick(STATUSES),
        )
        return (
            *attributes,
            self.count(),
            self.count(),
            self.pick([0, self.count()]),
            self.report_time(fetched_at),
        )

    def nantes_values(self, fetched_at):
        attributes = (
            self.pick(NAMES),
            self.pick(CITY_NAMES),
            self.pick(NAMES),
            self.position(),
            self.pick(STATUSES),
        )
        return (
            *attributes,
            self.count(),
            self.pick(COUNT_TEXTS),
            self.count(),
            self.report_time(fetched_at),
        )

    def element(self, feed, fetched_at):
        def pick_count():
            return self.pick(
                [
                    self.count(),
                    self.count(),
                    self.pick(COUNT_TEXTS),
                    12.0,
                    2.5,
                    10**12,
                    True,
                    [1],
                ]
            )

        position = self.pick(
            [{"lon": 2.25, "lat": "48.5"}, {"lon": "x"}, '{"lon": 1}', [1, 2], None]
        )
        code = self.pick([*STATION_CODES, 7, 10])
        name = self.pick(NAMES)
        city = self.pick(CITY_NAMES)
        if feed == "communes":
            fields = {
                "code": self.pick(CITY_CODES),
                "nom": city,
                "population": pick_count(),
                "Nom": {"a": [None]},
            }
        elif feed == "paris":
            fields = {
                "stationcode": code,
                "name": name,
                "nom_arrondissement_communes": city,
                "is_installed": False,
            }
            fields |= {
                "code_insee_commune": self.city_code(),
                "coordonnees_geo": position,
                "capacity": pick_count(),
            }
            fields |= {
                "numdocksavailable": pick_count(),
                "numbikesavailable": pick_count(),
            }
            fields |= {"duedate": self.report_time(fetched_at), "": 1}
        else:
            fields = {
                "number": code,
                "name": name,
                "contract_name": city,
                "address": {"street": 'a"1', "n": [4]},
            }
            fields |= {
                "position": position,
                "status": self.pick(STATUSES),
                "bike_stands": pick_count(),
            }
            fields |= {
                "available_bike_stands": pick_count(),
                "available_bikes": pick_count(),
            }
            fields |= {"last_update": self.report_time(fetched_at), "new field": "x"}
        return {
            key: value
            for index, (key, value) in enumerate(fields.items())
            if index == 0 or self.sometimes(0.9)
        }

    def responses(self):
        """Generate four days of responses, starting before the latest snapshot. Some Paris codes are missing on day 3."""
        rows = []
        for offset in range(-1, 3):
            for feed in (
                "paris",
                "nantes",
                "communes",
                "Valdorne",
                "valdorne",
                "é/%= x",
                "",
                "007",
            ):
                for zone, hour in [
                    (1, 0),
                    (1, 2.5),
                    (1, 2.5),
                    (-2, 23.9999999),
                    (-2, 6),
                ]:
                    fetched_at = dt.datetime(2025, 3, 29 + offset) + dt.timedelta(
                        hours=hour
                    )
                    elements = [
                        self.element(feed, fetched_at)
                        for _ in range(self.random.randint(1, 12))
                    ]
                    if (offset, feed) in [(1, "paris"), (0, "valdorne")]:
                        elements += [
                            None,
                            5,
                            '{"stationcode": "9", "number": 9}',
                            [{"stationcode": "9"}],
                            {},
                        ]
                    body = json.dumps(
                        elements,
                        indent=self.pick([None, 1]),
                        ensure_ascii=self.sometimes(0.5),
                    )
                    body = (
                        self.pick(BAD_BODIES)
                        if hour and self.sometimes(0.4)
                        else f"\r\n {body}\n"
                    )
                    rows.append(
                        (
                            feed,
                            zone,
                            fetched_at,
                            self.pick([200, 200, 200, 503, None]) if hour else 200,
                            body,
                        )
                    )
        self.random.shuffle(rows)
        return self.redelivered(
            [(response_id, *row) for response_id, row in enumerate(rows)]
        )

    def days(self, first_offset, last_offset):
        offsets = [
            offset
            for offset in range(first_offset, last_offset)
            if self.sometimes(0.85)
        ] + [last_offset]
        return [LAST_SNAPSHOT + dt.timedelta(days=offset) for offset in offsets]

    def history(self, entity_ids, days, make_values):
        """Generate snapshot rows for entities that appear, disappear and occasionally change attributes."""
        rows = []
        for entity_id in entity_ids:
            start, end = sorted(self.random.choices(range(len(days) + 1), k=2))
            active_days = self.pick(
                [days, days, days[start:], days[start:end], days[start : start + 3]]
            )
            values = make_values()
            for created_date in active_days:
                values = make_values() if self.sometimes(0.1) else values
                if self.sometimes(0.92):
                    rows.append(
                        {"id": entity_id, "created_date": created_date, **values}
                    )
        return rows

    def station_values(self):
        longitude, latitude = self.pick(POSITIONS)
        text_fields = {
            "code": "c",
            "name": self.pick(NAMES),
            "city_name": self.pick(CITY_NAMES),
            "address": None,
        }
        location = {
            "city_code": self.city_code(),
            "longitude": longitude,
            "latitude": latitude,
        }
        return {
            **text_fields,
            **location,
            "status": self.pick(STATUSES),
            "capacitty": self.pick([20, self.count()]),
        }

    def city_values(self):
        return {"name": self.pick(CITY_NAMES), "nb_inhabitants": self.count()}


def build_edge_case_tables(seed=1):
    builder = _EdgeCaseBuilder(seed)
    station_ids = [
        f"{prefix}-{code}" for prefix in ("PARIS", "NANTES") for code in STATION_CODES
    ] + ["", "SOLO", "-1"]
    station_days = builder.days(-40, 0)
    renumbered_stations = [
        {
            **builder.station_values(),
            "id": f"SITE-{suffix}",
            "longitude": 5.0,
            "latitude": 45.0,
            "created_date": day,
        }
        for index, day in enumerate(station_days[::3])
        for suffix in (index, f"{index}b")
    ]
    report_ages = [dt.timedelta(days=age) for age in (0, 0, 1, 2, 20_000, -1)]

    def pick_report_date(snapshot_date):
        return builder.pick(
            [None, snapshot_date - builder.pick(report_ages), station_days[5]]
        )

    return {
        "feed_responses": builder.responses(),
        "paris_records": builder.polled(120, STATION_CODES, builder.paris_values),
        "nantes_records": builder.polled(50, STATION_CODES, builder.nantes_values),
        "commune_records": builder.polled(
            30, CITY_CODES, lambda _: builder.city_values().values()
        ),
        "station_history": builder.history(
            station_ids, station_days, builder.station_values
        )
        + renumbered_stations,
        "city_history": builder.history(
            CITY_CODES, builder.days(-37, -1), builder.city_values
        ),
        "statement_history": [
            (
                station,
                builder.count(),
                builder.count(),
                pick_report_date(snapshot_date),
                snapshot_date,
            )
            for snapshot_date in builder.days(-43, 0)
            for station in [*station_ids, "GHOST-1"]
            if builder.sometimes(0.5 if snapshot_date.day == 10 else 0.9)
        ],
        "station_dim": [
            {"id": station, **builder.station_values()}
            for station in [*station_ids[3:], "GONE-1"]
        ],
        "city_dim": [
            {"id": city, **builder.city_values()} for city in [*CITY_CODES[:6], "GONE"]
        ],
        "station_facts": [
            (
                station,
                city,
                builder.count(),
                builder.count() if station else None,
                builder.pick([None, FIRST_POLL]),
                load_date,
            )
            for load_date in builder.days(-50, -30) + [LAST_SNAPSHOT]
            for station in station_ids
            for city in sorted(
                {builder.pick(["01001", builder.pick(CITY_CODES)]) for _ in range(2)}
            )
        ],
    }
