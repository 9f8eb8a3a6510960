"""Tests for proposed city code and position repairs, using synthetic errors and hand-computed expected results."""

from spokehouse.quality.repairs import repair_city_codes, repair_positions
from spokehouse.schemas import CITY_HISTORY
from tests.helpers import DAY, assert_same_rows, day, make_df, make_station_df


def history(spark, columns, **series_by_station):
    """Build a station history from each station's consecutive daily values, ending at the latest snapshot."""
    rows = [
        {
            "id": station_id,
            "created_date": day(-days_ago),
            **dict(zip(columns, values, strict=True)),
        }
        for station_id, series in series_by_station.items()
        for days_ago, values in enumerate(reversed(series))
    ]
    return make_station_df(spark, rows)


def test_city_code_repair_uses_highest_priority_source(spark):
    names = {
        "01001": "Bourg",
        "44109": "Nantes",
        "93066": "Saint-Denis",
        "97411": "Saint-Denis",
        "00000": "Inconnue",
    }
    cities_df = make_df(
        spark,
        CITY_HISTORY.columns,
        [(code, name, 1, DAY) for code, name in names.items()],
    )
    stations_df = history(
        spark,
        ["city_code", "city_name"],
        sound=[("44109", "Bourg")],
        short=[("44109", None), ("1001", "Nantes")],
        forgot=[("01001", None), ("93066", None), ("99999", None), (None, "Nantes")],
        named=[("0", "NANTES")],
        ambiguous=[("00000", "Saint-Denis")],
    )
    assert_same_rows(
        repair_city_codes(stations_df, cities_df),
        [
            ("short", "1001", "01001", "padded_code"),
            ("forgot", None, "93066", "earlier_snapshot"),
            ("named", "0", "44109", "city_name"),
            ("ambiguous", "00000", None, None),
        ],
    )


def test_position_repair_compares_against_usual_position(spark):
    usual_position = (2.25, 48.5)
    stations_df = history(
        spark,
        ["longitude", "latitude"],
        nudged=[usual_position, usual_position, (2.26, 48.5)],
        swapped=[usual_position, usual_position, (48.5, 2.25)],
        stray=[usual_position, usual_position, (5.0, 45.0)],
        blank=[usual_position, (0.0, 0.0), (0.0, 0.0)],
        unplaced=[(None, None)],
    )
    assert_same_rows(
        repair_positions(stations_df).drop("longitude", "latitude"),
        [
            ("swapped", "swapped", *usual_position, 2),
            ("stray", "far_from_usual", *usual_position, 2),
            ("blank", "unusable", *usual_position, 1),
            ("unplaced", "unusable", None, None, 0),
        ],
    )
