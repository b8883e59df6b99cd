"""Small input tables covering the edge cases that the schemas allow. All names and readings are synthetic.

- Windy has two months of data, an outage longer than two blocks, a city whose data starts late, a city without
  weather data and a city whose measures are partly or wholly missing.
- Brief has three days of data, a constant wind speed, and readings not aligned to the 15-minute grid.
- Sparse has a single off-grid reading that yields no grid points, and one that forms a single-point grid.
- Apart has two cities whose time ranges do not overlap.
- Nowhere has no sites, and a forecast with only negative values.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from typing import Any

from heliovane.operators.market import METRICS, PROVINCIAL_TOTAL
from heliovane.sources.schemas import (
    AREA_MEASURES,
    EXTENDED_MEASURES,
    PREDICTIONS,
    STATION_MEASURES,
)

Row = dict[str, Any]
HOUR, DAY = timedelta(hours=1), timedelta(days=1)
MISSING_VALUES = (None, math.nan, math.inf, -math.inf, -999.0)
FIRST = datetime(2025, 3, 20)
LAST = datetime(2025, 5, 17)

_SITE_FIELDS = "site_id province city coordinate wind_zone paired_city wind_capacity solar_capacity".split()
_SITES = [
    (7, "Windy", "Alder", "33.0,119.0", "north", "Birch", 500, 100),
    (3, "Windy", "Birch", " 32.5 , 118.5 ", "south", "Ghost", 500, 300),
    (5, "Windy", "Cedar", "119.0,33.0", "North", "Alder", 120, None),
    (6, "Windy", "Damson", None, "north", None, 0, 50),
    (8, "Windy", "Ghost", "33;119", "south", "Alder", None, 80),
    (9, "Windy", "Elm", "31.0,121.0", None, "Damson", 40, 0),
    (11, "Brief", "Alder", "28.0,112.0", "south", "Alder", 300, 300),
    (12, "Brief", "Flat", "28.5,112.5", "south", "Alder", 200, 10),
    (13, "Brief", "Ghost", "80.0,112.0", "north", None, 1, None),
    (21, "Sparse", "Between", "30.0,110.0", "north", None, 100, 100),
    (22, "Sparse", "Once", "30.0,110.0", "north", None, 50, 100),
    (31, "Apart", "Early", None, None, "Late", 100, 100),
    (32, "Apart", "Late", "30.0,110.0", None, "Early", 100, 100),
]


def _times(first: datetime, last: datetime, step: timedelta) -> list[datetime]:
    return [first + n * step for n in range((last - first) // step + 1)]


def _wind_speed(time: datetime, city: str = "") -> float:
    hours = (time - FIRST) / HOUR
    if city == "Flat":
        return 7.3
    if city == "Elm":
        return 8 + 4 * math.sin(hours / 3.1)
    return (
        8
        + 4 * math.sin(hours / 11)
        + (4 * math.sin(hours / 3.1) if city == "Cedar" else math.sin(hours / 5))
    )


def _solar_factor(time: datetime) -> float:
    return max(0.0, math.sin((time.hour + time.minute / 60 - 6) / 13 * math.pi))


class _TableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.ids = count(1)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def spoil(self, value: float, missing_rate: float = 0.06) -> float | None:
        return (
            self.random.choice(MISSING_VALUES) if self.chance(missing_rate) else value
        )

    def measures(self, names: tuple[str, ...], time: datetime, city: str) -> Row:
        values = {name: self.random.uniform(-10, 110) for name in names}
        values["windspeed_100m"] = _wind_speed(time, city)
        values["windspeed_200m"] = 1.1 * _wind_speed(time, city)
        values["shortwave_radiation_instant"] = 800 * _solar_factor(time) - 5
        return {
            name: self.spoil(round(values[name], 1), 0 if city == "Flat" else 0.06)
            for name in names
        }

    def revisions(self, row: Row, version: datetime) -> Iterator[Row]:
        """Yield a row, occasionally duplicated, with a revision time that may be tied or null."""
        lead_days = (row["date_time"].date() - version.date()).days
        row = {
            **row,
            "ingest_id": next(self.ids),
            "version": version,
            "version_diff": None if self.chance(0.004) else lead_days,
            "update_time": self.random.choice(
                [None, version, version + HOUR, version + 3 * DAY]
            ),
        }
        yield from [row] * (2 if self.chance(0.05) else 1)

    def station_forecasts(self) -> Iterator[Row]:
        off_grid_start = datetime(2025, 5, 2, 0, 7, 30, 500)
        outage = (datetime(2025, 3, 23), datetime(2025, 4, 28))
        stations = {
            ("001", "Windy", "Alder"): _times(FIRST, LAST, 3 * HOUR),
            ("01", "Windy", "Alder"): _times(FIRST, LAST, 6 * HOUR),
            ("002", "Windy", "Birch"): _times(FIRST, LAST, 3 * HOUR),
            ("003", "Windy", "Cedar"): _times(FIRST + 2 * DAY, LAST + DAY, 3 * HOUR),
            ("004", "Windy", "Damson"): [
                t
                for t in _times(FIRST, LAST, 3 * HOUR)
                if not outage[0] < t < outage[1]
            ],
            ("005", "Windy", "Elm"): _times(FIRST, LAST, 3 * HOUR),
            ("011", "Brief", "Alder"): _times(
                off_grid_start, off_grid_start + 3 * DAY, timedelta(minutes=50)
            ),
            ("012", "Brief", "Flat"): _times(
                off_grid_start, off_grid_start + 2 * DAY, timedelta(minutes=7)
            ),
            ("021", "Sparse", "Between"): [off_grid_start],
            ("022", "Sparse", "Once"): [datetime(2025, 5, 2, 12)],
            ("031", "Apart", "Early"): _times(FIRST, FIRST + 2 * HOUR, HOUR),
            ("032", "Apart", "Late"): _times(LAST, LAST + 20 * HOUR, HOUR),
        }
        for (code, province, city), times in stations.items():
            for time in times:
                for revision in range(self.random.choice([1, 1, 2, 3])):
                    values = self.measures(STATION_MEASURES, time, city)
                    if city == "Cedar":
                        values["temperature_2m"] = None
                    if city == "Cedar" and outage[0] < time < outage[1]:
                        values.update(precipitation_instant=None, pressure_surface=None)
                    if city in ("Birch", "Late") and time < times[0] + 10 * HOUR:
                        values.update(
                            windspeed_100m=None, shortwave_radiation_instant=None
                        )
                    reported_city = (
                        self.random.choice([None, f"{city} ", "Unknown"])
                        if revision and self.chance(0.1)
                        else city
                    )
                    row = {
                        "station_code": code,
                        "province": province,
                        "city": reported_city,
                        "date_time": time,
                        **values,
                    }
                    issue_time = (
                        datetime.combine(time.date(), datetime.min.time())
                        - 16 * HOUR
                        - revision // 2 * 12 * HOUR
                    )
                    yield from self.revisions(row, issue_time)

    def extended_forecasts(self) -> Iterator[Row]:
        issue_times = [
            datetime(2025, 3, 20, 8),
            datetime(2025, 4, 9, 8),
            datetime(2025, 4, 10, 8),
            datetime(2025, 4, 28, 8),
        ]
        for version in [
            *issue_times,
            datetime(2025, 4, 28, 20),
            datetime(2025, 4, 28, 8, 0, 1),
        ]:
            for code, province, city, days in [
                ("001", "Windy", "Alder", 41),
                ("01", "Windy", "Alder", 41),
                ("002", "Windy", "Birch", 20),
                ("011", "Brief", "Alder", 41),
                ("099", "Windy", None, 2),
            ]:
                for time in _times(
                    version,
                    version + (days if version in issue_times else 1) * DAY,
                    6 * HOUR,
                ):
                    key_fields = {
                        "station_code": code,
                        "province": province,
                        "city": city,
                        "date_time": time,
                    }
                    yield from self.revisions(
                        {**key_fields, **self.measures(EXTENDED_MEASURES, time, city)},
                        version,
                    )

    def weighted_forecasts(self) -> Iterator[Row]:
        steps = [0, 1, 2, 3, 6, 9, 12, 18, 24, 30]
        for day, n_steps in enumerate([1, 2, 3, *[len(steps)] * 17]):
            version = datetime(2025, 4, 20, 8) + day * DAY
            for technology in ("wind", "solar"):
                for step in steps[:n_steps] + self.random.sample(steps[:n_steps], 1):
                    time = version + step * HOUR
                    row = {
                        "province": "Windy",
                        "technology": technology,
                        "meteo_scope": "city",
                        "scope_name": "Alder",
                        "date_time": time,
                        "coordinate": self.random.choice(
                            ["33.0,119.0"] * 6 + [None, None, "33;119"]
                        ),
                        "total_precipitation": self.spoil(
                            step * self.random.uniform(0.8, 1)
                        ),
                        "shortwave_radiation": self.spoil(
                            step * self.random.uniform(8e5, 1e6)
                        ),
                    }
                    yield from self.revisions(
                        {**row, **self.measures(AREA_MEASURES, time, "Alder")}, version
                    )

    def offshore_wind(self) -> Iterator[Row]:
        irregular_times = sorted(
            {
                FIRST + timedelta(seconds=self.random.uniform(0, 5 * 86400))
                for _ in range(600)
            }
        )
        series = {
            1: irregular_times,
            2: [
                t
                for t in _times(FIRST, FIRST + 20 * DAY, HOUR)
                if not 3 < (t - FIRST).days < 9
            ],
            3: [FIRST + 13 * HOUR],
            4: _times(FIRST, FIRST + 5 * DAY, 3 * HOUR),
            5: [FIRST, FIRST + HOUR, FIRST + 3 * HOUR],
        }
        for key, times in series.items():
            for time in times + self.random.sample(times, len(times) // 10):
                is_missing = key == 4 or (
                    key == 2 and (time - FIRST).days in (0, 10, 11, 12, 13, 14, 15, 20)
                )
                value = (
                    None
                    if is_missing
                    else self.spoil(round(self.random.uniform(0, 20), 1), 0.2)
                )
                yield from self.revisions(
                    {"key_id": key, "date_time": time, "windspeed_100": value}, time
                )

    def _market_value(self, metric: str, time: datetime) -> float | None:
        if self.chance(0.02):
            return self.random.choice([None, -20.0, 19000.0, 60.0, 300.0])
        if time.day == 9 and time.hour < 12:
            return 4000.125
        if metric == "new_energy_solar":
            return 9000 * _solar_factor(time) * self.random.uniform(0.95, 1)
        return min(6 * _wind_speed(time) ** 3, 9500) * self.random.uniform(0.9, 1)

    def market_rows(self) -> Iterator[Row]:
        quarter_hour = timedelta(minutes=15)
        recent_start = datetime(2025, 4, 26)
        brief_start = datetime(2025, 5, 2)
        series = [
            (
                "Windy",
                "new_energy_wind",
                "ahead",
                _times(FIRST, LAST - DAY, 2 * quarter_hour),
            ),
            (
                "Windy",
                "new_energy_solar",
                "ahead",
                _times(FIRST, LAST - DAY, 2 * quarter_hour),
            ),
            (
                "Windy",
                "new_energy_wind",
                "realtime",
                _times(recent_start, LAST - DAY, 2 * quarter_hour),
            ),
            (
                "Windy",
                "new_energy_wind",
                "weekly",
                _times(recent_start, recent_start + HOUR, quarter_hour),
            ),
            (
                "Brief",
                "new_energy_wind",
                "ahead",
                _times(brief_start, brief_start + 20 * HOUR, quarter_hour),
            ),
            (
                "Brief",
                "new_energy_solar",
                "ahead",
                _times(
                    brief_start + 9 * HOUR, brief_start + 10 * HOUR, quarter_hour / 3
                ),
            ),
            ("Sparse", "new_energy_wind", "ahead", [datetime(2025, 5, 2, 12)]),
            *(
                (
                    "Nowhere",
                    name,
                    "ahead",
                    _times(recent_start, recent_start + 2 * HOUR, quarter_hour),
                )
                for name in (*METRICS, "price")
            ),
        ]
        invalid_dates = (
            None,
            "2025-02-30",
            "2025-5-1",
            "2025-05-01 ",
            "2025-05-01\n",
            "２０２５-05-01",
        )
        invalid_times = (None, "24:15", "9:15", "12：30", " 08:00", "08:60", "08:00\n")
        unparseable_fields = [{"info_date": text} for text in invalid_dates] + [
            {"info_time": text} for text in invalid_times
        ]
        for province, metric, trade_type, times in series:
            for time in times + self.random.sample(times, len(times) // 8):
                use_hour_24 = time.hour == time.minute == 0 and self.chance(0.6)
                value = self._market_value(metric, time)
                row = {
                    "province": province,
                    "metric": metric,
                    "trade_type": trade_type,
                    "area": PROVINCIAL_TOTAL,
                    "info_date": f"{time - use_hour_24 * DAY:%Y-%m-%d}",
                    "info_time": "24:00" if use_hour_24 else f"{time:%H:%M}",
                    "value": None if value is None else Decimal(f"{value:.3f}"),
                    "update_time": self.random.choice([None, FIRST, LAST]),
                }
                yield {**row, "record_id": next(self.ids)}
                if self.chance(0.03):
                    invalid_field = self.random.choice(
                        [
                            *unparseable_fields,
                            {"area": None},
                            {"area": f"{PROVINCIAL_TOTAL} "},
                        ]
                    )
                    yield {
                        **row,
                        **invalid_field,
                        "update_time": LAST + DAY,
                        "record_id": next(self.ids),
                    }

    def power_forecasts(self) -> Iterator[Row]:
        quarter_hour = timedelta(minutes=15)
        runs = [
            ("Windy", day + 8 * HOUR, 16)
            for day in _times(datetime(2025, 4, 20), LAST - 2 * DAY, 2 * DAY)
        ]
        runs += [
            ("Windy", FIRST + 8 * HOUR, 16),
            ("Windy", datetime(2025, 5, 8, 18), 6),
        ]
        runs += [
            ("Brief", datetime(2025, 5, 1, 8), 16),
            ("Nowhere", datetime(2025, 4, 27, 8), -32),
        ]
        for province, version, offset in runs:
            start = version + offset * HOUR
            times = _times(start, start + DAY - quarter_hour, quarter_hour) + _times(
                start + DAY, start + 2 * DAY, HOUR
            )
            for time in times[:3] if province == "Nowhere" else times:
                if province == "Nowhere" or not self.chance(
                    0.5 if version.day == 22 else 0.03
                ):
                    wind = (
                        -50.0 - time.minute
                        if province == "Nowhere"
                        else self.spoil(6 * _wind_speed(time) ** 3 - 400)
                    )
                    yield {
                        "province": province,
                        "date_time": time,
                        "version": version,
                        "version_diff": (
                            None
                            if self.chance(0.02)
                            else (time.date() - version.date()).days
                        ),
                        "meteo_source": self.random.choice(
                            ["HRES", "ENS", "ens", None]
                        ),
                        "new_energy_wind_pred": wind,
                        "new_energy_solar_pred": self.spoil(
                            8000 * _solar_factor(time) + self.random.uniform(-900, 900)
                        ),
                        "update_time": self.random.choice([None, version]),
                    }

    def forecast_changes(self, stored_forecasts: list[Row]) -> Iterator[Row]:
        keys = [
            {name: row[name] for name in ("province", "date_time", "version")}
            for row in stored_forecasts[::60]
        ]
        keys += [{**key, "province": "Fresh"} for key in keys[:15]]
        for seq in self.random.sample(range(-100, 200), 200):
            row = {
                **self.random.choice(keys),
                "seq": seq,
                "op": self.random.choice(
                    ["insert", "delete", "UPSERT", *["upsert"] * 4]
                ),
                **{
                    name: self.spoil(self.random.uniform(0, 9000), 0.5)
                    for name in PREDICTIONS
                },
            }
            if self.chance(0.05):
                row[self.random.choice(["province", "date_time", "version"])] = None
            yield from [row] * self.random.choice([1, 1, 2])

    def sequence_models(self) -> Iterator[Row]:
        def make_feature(
            city: str, measure: str, scale: float = 0.01, **overrides: Any
        ) -> Row:
            weights = [self.random.uniform(-1, 3) * scale for _ in range(96)]
            return {
                "city": city,
                "measure": measure,
                "x_mean": 7.0,
                "x_std": 3.0,
                "weights": weights,
                **overrides,
            }

        valid_features = [
            make_feature("Cedar", "windspeed_200m"),
            make_feature("Birch", "windspeed_100m"),
            make_feature("Cedar", "temperature_2m", 0.001),
            make_feature("Damson", "precipitation_instant", 0.0),
        ]
        for model_id, province, saved_time, features in [
            (9, "Windy", FIRST, [make_feature("Alder", "windspeed_100m")]),
            (2, "Windy", LAST, valid_features),
            (1, "Windy", LAST, []),
            (3, "Brief", LAST, [make_feature("Alder", "windspeed_100m")]),
            (4, "Sparse", LAST, [make_feature("Once", "windspeed_100m")]),
            (
                5,
                "Apart",
                LAST,
                [
                    make_feature("Early", "windspeed_100m"),
                    make_feature("Late", "windspeed_100m"),
                ],
            ),
            (6, "Nowhere", LAST, [make_feature("Alder", "windspeed_100m")]),
        ]:
            scaler = {"y_mean": 4000.0, "y_std": 3500.0}
            yield {
                "model_id": model_id,
                "province": province,
                "saved_time": saved_time,
                **scaler,
                "features": features,
            }


def _capacity_rows() -> Iterator[Row]:
    for province, technology, year, month, capacity in [
        ("Windy", "wind", 2024, 12, 7000.0),
        ("Windy", "wind", 2025, 3, 9000.0),
        ("Windy", "wind", 2025, 5, 10000.0),
        ("Windy", "wind", 2025, 6, math.nan),
        ("Windy", "solar", 2025, 3, math.inf),
        ("Windy", "solar", 2025, 4, 9000.0),
        ("Brief", "wind", 2025, 4, -1.0),
        ("Brief", "wind", 2025, 5, None),
    ]:
        yield {
            "province": province,
            "technology": technology,
            "year": year,
            "month": month,
            "capacity": capacity,
        }


def _holiday_rows() -> Iterator[Row]:
    for day, day_off, name in [
        (date(2025, 4, 4), True, "tomb_sweeping_day"),
        (date(2025, 4, 7), True, None),
        (date(2025, 4, 27), False, "labour_day"),
        (date(2025, 5, 1), True, "labour_day"),
        (date(2025, 5, 2), True, "Labour_Day"),
    ]:
        yield {"info_date": day, "day_off": day_off, "holiday_name": name}


def _object_rows() -> Iterator[Row]:
    # The files are intentionally malformed.
    time = "2025-05-09 00:00:00"
    version = "2025-05-08 08:00:00"
    files = {
        "weather/2025050808/a.csv": (
            "\ufeffstation_code,date_time,version,update_time,city,extra,windspeed_100m,cloudcover\r\n"
            f"007,{time},{version},{version},Alder,x,7.5,[]\r\n"
            "\r\n"
            f"007,{time}+08:00,{version}+,NaT, Alder,,-999.0,1e2\r\n"
            f",{time},{version},,Alder,,1,1\r\n"
            f"008,2025-02-30 00:00:00,{version},,Alder,,1,1\r\n"
            f"008,2025-05-09 24:00:00,{version},,Alder,,1,1\r\n"
            f"008,{time},{version},,Alder,,1,1,1\r\n"
            "station_code,date_time,version,update_time,city,extra,windspeed_100m,cloudcover\r\n"
            f"009,{time},{version},,,, 7,inf\r\n"
            f"010,{time},{version},,,,5d,.5\r\n"
            f"011,{time},2025-05-"
        ),
        "weather/2025050808/b 说明.csv": f"version,date_time,station_code,update_time\n{version},{time},007,{version}",
        "weather/2025050824/header.csv": "station_code,date_time,version\n",
        "weather/2025023008/none.csv": None,
        "weather/20250508080/no_station.csv": f"date_time,version\n{time},{version}\n",
        "weather/2025050808/a.csv.tmp": f"station_code,date_time,version\n1,{time},{version}\n",
        "Weather/2025050808": "",
        "readme.CSV": "说明",
        "power/2025050808/a.csv": (
            "province,date_time,version,new_energy_wind_pred,new_energy_solar_pred\n"
            f"Windy,{time},{version},1,2\nWindy,{time},{version},3,4\nFresh,{time},{version},5,NaN\n,{time},{version},7,8\n"
        ),
        "power/2025050808/b.csv": (
            f"\ufeffnew_energy_solar_pred,version,date_time,province\n,{version},{time},Windy\ncut\n"
        ),
        "power/2025050808/c.csv": f"province,date_time,version\nWindy,2025-05-09 00:15:00,{version}\n",
        "power/2025050808/empty.csv": "",
    }
    for key, content in files.items():
        yield {"object_key": key, "modified_time": LAST, "content": content}


def make_edge_case_tables(seed: int = 1) -> dict[str, list[Row]]:
    """Generate the rows of every input table, in random order."""
    generator = _TableGenerator(seed)
    stored_forecasts = list(generator.power_forecasts())
    tables = {
        "station_forecasts": list(generator.station_forecasts()),
        "extended_forecasts": list(generator.extended_forecasts()),
        "weighted_forecasts": list(generator.weighted_forecasts()),
        "offshore_wind": list(generator.offshore_wind()),
        "market_rows": list(generator.market_rows()),
        "sites": [dict(zip(_SITE_FIELDS, site)) for site in _SITES],
        "monthly_capacity": list(_capacity_rows()),
        "holidays": list(_holiday_rows()),
        "forecast_changes": list(generator.forecast_changes(stored_forecasts)),
        "power_forecasts": stored_forecasts,
        "bucket_objects": list(_object_rows()),
        "sequence_models": list(generator.sequence_models()),
    }
    for rows in tables.values():
        generator.random.shuffle(rows)
    return tables
