"""Small test datasets for every input table. All rows and payloads, including the malformed ones, are synthetic."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np

from kilocast.operators.networks import model
from kilocast.sources import tables
from tests.support import write_input_file

FIRST_DAY = date(2019, 4, 1)
TOTAL_DAYS = 457
NOON = datetime(2020, 7, 1, 12)
JUST_AFTER_NOON = NOON + timedelta(microseconds=1)

ORDINARY = -7
GAPPY = 2**40
CONSTANT = 3
WEEKLY = 4
SHORT = 5
SINGLE = 6
ALL_NULL = 7
LATE = 8
PERIODIC = 9

EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2019-03-31",
    " 2019-03-31 05:00",
    "2019-03-31 05:00 ",
    "2019-03-31 05:00\n",
    "2019-03-31T05:00",
    "2019-03-31 05:00:00",
    "2019-03-31 24:00",
    "2019-03-31 05:60",
    "2019-02-30 05:00",
    "2019-3-31 05:00",
    "2019-10-27 2A:10",
]


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(int(offset))


def generate_demand_curve(seed: int, num_days: int = TOTAL_DAYS) -> np.ndarray:
    """Generate daily demand in kWh with a weekend dip, long-period seasonality and Gaussian noise."""
    day_offsets = np.arange(num_days)
    noise = np.random.default_rng(seed).normal(0, 8e3, num_days)
    return (
        7e5
        - 9e4 * (day_offsets % 7 >= 5)
        + 4e4 * np.sin(day_offsets / 50 + seed)
        + noise
    )


def point(value, reading_date) -> dict:
    return {
        "value": value,
        "percentage": 1,
        "datetime": (
            f"{reading_date}T00:00:00.000+02:00" if reading_date else reading_date
        ),
    }


def make_daily_body(points: list, *extra_entries) -> str:
    included = [
        {"type": "Demand", "attributes": {"title": "Ñu\n", "values": points}},
        *extra_entries,
    ]
    return json.dumps(
        {"data": {"id": "x"}, "included": included}, ensure_ascii=False, indent=1
    )


def make_intraday_body(records: list) -> str:
    return f"panel.reply7({json.dumps({'rows': records})});\n"


def daily_demand() -> list[tuple]:
    rows = [
        (ORDINARY, day(n), value) for n, value in enumerate(generate_demand_curve(1))
    ]
    for n, value in enumerate(generate_demand_curve(2)):
        if n % 41 not in (7, 8):
            rows.append(
                (
                    GAPPY,
                    day(n),
                    {100: None, 370: None, 200: 0.0, 400: 0.0, 250: 2e6}.get(n, value),
                )
            )
    rows += [(CONSTANT, day(n), 333_333.3) for n in range(TOTAL_DAYS)]
    rows += [
        (WEEKLY, day(n), generate_demand_curve(4)[n])
        for n in [*range(0, 140, 7), 150, *range(161, TOTAL_DAYS, 7)]
    ]
    rows += [(SHORT, day(360 + n), 1e5 + n * n) for n in range(12)]
    rows += [
        (SINGLE, day(380), -5.0),
        *((ALL_NULL, day(n), None) for n in range(340, 400)),
    ]
    rows += [
        (LATE, day(n), generate_demand_curve(8)[n]) for n in range(366, TOTAL_DAYS)
    ]
    rows += [(PERIODIC, day(n), 5e5 + 1e4 * (n % 7) ** 2) for n in range(230, 400)]
    return _shuffle_rows(rows + rows[::9] + [rows[3]] * 500)


def daily_payloads() -> list[tuple]:
    def make_valid_points(seed: int, start: int, end: int) -> list[dict]:
        return [
            point(generate_demand_curve(seed)[n], day(n)) for n in range(start, end)
        ]

    edge_case_points = [
        point(1, day(0)),
        point(2.5e5, day(0)),
        point(-0.25, day(1)),
        *(point(value, day(2)) for value in (None, "n/a", "12", True, [3], {"kWh": 3})),
        *(
            point(4, invalid_date)
            for invalid_date in (
                None,
                "2020-02-30",
                "13/06/2020",
                "2019-4-05",
                " 2019-04-05",
            )
        ),
        {"datetime": "2019-04-06"},
        {"value": 6, "datetime": "2019-04-07"},
        {"value": 7, "datetime": 20190408},
        {"Value": 8, "datetime": "2019-04-09"},
        None,
        9,
        [point(10, day(10))],
        point(11, day(600)),
    ]
    valid_body = make_daily_body(make_valid_points(3, 0, 3))
    invalid_bodies = [
        None,
        "",
        " ",
        "<html>busy</html>",
        valid_body[:-20],
        valid_body + " tail",
        f"{valid_body},{valid_body}",
        f"[{valid_body}]",
    ]
    invalid_bodies += [
        "null",
        '{"errors": []}',
        '{"included": []}',
        '{"included": [{"attributes": {"values": 3}}]}',
    ]
    payloads = [
        (ORDINARY, NOON, make_daily_body(make_valid_points(1, 0, 300))),
        (
            ORDINARY,
            JUST_AFTER_NOON,
            make_daily_body(
                make_valid_points(11, 290, TOTAL_DAYS),
                {"attributes": {"values": [point(1, day(5))]}},
            ),
        ),
        (
            GAPPY,
            NOON,
            make_daily_body(
                make_valid_points(2, 0, 120) + make_valid_points(2, 125, 420), 7
            ),
        ),
        (GAPPY, NOON, make_daily_body(make_valid_points(12, 90, 110))),
        (20, NOON, make_daily_body(edge_case_points)),
        (20, NOON, make_daily_body(edge_case_points)),
        (21, NOON, make_daily_body(make_valid_points(5, 0, 1))),
        (22, JUST_AFTER_NOON, make_daily_body([])),
        *((22, NOON, body) for body in invalid_bodies),
    ]
    return [
        (
            payload_id,
            zone_id,
            day(20 if payload_id == 7 else 0),
            day(9),
            fetched_at,
            body,
        )
        for payload_id, (zone_id, fetched_at, body) in enumerate(payloads)
    ]


def csv_files() -> list[tuple]:
    valid_lines = [
        f"{day(n)},{value / 1e6:.7f}"
        for n, value in enumerate(generate_demand_curve(6, 120))
    ]
    edge_case_cells = [
        "",
        "NaN",
        "n/a",
        "0,5",
        " 1",
        '"1"',
        "1e999",
        "-1.5E-1",
        "+2",
        "1d",
        "0x10",
        "Infinity",
    ]
    edge_case_lines = [
        f"{day(200 + n)},{cell}" for n, cell in enumerate(edge_case_cells)
    ]
    edge_case_lines += [
        "",
        "times,values",
        "30/04/2019,1",
        "2019-02-30,1",
        "2019-05-01",
        valid_lines[0],
        valid_lines[0],
        f"{day(1)},0.9",
    ]
    return [
        (1, 1, "train", "\n".join(["times,values", *valid_lines, ""])),
        (2, 1, "train", "\r\n".join(["times,values", *edge_case_lines])),
        (3, 1, "eval", "times,values\n2020-04-01,1\n2020-04-02,\r\n"),
        (4, 2, "train", None),
        (5, 2, "train", ""),
        (6, 2, "eval", "times,values"),
        (7, 2, "Train", "times,values\n2019-04-01,1\n"),
        (8, 3, "eval", "2020-04-01,1\n2020-04-02,2\n"),
    ]


def make_intraday_records() -> tuple[list[tuple], list[tuple]]:
    """Generate plan and actuals rows around Madrid's spring DST transition, which skips 02:00-03:00."""
    rng = np.random.default_rng(0)
    plan, actuals, feed_day = [], [], date(2019, 3, 31)
    for zone_id, step_minutes, num_readings in [
        (1, 10, 400),
        (2, 60, 60),
        (3, 30, 50),
        (4, 5, 12),
        (5, 10, 1),
    ]:
        for n in range(num_readings):
            ts = f"{datetime(2019, 3, 30, 21) + timedelta(minutes=step_minutes * n):%Y-%m-%d %H:%M}"
            base_demand = 8000 + 900 * np.sin(n * step_minutes / 229)
            pro, pre, dem = (
                (100.0,) * 3
                if zone_id == 3
                else np.rint(base_demand + rng.normal(0, 60, 3))
            )
            if n % 37 != 5:
                plan.append(
                    (
                        zone_id,
                        ts,
                        {9: 0.0, 19: -1.0, 29: None}.get(n, pro),
                        None if n == 39 else pre,
                    )
                )
            if n % 43 != 6:
                actuals.append(
                    (
                        zone_id,
                        ts,
                        {11: None, 21: 0.0}.get(n, dem) if zone_id != 3 else dem,
                    )
                )
    plan += [(1, ts, 1.0, 2.0) for ts in EDGE_CASE_TIMESTAMPS] + [
        (6, "2019-03-31 02:30", None, 5.0)
    ]
    actuals += [(1, ts, 3.0) for ts in EDGE_CASE_TIMESTAMPS] + [
        (7, "1969-12-31 23:59", 4.0),
        (8, None, None),
    ]
    late_plan = [
        (1, "2019-03-31 02:30", 7000.0, None),
        (1, "2019-03-31 02:30", None, 7000.0),
        *plan[::7],
    ]
    late_actuals = [
        (1, "2019-03-31 02:30", dem) for dem in (6000.0, 6500.0, None)
    ] + actuals[::5]
    return tuple(
        _shuffle_rows(
            [(*row, feed_day, NOON) for row in initial_rows]
            + [(*row, feed_day, JUST_AFTER_NOON) for row in late_rows]
        )
        for initial_rows, late_rows in ((plan, late_plan), (actuals, late_actuals))
    )


def intraday_payloads() -> list[tuple]:
    plan, actuals = make_intraday_records()
    payloads = []
    for zone_id in range(1, 9):
        plan_records = [
            {"ts": ts, "pro": pro, "pre": pre}
            for row_zone_id, ts, pro, pre, *_ in plan
            if row_zone_id == zone_id
        ]
        actuals_records = [
            {"ts": ts, "dem": dem, "wind": 3}
            for row_zone_id, ts, dem, *_ in actuals
            if row_zone_id == zone_id
        ]
        payloads += [
            (zone_id, "plan", make_intraday_body(plan_records)),
            (zone_id, "actuals", make_intraday_body(actuals_records)),
        ]
    edge_case_records = [
        {"ts": "2019-04-03 00:00", "dem": 1, "only_first": 1},
        {
            "ts": "2019-04-03 00:10",
            "dem": "12",
            "note": "a),{(b",
            "ok": True,
            "never": None,
        },
        {"ts": "2019-04-03 00:20", "Dem": 5, "pro": 9, "hz": 5e1, "nested": {"a": [1]}},
        {"dem": 2.5, "hz": 50, "note": 1, "zone_id": 1, "odd name": 2},
        {},
    ]
    valid_body = make_intraday_body(edge_case_records)
    invalid_bodies = [
        None,
        "",
        "<html>(503)</html>",
        valid_body[:-9],
        json.dumps({"rows": edge_case_records}),
        "cb({})",
        "cb([{}])",
    ]
    invalid_bodies += [
        make_intraday_body([*edge_case_records, 3]),
        make_intraday_body([*edge_case_records, None]),
        'cb({"a": [{}, {}], "b": []})',
        ")cb(",
    ]
    payloads += [
        (1, "actuals", valid_body),
        (1, "other", valid_body),
        (9, "plan", make_intraday_body([])),
    ]
    payloads += [(9, "actuals", body) for body in invalid_bodies]
    return [
        (payload_id, zone_id, feed, date(2019, 3, 31), NOON, body)
        for payload_id, (zone_id, feed, body) in enumerate(payloads)
    ]


def feeder_loads() -> list[tuple]:
    def generate_load_curve(seed: int, days: np.ndarray) -> np.ndarray:
        noise = np.random.default_rng(seed).normal(0, 1.5, len(days))
        return 30 + 0.03 * days + 15 * np.cos(days / 58) + 3 * (days % 7 < 5) + noise

    rows = []
    days_by_feeder = {
        1: np.arange(1100),
        2: np.delete(np.arange(-30, 1060), [50, 51]),
        3: np.arange(400),
        4: np.arange(35),
    }
    for feeder_id, days in days_by_feeder.items():
        rows += [
            (feeder_id, n, None if n in (77, 1020) else value)
            for n, value in zip(days, generate_load_curve(feeder_id, days))
        ]
    return _shuffle_rows(
        rows + [(5, n, 42.1) for n in range(1010)] + [(6, 0, None), (7, 5, 1.0)]
    )


def fetch_ranges() -> list[tuple]:
    start, end = date(2019, 3, 30), date(2019, 4, 2)
    date_ranges = [
        (start, end),
        (start, end),
        (date(2019, 3, 31), date(2019, 4, 4)),
        (start, start),
        (end, start),
    ]
    date_ranges += [(None, end), (start, None)]
    requested_ranges = [
        (zone_id, cadence, *date_range)
        for zone_id in (1, 9)
        for cadence in ("daily", "intraday", "Intraday", "monthly", None)
        for date_range in date_ranges
    ]
    return [(range_id, *row) for range_id, row in enumerate(requested_ranges)]


def saved_linear_models() -> list[tuple]:
    rng = np.random.default_rng(3)
    model_specs = [
        (ORDINARY, NOON, 30),
        (ORDINARY, JUST_AFTER_NOON, 20),
        (ORDINARY, JUST_AFTER_NOON, 7),
        (GAPPY, NOON, 30),
    ]
    model_specs += [
        (CONSTANT, NOON, 33),
        (SHORT, NOON, 1),
        (LATE, NOON, 20),
        (99, NOON, 7),
    ]
    return [
        (
            model_id,
            zone_id,
            saved_at,
            rng.normal(),
            rng.normal(0, 0.2, num_weights).tolist(),
        )
        for model_id, (zone_id, saved_at, num_weights) in enumerate(model_specs)
    ]


def saved_networks() -> list[tuple]:
    model_specs = [
        ("dense", JUST_AFTER_NOON, model.dense(30)),
        ("dense", JUST_AFTER_NOON, model.dense(30)),
        ("dense", NOON, model.dense(30)),
        ("rnn", NOON, model.stacked_rnn(30, 61, head_units=61)),
        ("conv_lstm", NOON, model.conv_lstm(30, taps=3)),
        ("conv_bilstm", NOON, model.conv_lstm(30, taps=5, bidirectional=True)),
    ]
    rows = []
    for model_id, (name, saved_at, architecture) in enumerate(model_specs):
        parameters = np.random.default_rng(model_id).normal(0, 0.08, architecture.size)
        network = model.Network(architecture, parameters, np.zeros_like(parameters))
        rows.append((model_id, name, saved_at, network.to_document()["layers"]))
    return rows


def write_tables(base_dir: Path) -> str:
    plan, actuals = make_intraday_records()
    feeds = [
        ("daily", "daily"),
        ("plan", "intraday"),
        ("actuals", "intraday"),
        ("summary", "monthly"),
    ]
    rows_by_table = {
        tables.FEED_ENDPOINTS: [
            (feed, cadence, f"https://feeds.example/{feed}?v=1")
            for feed, cadence in feeds
        ],
        tables.FETCH_RANGES: fetch_ranges(),
        tables.DAILY_PAYLOADS: daily_payloads(),
        tables.DAILY_DEMAND: daily_demand(),
        tables.CSV_FILES: csv_files(),
        tables.INTRADAY_PAYLOADS: intraday_payloads(),
        tables.INTRADAY_PLAN: plan,
        tables.INTRADAY_ACTUALS: actuals,
        tables.FEEDER_LOADS: feeder_loads(),
        tables.SAVED_LINEAR_MODELS: saved_linear_models(),
        tables.SAVED_NETWORKS: saved_networks(),
    }
    for table, rows in rows_by_table.items():
        write_input_file(base_dir, table, rows)
    return str(base_dir)


def _shuffle_rows(rows: list[tuple]) -> list[tuple]:
    return [rows[index] for index in np.random.default_rng(0).permutation(len(rows))]
