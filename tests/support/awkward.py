"""Generate a small dataset full of edge cases. All data, including corrupt files, is synthetic.

Values are sampled from short lists so that ties, duplicates, zeros and nulls are common.
"""

import datetime as dt
import json
import random
from zoneinfo import ZoneInfo

from tests.support.rows import (
    LEGS,
    day,
    make_drop_file,
    make_message,
    plant,
    make_settlement_rows,
    utc,
)
from tests.support.workbooks import (
    NOT_AVAILABLE,
    SETTLEMENT_HEADERS,
    make_plant_workbook,
    make_settlement_workbook,
)
from wattledger.config import GAS, LOCAL_ZONE, MODEL_COLUMNS, POWER
from wattledger.schemas import DAILY_REPORT_SCHEMA

# Covers both DST transitions and a year boundary.
DAYS = [
    "2022-11-05",
    "2022-11-06",
    "2022-12-31",
    "2023-01-01",
    "2023-01-02",
    "2023-03-12",
]
TIMESTAMPS = [
    "2022-12-01 08:00",
    "2023-01-10 00:00",
    "2023-01-10 00:00:00.000001",
    "2023-03-26 01:30",
]
TRADE_DATES = [
    "2022-11-30",
    "2022-12-01",
    "2022-12-15",
    "2022-12-16",
    "2022-12-28",
    "2022-12-29",
]
TRADE_DATES += ["2022-12-31", "2023-01-03", "2023-01-30"]
LOCATIONS = ["HB_HOUSTON", "HUB", "NODE", "node", "N,1 ñ&="]
BAD_TIMES = [
    "",
    "(All)",
    "2022-11-05 24:00:00",
    "2022-02-30 01:00:00",
    " 2022-11-05 01:00:00",
]
BAD_TIMES += ["2022-11-05 01:00:00\n", "2022-11-05T01:00:00", "2022-11-5 01:00:00"]
BAD_DATES = [
    "",
    "Cal 24",
    "2/30/2023",
    "13/1/2023",
    "1/1/23",
    "2023-1-1",
    "1/1/2023 ",
    "2023",
]
FILE_NAME_SUFFIXES = [".xlsx", " (1)+%20.XLSX", "", ':a/b\\c",.xlsx', "é*[x]{y}.xlsx"]
FILE_NAME_SUFFIXES += ["@1671224400000000.x"]


def generate_edge_case_tables(seed=0):
    rng = random.Random(seed)
    revenue, generation = _random_backlog_sheets(rng)
    return {
        "curve_legs": [
            {**leg._asdict(), "model_column": MODEL_COLUMNS.get(name)}
            for name, leg in LEGS.items()
        ],
        "plants": [
            plant(
                1, hub_code="HB_HOUSTON", desk_id=1, capacity_mw=10, technology="wind"
            ),
            plant(
                2, hub_code="HB_HOUSTON", desk_id=-2, capacity_mw=0, interval_minutes=15
            ),
            plant(3, node_code="HUB", desk_id=3, technology="unknown", folder="In"),
            plant(-4, node_code=LOCATIONS[-1], technology="(All)", interval_minutes=5),
            plant(
                5,
                node_code="SILENT",
                hub_code="HB_HOUSTON",
                desk_id=99,
                folder="unused",
            ),
        ],
        "mail_messages": [_random_message(rng, i) for i in range(-3, 27)],
        "price_responses": [_random_response(rng, i) for i in range(24)],
        "drop_files": [_random_drop_file(rng, i) for i in range(70)],
        "revenue_rows": revenue,
        "generation_rows": generation,
        "price_records": [_random_price_record(rng) for _ in range(1500)],
        "settlement_rows": [
            row for i in range(80) for row in _random_backlog_file(rng, i)
        ],
        "daily_store": _random_daily_store(rng),
        "gas_store": _random_curve_store(rng, GAS),
        "power_store": _random_curve_store(rng, POWER),
    }


def _random_number(rng):
    return rng.choice(
        [None, 0, 0, 1.5, 1.5, -1.5, 150, round(rng.uniform(-40, 200), 6)]
    )


def _maybe_edge_case(rng, edge_cases, default, rate=0.03):
    return rng.choice(edge_cases) if rng.random() < rate else default


def _random_sheet(rng):
    rows = []
    for date_text in rng.sample(DAYS, 2):
        constant = rng.choice([[0], [None], [], []])
        for hour in rng.choices(range(24), k=rng.choice([2, 40])):
            time = f"{date_text} {hour:02}:{_maybe_edge_case(rng, ['15:00', '07:00', '00:30'], '00:00', 0.2)}"
            time = _maybe_edge_case(
                rng, [None], _maybe_edge_case(rng, BAD_TIMES, time, 0.003)
            )
            rows.append((time, constant[0] if constant else _random_number(rng)))
    row_sum = round(sum(value or 0 for time, value in rows if time), 6)
    reported_total = rng.choice(
        [None, row_sum, round(row_sum + 0.01, 6), round(row_sum - 0.010001, 6)]
    )
    return [("(All)", reported_total), *rows] if rng.random() < 0.7 else rows


def _random_backlog_sheets(rng):
    sheets = {"amount": [], "metered_output": []}
    for file_index in range(50):
        metadata = {
            "source_file": f" data,\n{file_index}{rng.choice(FILE_NAME_SUFFIXES)}",
            "plant_id": rng.choice([1, 1, 2, 3, -4, 77]),
            "modified_at": rng.choice(TIMESTAMPS),
        }
        for column, rows in sheets.items():
            for i, (time, value) in enumerate(
                _maybe_edge_case(rng, [[]], _random_sheet(rng), 0.1)
            ):
                rows.append(
                    {**metadata, "row_index": i, "interval_text": time, column: value}
                )
    return sheets.values()


def _maybe_corrupt(rng, content):
    return _maybe_edge_case(
        rng, [b"", content[:-30], b"<html>Signed out</html>"], content, 0.12
    )


def _random_message(rng, message_id):
    non_numeric = [NOT_AVAILABLE, "7"]
    revenue = [
        (time, _maybe_edge_case(rng, non_numeric, value))
        for time, value in _random_sheet(rng)
    ]
    content = _maybe_corrupt(
        rng, make_plant_workbook(revenue, _random_sheet(rng), inline=message_id % 2)
    )
    row = make_message(message_id, rng.choice([None, *TIMESTAMPS]), content)
    row["attachments"][0]["file_name"] = rng.choice(
        [None, "", "../x", *FILE_NAME_SUFFIXES]
    )
    edge_cases = [
        None,
        [],
        [None],
        [{"file_name": "a", "file_bytes": None}, *row["attachments"]],
    ]
    attachments = _maybe_edge_case(rng, edge_cases, row["attachments"], 0.15)
    return {
        **row,
        "folder": rng.choice(["in", "in", "In", "spam"]),
        "attachments": attachments,
    }


def _random_price_record(rng):
    utc_ts = utc(rng.choice(DAYS)) + dt.timedelta(hours=rng.randrange(5, 31))
    utc_ts += dt.timedelta(minutes=_maybe_edge_case(rng, [30], 0))
    local_ts = utc_ts.astimezone(ZoneInfo(LOCAL_ZONE))
    text = local_ts.isoformat(timespec="milliseconds")
    text = rng.choice([text, text[:-3] + "00", f"{utc_ts:%Y-%m-%dT%H:%M:%S}.000Z"])
    date = rng.choice(
        [f"{local_ts:%Y-%m-%d}", f"{local_ts.month}/{local_ts.day}/{local_ts.year}"]
    )
    return {
        "location_code": _maybe_edge_case(rng, [None, ""], rng.choice(LOCATIONS)),
        "date_text": _maybe_edge_case(
            rng, [None, "2023-02-01", *DAYS, *BAD_DATES], date, 0.15
        ),
        "instant_text": _maybe_edge_case(
            rng, [None, "", text[:23], text[:19] + "Z", text + " "], text
        ),
        "rt_lmp": _random_number(rng),
        "fetched_at": rng.choice(TIMESTAMPS),
    }


def _random_response(rng, response_id):
    elements = []
    for record in (_random_price_record(rng) for _ in range(rng.choice([0, 80, 80]))):
        fields = list(
            zip(("location", "date", "timestamp", "rt_lmp", "extra"), record.values())
        )
        elements.append(
            _maybe_edge_case(rng, [None, {}], dict(rng.sample(fields, len(fields))))
        )
    body = json.dumps(
        {"unit": {"lmp": 1}, "lmp": elements}, indent=rng.choice([None, 1])
    )
    malformed = [
        None,
        "",
        body[:-1],
        body[:-9],
        f"{body} x",
        f"[{body}]",
        '{"lmp": null}',
    ]
    return {
        "response_id": response_id,
        "fetched_at": rng.choice(TIMESTAMPS),
        "start_date": DAYS[0],
        "end_date": DAYS[-1],
        "location_codes": "HUB,NODE",
        "response_body": (
            malformed[response_id] if response_id < len(malformed) else body
        ),
    }


def _random_date_text(rng, date, invalid_rate):
    variants = [f"{date}", f"{date:%m/%d/%Y}", f"{date.month}/{date.day}/{date.year}"]
    return _maybe_edge_case(rng, [None, *BAD_DATES], rng.choice(variants), invalid_rate)


def _random_quotes(rng):
    legs = [
        "henry_hub",
        "ad_hub_on_peak",
        "ad_hub_off_peak",
        *rng.sample(list(LEGS), 2),
    ]
    strips = ["2022-12-01", "2023-01-01", "2023-01-15", "2023-02-01", "2025-06-01"]
    rows = []
    for trade_date in rng.sample(TRADE_DATES[2:5], rng.choice([0, 1, 1, 1, 2])):
        for leg in dict.fromkeys(rng.sample(legs, 4)):
            for strip in map(day, rng.sample(strips, 3)):
                hub, product = LEGS[leg].hub, LEGS[leg].product
                row = (
                    _maybe_edge_case(
                        rng, [None], _random_date_text(rng, day(trade_date), 0.01), 0.1
                    ),
                    _maybe_edge_case(
                        rng, [None, hub.upper() + " ", " Off-Peak", "Other"], hub, 0.1
                    ),
                    _maybe_edge_case(rng, [None, product.lower()], product),
                    _random_date_text(rng, strip, 0.01),
                    _random_number(rng),
                    _random_date_text(
                        rng, strip - dt.timedelta(days=rng.choice([4, 20])), 0.03
                    ),
                )
                rows += [row] * _maybe_edge_case(rng, [2], 1, 0.01)
    return rng.sample(rows, len(rows))


def _random_file_name(rng, file_index):
    prefix = rng.choice([GAS.file_prefix, POWER.file_prefix])
    prefix = _maybe_edge_case(
        rng, ["icecleared_oil", "ICECLEARED_GAS", ".hidden", "_x"], prefix, 0.2
    )
    return f"{prefix}{file_index}{rng.choice(FILE_NAME_SUFFIXES)}"


def _random_backlog_file(rng, file_index):
    name = _random_file_name(rng, file_index)
    desk_id = rng.choice([1, 1, -2, 8])
    return make_settlement_rows(
        name, rng.choice(TIMESTAMPS), _random_quotes(rng), desk_id
    )


def _random_drop_file(rng, file_index):
    if file_index % 3:
        headers = _maybe_edge_case(
            rng, [SETTLEMENT_HEADERS[:5], ["HUB"]], SETTLEMENT_HEADERS, 0.2
        )
        content = _maybe_corrupt(
            rng,
            make_settlement_workbook(
                _random_quotes(rng), headers, inline=file_index % 2
            ),
        )
        name = _random_file_name(rng, file_index)
    else:
        name = f"gas_data{file_index}.{_maybe_edge_case(rng, ['CSV'], 'csv', 0.1)}"
        content = _random_csv(rng)
    return make_drop_file(
        name, rng.choice(TIMESTAMPS), content, rng.choice([1, 1, -2, 8])
    )


def _random_csv(rng):
    lines = [rng.choice(["", 'any "header', "a,b"])]
    for key in range(rng.choice([0, 4, 4, 4])):
        dates = [_random_date_text(rng, day(DAYS[0]), 0.02) or "" for _ in range(3)]
        prices = rng.choices(["", "1.0000005", "-.5", "+3.", "0"], k=6)
        prices[0] = _maybe_edge_case(rng, ["n/a", " 1", "1,5", "1" * 13], prices[0])
        fields = [
            *dates[:2],
            *prices,
            dates[2],
            _maybe_edge_case(rng, ["", " k0 "], f" k{key} "),
        ]
        field_format = rng.choice(["{}", '"{}"'])
        lines.append(
            ",".join(map(field_format.format, fields[: _maybe_edge_case(rng, [9], 10)]))
        )
    line_ending = rng.choice(["\n", "\r\n"])
    return (line_ending.join(lines) + rng.choice(["", line_ending])).encode()


def _random_daily_store(rng):
    measures = DAILY_REPORT_SCHEMA.names[2:]
    return [
        {
            "plant_id": plant_id,
            "report_date": day("2022-11-01") + dt.timedelta(days=offset),
            **{name: _random_number(rng) for name in measures},
        }
        for plant_id, num_days in ((1, 70), (2, 45), (3, 3), (-4, 1), (5, 9), (77, 40))
        for offset in rng.sample(range(95), num_days)
    ]


def _random_curve_store(rng, market):
    strips = [dt.date(2022 + month // 12, month % 12 + 1, 1) for month in range(10, 27)]
    rows = []
    for desk_id, sample_rate in ((1, 0.95), (-2, 0.7), (3, 0.2), (4, 0.9)):
        for trade_date in map(day, rng.sample(TRADE_DATES, 8 if desk_id == 1 else 6)):
            for strip in [*strips, day("2023-01-15"), day("2023-06-30")]:
                row = dict(
                    desk_id=desk_id, trade_date=trade_date, strip=strip, primary_key="k"
                )
                row |= {
                    leg: _maybe_edge_case(rng, [_random_number(rng)], 2, 0.4)
                    for leg in market.legs
                }
                expiration = strip - dt.timedelta(
                    days=_maybe_edge_case(rng, [1, 40], 5 * abs(desk_id) - 1)
                )
                if market is GAS and desk_id != 3:
                    row["henry_hub_expiration"] = _maybe_edge_case(
                        rng, [None], expiration, 0.2
                    )
                if rng.random() < sample_rate:
                    rows.append(row)
    return rows
